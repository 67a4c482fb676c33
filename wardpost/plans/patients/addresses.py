"""Patient mailing address history (SCD Type 2), built from successive account documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct

from wardpost import schemas
from wardpost.functions.text import canonical
from wardpost.operators.ordered import (
    lead_value,
    group_sum,
    plan_ordered_groups,
    previous,
    row_number,
)
from wardpost.plans.rules import lacks_address
from wardpost.sources.workspace import materialize

_PATIENT_KEY = ("facility_code", "mrn")


def build_address_history(accounts: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive documents with the same full address into one version.

    Moving back to an earlier address starts a new version. The current version has a null `valid_to`.
    """
    with_address = accounts.dropna(subset=list(_PATIENT_KEY)).filter(~lacks_address())
    patient_key = [canonical(column).alias(column) for column in _PATIENT_KEY]
    documents = materialize(
        with_address.select(
            *patient_key, "received_at", "doc_id", *schemas.ADDRESS_COLUMNS
        ),
        "addresses",
    )

    patient_groups = plan_ordered_groups(
        documents, ["mrn", "facility_code"], ["received_at", "doc_id"]
    )
    address = array(*map(canonical, schemas.ADDRESS_COLUMNS))
    numbered = patient_groups.scan(
        documents,
        last_address=previous(address),
        place=row_number(),
        total=group_sum(lit(1)),
    )
    address_changes = numbered.filter(~address.eqNullSafe(col("last_address")))
    versions = patient_groups.scan(
        address_changes,
        version_no=row_number(),
        next_move=lead_value(struct("received_at", "place")),
    )
    return versions.select(
        *_PATIENT_KEY,
        col("version_no").cast("int"),
        *schemas.ADDRESS_COLUMNS,
        col("received_at").alias("valid_from"),
        col("next_move.received_at").alias("valid_to"),
        (coalesce("next_move.place", col("total") + 1) - col("place")).alias(
            "document_count"
        ),
    )
