"""Maintain the current version of each account, handling duplicate and late-arriving responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from wardpost import schemas
from wardpost.functions.text import canonical
from wardpost.sources.merged import MergedTable
from wardpost.sources.store import Store

ACCOUNT_KEY = ("facility_code", "account_number")
_DETAIL_COLUMNS = ("request_type", "patient_name", "mrn", *schemas.ADDRESS_COLUMNS)


def build_account_versions(
    accounts: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Build a version record with a count of 1 for each parsed document that has a non-null account key."""
    return accounts.dropna(subset=list(ACCOUNT_KEY)).select(
        *(canonical(column).alias(column) for column in ACCOUNT_KEY),
        "doc_id",
        "received_at",
        *detail_columns,
        lit(1).cast("long").alias("versions"),
        col("received_at").alias("first_received_at"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record per account, with its total version count and earliest received time."""
    agg_columns = ("versions", "first_received_at")
    version = struct(
        *(
            column
            for column in versions.columns
            if column not in (*ACCOUNT_KEY, *agg_columns)
        )
    )
    return (
        versions.groupBy("account_number", "facility_code")
        .agg(
            max_by(version, struct("received_at", "doc_id")).alias("newest"),
            F.sum("versions").alias("versions"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select(*ACCOUNT_KEY, "newest.*", *agg_columns)
    )


CURRENT_ACCOUNTS = MergedTable("current_accounts", newest_versions)


def upsert_accounts(store: Store, batch: str, accounts: DataFrame) -> None:
    """Upsert a batch of parsed documents into `CURRENT_ACCOUNTS`. The result is independent of batch order."""
    CURRENT_ACCOUNTS.merge(
        store, batch, build_account_versions(accounts, _DETAIL_COLUMNS)
    )
