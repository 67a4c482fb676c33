"""Patient jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.intake.accounts import parse_valid_accounts
from wardpost.plans.patients import addresses, counts, identity, repeats
from wardpost.plans.states import is_claimable, is_pending
from wardpost.sources.store import create_scratch_store
from wardpost.sources.tables import read_table


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that duplicate an earlier one for the same account and type, e.g. after a reload."""
    return repeats.find_duplicate_requests(read_table(spark, data_dir, "requests"))


def mail_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claimable requests into one mailing per patient and facility."""
    return repeats.group_into_mailings(
        read_table(spark, data_dir, "requests").filter(is_claimable())
    )


def suppress_repeat_mail(
    spark: SparkSession, data_dir: str, quiet_days: int = 30
) -> DataFrame:
    """Flag which pending requests to mail so a patient gets each form at most once per `quiet_days`."""
    return repeats.apply_mail_suppression(
        read_table(spark, data_dir, "requests").filter(is_pending()), quiet_days
    )


def patient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's address history, with validity periods, from the account documents."""
    return addresses.build_address_history(
        parse_valid_accounts(read_table(spark, data_dir, "account_documents"))
    )


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests by person across MRNs, name variants and facilities."""
    return identity.resolve_patient_identities(read_table(spark, data_dir, "requests"))


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate patient records by exact birth date and fuzzy name match."""
    return identity.find_similar_records(read_table(spark, data_dir, "requests"))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a patient sketch per facility and month, and use them to estimate distinct patient counts."""
    store = create_scratch_store(spark)
    sketches = counts.patient_sketches(read_table(spark, data_dir, "requests"))
    counts.PATIENT_SKETCHES.merge(store, defaults.CONTEXT.batch("sketches"), sketches)
    return counts.estimate_patient_counts(counts.PATIENT_SKETCHES.read(store))
