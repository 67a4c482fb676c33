"""Billing queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans.billing import charges, statements
from wardpost.plans.intake.accounts import FINANCIAL_TABLES, parse_valid_accounts
from wardpost.sources.tables import read_table, read_tables


def reconcile_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account document's stated totals with its line sums and report the reconciliation status."""
    documents_df = read_table(spark, data_dir, "account_documents")
    return statements.reconcile_totals(
        parse_valid_accounts(documents_df, FINANCIAL_TABLES)
    )


def itemized_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account document's charges, payments and adjustments by date, with a running balance."""
    documents_df = read_table(spark, data_dir, "account_documents")
    return statements.build_statements(
        parse_valid_accounts(documents_df, ["charges", "payments", "adjustments"])
    )


def payer_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments and adjustments by payer plan and month, using each account's current document."""
    documents_df = read_table(spark, data_dir, "account_documents")
    return statements.compute_payer_plan_totals(
        parse_valid_accounts(documents_df, ["payments", "adjustments"])
    )


def open_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding balances by facility and billing month, applying credits to the oldest charges first."""
    documents_df = read_table(spark, data_dir, "account_documents")
    return statements.compute_receivables(
        parse_valid_accounts(documents_df, ["charges", "payments", "adjustments"])
    )


def ledger_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored charges by facility, ledger account and month, with subtotals."""
    return charges.compute_ledger_totals(
        *read_tables(spark, data_dir, "charges", "requests")
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines billed more than once for the same request and day, with the overbilled amount."""
    return charges.find_duplicate_charges(read_table(spark, data_dir, "charges"))


def late_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with lines posted after their load date, whose statements may need to be reissued."""
    return charges.find_late_postings(
        *read_tables(spark, data_dir, "charges", "requests")
    )


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversals with no matching billed line, with the overcredited amount."""
    return charges.find_excess_reversals(read_table(spark, data_dir, "charges"))


def charge_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Return lines whose unit price is more than `factor` times above or below their charge code's median."""
    return charges.find_price_outliers(read_table(spark, data_dir, "charges"), factor)


def approx_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per charge code in one pass."""
    return charges.compute_amount_percentiles(read_table(spark, data_dir, "charges"))
