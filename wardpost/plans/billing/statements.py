"""Statements and totals from parsed account documents.

Line items are stored as array columns on the document's row, so per-document calculations do not
require a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    concat,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardpost import schemas
from wardpost.functions.amounts import array_sum, array_cumulative_sum, total
from wardpost.functions.columns import any_of
from wardpost.functions.text import normalize_code_or_null
from wardpost.functions.times import month_start
from wardpost.plans.intake.current_accounts import (
    build_account_versions,
    newest_versions,
)

# Maps each line kind to its table. The key order is the sort order of same-day lines on a statement.
LINE_TABLES = {"charge": "charges", "payment": "payments", "adjustment": "adjustments"}
# Maps each line table to the summary column that holds its stated total.
_STATED_TOTAL_COLUMNS = {
    "charges": "charge_amt",
    "payments": "paid_amt",
    "adjustments": "adjustment_amt",
}


def reconcile_totals(accounts: DataFrame) -> DataFrame:
    """Reconcile each document's stated totals against the sums of its line items.

    The `verdict` is 'mismatch' if they differ by even a cent, else 'incomplete' if a stated total is
    missing, else 'balanced'. Documents without a summary are excluded.
    """
    totals = {}
    for kind, table in LINE_TABLES.items():
        stated = col(f"summary.{_STATED_TOTAL_COLUMNS[table]}")
        totals[f"stated_{table}"] = when(
            array_max(stated).isNotNull(), array_sum(stated)
        )
        totals[f"line_{table}"] = array_sum(col(f"{table}.{kind}_amt"))
    verdict = (
        when(
            any_of(
                col(f"stated_{table}") != col(f"line_{table}")
                for table in _STATED_TOTAL_COLUMNS
            ),
            "mismatch",
        )
        .when(
            any_of(isnull(f"stated_{table}") for table in _STATED_TOTAL_COLUMNS),
            "incomplete",
        )
        .otherwise("balanced")
    )
    return (
        accounts.filter(size("summary") > 0)
        .withColumns(totals)
        .select("doc_id", *totals, verdict.alias("verdict"))
    )


def build_statements(accounts: DataFrame) -> DataFrame:
    """Build a date-ordered statement with a running `balance` for each document that has charges.

    Payments and adjustments reduce the balance. Null dates sort last.
    """
    lines = sort_array(
        concat(*(_statement_lines(rank, kind) for rank, kind in enumerate(LINE_TABLES)))
    )
    entries = (
        accounts.filter(size("charges") > 0)
        .select("doc_id", lines.alias("line"))
        .withColumn("balance", array_cumulative_sum(col("line.amount")))
        .select(
            "doc_id", posexplode(arrays_zip("line", "balance")).alias("index", "entry")
        )
    )
    return entries.select(
        "doc_id",
        (col("index") + 1).alias("entry_no"),
        *(
            f"entry.line.{name}"
            for name in ("line_kind", "line_no", "posted_date", "description", "amount")
        ),
        "entry.balance",
    )


def compute_payer_plan_totals(accounts: DataFrame) -> DataFrame:
    """Aggregate payments and adjustments by payer plan and month, using only each account's current document."""
    with_credits = accounts.withColumn(
        "credits", concat(_credit_lines("payment"), _credit_lines("adjustment"))
    )
    current_accounts = newest_versions(
        build_account_versions(with_credits, ["credits"])
    )
    is_payment = col("is_payment")
    return (
        current_accounts.select("doc_id", inline("credits"))
        .groupBy("payer_plan_name", "posted_month")
        .agg(
            count_if(is_payment).alias("payment_lines"),
            total(when(is_payment, col("amount"))).alias("paid_amt"),
            count_if(~is_payment).alias("adjustment_lines"),
            total(when(~is_payment, col("amount"))).alias("adjusted_amt"),
            count_distinct("doc_id").alias("account_count"),
        )
    )


def compute_receivables(accounts: DataFrame) -> DataFrame:
    """Aggregate billed and outstanding amounts by facility and month, using each account's current document.

    Payments, adjustments and reversals are applied to an account's charges oldest first (FIFO), with
    undated charges last. Excess credit is not applied to other accounts.
    """
    amounts = col("charges.charge_amt")
    reversed_amount = -array_sum(F.filter(amounts, lambda amount: amount < 0))
    paid_amount = array_sum(
        concat("payments.payment_amt", "adjustments.adjustment_amt")
    )
    ledgers = accounts.withColumns(
        {
            "debts": _charges_in_payment_order(),
            "credit": greatest(paid_amount + reversed_amount, lit(0)),
        }
    )
    current_accounts = newest_versions(
        build_account_versions(ledgers, ["debts", "credit"])
    )

    debts = arrays_zip(
        col("debts").alias("debt"),
        array_cumulative_sum(col("debts.amount")).alias("so_far"),
    )
    open_amount = least("debt.amount", greatest(col("so_far") - col("credit"), lit(0)))
    return (
        current_accounts.select("facility_code", "doc_id", "credit", inline(debts))
        .groupBy("facility_code", month_start("debt.posted_date").alias("posted_month"))
        .agg(
            total("debt.amount").alias("billed_amt"),
            total(open_amount).alias("open_amt"),
            count_if(open_amount > 0).alias("open_lines"),
            count_distinct(when(open_amount > 0, col("doc_id"))).alias("open_accounts"),
        )
    )


def _charges_in_payment_order() -> Column:
    """Return the positive charges sorted by posted date (nulls last), then by line position."""

    def to_sortable_charge(line: Column, index: Column) -> Column:
        posted_date = line["posted_date"].alias("posted_date")
        amount = line["charge_amt"].alias("amount")
        return struct(
            line["posted_date"].isNull().alias("undated"),
            posted_date,
            index.alias("index"),
            amount,
        )

    return sort_array(
        F.filter(
            transform("charges", to_sortable_charge),
            lambda charge: charge["amount"] > 0,
        )
    )


def _statement_lines(rank: int, kind: str) -> Column:
    """Convert the lines of one kind to structs whose leading fields form the statement sort key."""

    def to_statement_line(line: Column, index: Column) -> Column:
        amount = line[f"{kind}_amt"]
        return struct(
            line["posted_date"].isNull().alias("undated"),
            line["posted_date"].alias("posted_date"),
            lit(rank).alias("rank"),
            (index + 1).alias("line_no"),
            lit(kind).alias("line_kind"),
            line[f"{kind}_desc"].alias("description"),
            (amount if kind == "charge" else -amount)
            .cast(schemas.AMOUNT)
            .alias("amount"),
        )

    return transform(LINE_TABLES[kind], to_statement_line)


def _credit_lines(kind: str) -> Column:
    return transform(
        LINE_TABLES[kind],
        lambda line: struct(
            normalize_code_or_null(line["payer_plan_name"]).alias("payer_plan_name"),
            month_start(line["posted_date"]).alias("posted_month"),
            lit(kind == "payment").alias("is_payment"),
            line[f"{kind}_amt"].alias("amount"),
        ),
    )
