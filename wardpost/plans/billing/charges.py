"""Aggregations and data quality checks on the stored charge lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    percentile_approx,
    rank,
    row_number,
    when,
    zeroifnull,
)

from wardpost import schemas
from wardpost.functions.amounts import from_cents, to_cents, total
from wardpost.functions.text import canonical, normalize_code_or_null
from wardpost.functions.times import month_start
from wardpost.operators.joins import lookup_join
from wardpost.operators.quantiles import exact_percentiles
from wardpost.sources.tables import literal_table
from wardpost.sources.workspace import materialize

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def compute_ledger_totals(charges_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Roll up charges by facility, ledger account and month (`depth` 3), with subtotals up to depth 0.

    Lines are pre-aggregated to one row per request, account and month, so even a very large
    request has no more rows than its facility has in the result. Flagging the first row of each
    request, and of each of its accounts, turns the distinct counts into plain sums.
    Lines with no matching request have a null facility.
    """
    aggregated_df = charges_df.groupBy(
        "req_id",
        canonical("gl_code").alias("gl_code"),
        month_start("posted_date").alias("posted_month"),
    ).agg(
        count("*").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("charge_amt").alias("amount"),
    )
    facilities_df = requests_df.select(
        "req_id", canonical("facility_code").alias("facility_code")
    )
    request_window = Window.partitionBy("req_id").orderBy("gl_code")
    row_num = row_number().over(request_window)
    flagged_df = aggregated_df.join(facilities_df, "req_id", "left").withColumns(
        {
            "opens_request": row_num == 1,
            "opens_account": row_num == rank().over(request_window),
        }
    )

    rollup_cols = ["facility_code", "gl_code", "posted_month"]
    monthly_df = flagged_df.groupBy(*rollup_cols).agg(
        *(F.sum(column).alias(column) for column in ("lines", "units", "amount")),
        count("*").alias("in_month"),
        count_if("opens_account").alias("in_account"),
        count_if("opens_request").alias("in_facility"),
    )
    depth = lit(len(rollup_cols)) - bit_count(grouping_id())
    request_count = (
        when(depth == 3, F.sum("in_month"))
        .when(depth == 2, F.sum("in_account"))
        .otherwise(F.sum("in_facility"))
    )
    totals_df = monthly_df.rollup(*rollup_cols).agg(
        depth.alias("depth"),
        F.sum("lines").alias("line_count"),
        request_count.alias("request_count"),
        F.sum("units").alias("total_units"),
        F.sum("amount").alias("total_amt"),
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    grand_total_df = literal_table(
        charges_df.sparkSession, [{"depth": 0}], "depth: int"
    )
    return (
        totals_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy("depth", *rollup_cols)
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("line_count", "request_count", "total_units")
            ),
            total("total_amt").alias("total_amt"),
        )
    )


def find_duplicate_charges(charges_df: DataFrame) -> DataFrame:
    """Return positive charge lines duplicated within a request and day, with the overbilled amount."""
    duplicate_keys = ["req_id", "posted_date", "charge_code", "units", "charge_amt"]
    return (
        charges_df.filter(col("charge_amt") > 0)
        .withColumn("charge_code", normalize_code_or_null("charge_code"))
        .dropna(subset=["posted_date", "charge_code"])
        .groupBy(*duplicate_keys)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn(
            "excess_amt", (col("charge_amt") * (col("copies") - 1)).cast(schemas.TOTAL)
        )
    )


def find_late_postings(charges_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return requests with lines posted after their load date, with the amount posted late.

    A statement generated on the load date is stale. Lines are pre-aggregated to one row per
    request and day before the join to requests.
    """
    daily_df = charges_df.groupBy("req_id", "posted_date").agg(
        count("*").alias("lines"), F.sum("charge_amt").alias("amt")
    )
    is_late = col("posted_date") > col("req_date")
    return (
        daily_df.join(requests_df, "req_id")
        .groupBy("req_id", "req_date", "status_code")
        .agg(
            F.sum(when(is_late, col("lines"))).alias("late_lines"),
            total(when(is_late, col("amt"))).alias("late_amt"),
            total("amt").alias("total_amt"),
            F.max("posted_date").alias("last_posted"),
        )
        .filter(col("late_lines") > 0)
    )


def find_excess_reversals(charges_df: DataFrame) -> DataFrame:
    """Return lines reversed more often than billed within a request, with the overcredited amount.

    A reversal has the original line's charge code, with units and amount negated. Comparing counts
    is sufficient, so reversals are not matched to individual lines.
    """
    is_reversal = col("charge_amt") < 0
    return (
        charges_df.filter(col("charge_amt") != 0)
        .groupBy(
            "req_id",
            canonical("charge_code").alias("charge_code"),
            (col("units") * when(is_reversal, -1).otherwise(1)).alias("units"),
            F.abs("charge_amt").alias("line_amt"),
        )
        .agg(
            count_if(~is_reversal).alias("billed"),
            count_if(is_reversal).alias("reversed"),
        )
        .filter(col("reversed") > col("billed"))
        .withColumn(
            "excess_amt",
            (col("line_amt") * (col("reversed") - col("billed"))).cast(schemas.TOTAL),
        )
    )


def find_price_outliers(charges_df: DataFrame, factor: int) -> DataFrame:
    """Return lines whose unit price is more than `factor` times above or below their charge code's exact median."""
    units = col("units").cast("long")
    rounded_unit_cents = call_function(
        "div", to_cents("charge_amt") * 2 + units, units * 2
    )
    priced_df = (
        charges_df.filter((col("units") > 0) & (col("charge_amt") > 0))
        .select(
            "req_id",
            "posted_date",
            canonical("charge_code").alias("charge_code"),
            "units",
            "charge_amt",
        )
        .filter(col("charge_code") != "")
    )
    line_cols = priced_df.columns
    priced_df = priced_df.withColumn("price", rounded_unit_cents)

    histogram_df = materialize(
        priced_df.groupBy("charge_code", "price").count(), "unit-prices"
    )
    medians_df = exact_percentiles(
        histogram_df, ["charge_code"], "price", "count", median=50
    )
    # Materialize the medians so their size is known. If it is small, the join avoids shuffling the lines.
    medians_df = materialize(
        medians_df.select("charge_code", "median"), "median-prices"
    )
    price, median = col("price"), col("median")
    direction = when(price > median * factor, "high").when(
        median > price * factor, "low"
    )
    return (
        lookup_join(
            priced_df, medians_df, ["charge_code"], "inner", spread_by=line_cols
        )
        .filter(direction.isNotNull())
        .select(
            *line_cols,
            from_cents(price).cast(schemas.AMOUNT).alias("unit_price"),
            from_cents(median).cast(schemas.AMOUNT).alias("median_price"),
            direction.alias("direction"),
        )
    )


def compute_amount_percentiles(charges_df: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate p50, p90 and p99 of amounts per charge code."""
    quantiles = {"p50_amt": 0.5, "p90_amt": 0.9, "p99_amt": 0.99}
    return (
        charges_df.filter(isnotnull("charge_amt"))
        .groupBy(canonical("charge_code").alias("charge_code"))
        .agg(
            count("*").alias("line_count"),
            F.min("charge_amt").alias("min_amt"),
            percentile_approx(
                to_cents("charge_amt"), list(quantiles.values()), _PERCENTILE_ACCURACY
            ).alias("cents"),
            F.max("charge_amt").alias("max_amt"),
        )
        .select(
            "charge_code",
            "line_count",
            "min_amt",
            *(
                from_cents(get("cents", index)).cast(schemas.AMOUNT).alias(name)
                for index, name in enumerate(quantiles)
            ),
            "max_amt",
        )
    )
