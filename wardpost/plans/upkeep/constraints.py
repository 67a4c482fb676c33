"""Post-write validation of the unique, not-null and column width constraints a database would enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from wardpost import schemas
from wardpost.functions.text import canonical, exceeds_width
from wardpost.operators.joins import lookup_join
from wardpost.sources.tables import literal_table

NOT_NULL = "not_null"
UNIQUE = "unique"
WIDTH = "width"
_CHECK_KEY_COLUMNS = ("table_name", "column_name", "rule")


@dataclass(frozen=True)
class Constraints:
    """Table constraints. Each column in `keys` must be unique and non-null; `row_id` identifies violating rows."""

    row_id: str
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()


CONSTRAINTS = {
    "worklist": Constraints("worklist_id"),
    "requests": Constraints("req_id", keys=("req_id",)),
    "facility_map": Constraints(
        "map_id", keys=("map_id", "facility_code"), required=("hospital_name",)
    ),
    "exception_list": Constraints(
        "exception_id", keys=("exception_id", "facility_code")
    ),
}


def list_checks(table: str) -> list[tuple[str, str]]:
    """Return a (column, rule) pair for each check on a table."""
    constraints = CONSTRAINTS[table]
    return [
        *((column, NOT_NULL) for column in (*constraints.keys, *constraints.required)),
        *((column, UNIQUE) for column in constraints.keys),
        *(
            (column, WIDTH)
            for column in schemas.TABLES[table].names
            if column in schemas.WIDTHS
        ),
    ]


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation, with the failed check and the id of the violating row."""
    violations = []
    for table, df in tables.items():
        results = [
            _find_row_violations(table, df),
            *(_find_duplicate_keys(table, df, key) for key in CONSTRAINTS[table].keys),
        ]
        violations += [
            result.select(lit(table).alias("table_name"), "check.*", "row_id")
            for result in results
        ]
    return reduce(DataFrame.unionByName, violations)


def count_violations(violations: DataFrame) -> DataFrame:
    """Count `violations` per declared check, including checks with zero violations."""
    checks = [
        dict(zip(_CHECK_KEY_COLUMNS, (table, *check)))
        for table in CONSTRAINTS
        for check in list_checks(table)
    ]
    checks_df = literal_table(
        violations.sparkSession,
        checks,
        ", ".join(f"{name}: string" for name in _CHECK_KEY_COLUMNS),
    )
    return (
        violations.withColumn("broken", lit(True))
        .unionByName(checks_df, allowMissingColumns=True)
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(count("broken").alias("violations"))
    )


def _check_struct(column: str, rule: str) -> Column:
    return struct(lit(column).alias("column_name"), lit(rule).alias("rule"))


def _find_row_violations(table: str, df: DataFrame) -> DataFrame:
    """Evaluate all row-level checks in a single scan."""
    predicates = {
        NOT_NULL: isnull,
        WIDTH: lambda column: exceeds_width(column, schemas.WIDTHS[column]),
    }
    failed_checks = [
        when(predicates[rule](column), _check_struct(column, rule))
        for column, rule in list_checks(table)
        if rule in predicates
    ]
    row_id = col(CONSTRAINTS[table].row_id).alias("row_id")
    return df.filter(coalesce(*failed_checks).isNotNull()).select(
        row_id, explode(array_compact(array(*failed_checks))).alias("check")
    )


def _find_duplicate_keys(table: str, df: DataFrame, column: str) -> DataFrame:
    value = canonical(column) if dict(df.dtypes)[column] == "string" else col(column)
    keyed = df.select(
        col(CONSTRAINTS[table].row_id).alias("row_id"), value.alias("value")
    )
    duplicates = keyed.groupBy("value").count().filter(col("count") > 1)
    return lookup_join(
        keyed, duplicates, ["value"], "left_semi", ["row_id"]
    ).withColumn("check", _check_struct(column, UNIQUE))
