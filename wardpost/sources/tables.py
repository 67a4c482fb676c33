"""Read declared tables from a data directory with one '<name>.parquet' per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from wardpost import schemas
from wardpost.functions.columns import nested_literal


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literals and a 'name: type, ...' schema, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
