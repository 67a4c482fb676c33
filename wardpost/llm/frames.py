"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wardpost.session import session_settings
from wardpost.sources.workspace import write_intermediate

# Parquet options for multi-megabyte rows, which the writer would otherwise buffer 100 at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids.

    The key is a struct, so it works as a join key even when a field is null.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def stage(df: DataFrame, purpose: str, options: dict | None = None) -> DataFrame:
    """Write `df` to the shared directory as compressed Parquet, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        path = write_intermediate(
            df, purpose, {"compression": "zstd", **(options or {})}
        )
    return spark.read.schema(df.schema).parquet(path)
