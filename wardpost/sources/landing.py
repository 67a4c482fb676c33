"""Read and write landing folders that hold one JSON response or form template per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
)

from wardpost.sources.files import write_files


def land_documents(documents: DataFrame, folder: str) -> None:
    """Write each non-empty payload, byte for byte, to '<doc_id>.json'. Raises if any write fails."""
    files = documents.filter(col("payload") != "").select(
        concat(col("doc_id").cast("string"), lit(".json")).alias("path"),
        col("payload").cast("binary").alias("content"),
    )
    _write_files_or_raise(files, folder)


def land_templates(templates: DataFrame, folder: str) -> None:
    """Write each row of the `template_files` table to a file in `folder`. Raises if any write fails."""
    _write_files_or_raise(
        templates.select(col("file_name").alias("path"), "content"), folder
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each '<doc_id>.json' file into one row as raw text, without parsing or trimming.

    `received_at` is the file's modification time. A JSON file with any other name fails the read
    instead of being silently skipped.
    """
    file_name = col("_metadata.file_name")
    doc_id = coalesce(
        regexp_extract(file_name, r"^(-?\d+)\.json$", 1).try_cast("long"),
        raise_error(concat(lit("not named <doc_id>.json: "), file_name)),
    )
    return spark.read.load(folder, format="binaryFile", pathGlobFilter="*.json").select(
        doc_id.alias("doc_id"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string").alias("payload"),
        col("length").alias("size_bytes"),
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read a template folder as the `template_files` table. Files are opened only if `content` is used."""
    return spark.read.load(folder, format="binaryFile").select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _write_files_or_raise(files: DataFrame, folder: str) -> None:
    failure = write_files(files, folder).filter(isnotnull("error")).first()
    if failure:
        raise OSError(
            f"could not land {failure['path']} in {folder}: {failure['error']}"
        )
