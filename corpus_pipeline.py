"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardpost.llm.decontamination import drop_contaminated
from wardpost.llm.packing import pack_documents
from wardpost.llm.pii.replacement import replace_personal_data, get_surrogate_key
from wardpost.llm.quality import quality_score
from wardpost.llm.queries import PACKING_END_ID, QUALITY_THRESHOLD, train_quality_model
from wardpost.llm.simhash import drop_near_duplicates
from wardpost.llm.tables import read_corpus_table, read_documents
from wardpost.llm.tokens import Vocabulary
from wardpost.sources.workspace import (
    discarding_intermediates,
    new_temp_path,
    write_and_read,
)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold."""
    return docs.filter(
        quality_score(train_quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    return replace_personal_data(docs, get_surrogate_key(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into cost-balanced sequences of 2,048 tokens, one per row."""
    return pack_documents(docs, Vocabulary.load(PACKING_END_ID), capacity=2048)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with discarding_intermediates():
            docs = write_and_read(
                stage_fn(spark, docs, sf_dir), new_temp_path(spark, stage_name)
            )
    return docs
