"""Predict general ledger (GL) codes from charge descriptions, for lines that are missing one."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    left,
    lit,
    lower,
    regexp_extract_all,
    right,
    struct,
    transform,
    when,
    xxhash64,
)

from wardpost.functions.text import normalize_code_or_null
from wardpost.operators.joins import lookup_join
from wardpost.sources.workspace import materialize

_FRAGMENT_LENGTH = 5
# A feature's vote weight is its confidence raised to this power, so one strong feature outweighs many weak ones.
_VOTE_EXPONENT = 4


def suggest_codes(charges: DataFrame, train_before: date) -> DataFrame:
    """Predict a `suggested_gl_code` per distinct description, training on lines posted before `train_before`.

    The features are the full description, its words, and their prefixes and suffixes; most
    misspellings leave at least one intact. Each feature votes for the GL code it most often
    co-occurs with. Descriptions with no known features fall back to the most frequent code.
    """
    label = when(
        col("posted_date") < train_before, normalize_code_or_null("gl_code")
    ).alias("label")
    counts = materialize(
        charges.dropna(subset=["charge_desc"]).groupBy("charge_desc", label).count(),
        "descriptions",
    )
    training = counts.dropna(subset=["label"])

    confidence = F.max("count") / (F.sum("count") + 1)
    votes = (
        training.select(
            explode(_hashed_text_features()).alias("clue"), "label", "count"
        )
        .groupBy("clue", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue")
        .agg(
            _argmax_label("count").alias("label"),
            (F.pow(confidence, _VOTE_EXPONENT) * 1e9).cast("long").alias("vote"),
        )
    )
    majority_label = (
        training.groupBy("label")
        .agg(F.sum("count").alias("count"))
        .agg(_argmax_label("count"))
        .scalar()
    )

    descriptions = counts.groupBy("charge_desc").agg(F.sum("count").alias("line_count"))
    features = descriptions.withColumn("clue", explode(_hashed_text_features()))
    return (
        lookup_join(
            features,
            materialize(votes, "clue-votes"),
            ["clue"],
            "left",
            spread_by=["charge_desc"],
        )
        .groupBy("charge_desc", "line_count", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("charge_desc", "line_count")
        .agg(_argmax_label("votes").alias("label"))
        .select(
            "charge_desc",
            "line_count",
            coalesce("label", majority_label).alias("suggested_gl_code"),
        )
    )


def _argmax_label(score_column: str) -> Column:
    """Return the label with the highest score, breaking ties deterministically."""
    return F.max(struct(score_column, "label"))["label"]


def _hashed_text_features() -> Column:
    text = lower("charge_desc")

    def hash_word_features(word: Column) -> Column:
        affix_length = lit(_FRAGMENT_LENGTH)
        parts = {
            "word": word,
            "beginning": left(word, affix_length),
            "ending": right(word, affix_length),
        }
        return array(*(xxhash64(lit(kind), part) for kind, part in parts.items()))

    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(
        array_append(flatten(transform(words, hash_word_features)), xxhash64(text))
    )
