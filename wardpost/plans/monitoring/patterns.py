"""Mine recurring patterns from free-text messages to detect new failure types."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardpost import schemas
from wardpost.functions.text import has_text
from wardpost.operators.joins import lookup_join
from wardpost.plans.monitoring.events import is_error
from wardpost.sources.workspace import materialize

WILDCARD = "<*>"

_STACK_FRAME_REGEX = r"\n[ \t]+at [^\n]*"
# Variables recognisable by syntax alone: quoted values, paths, and tokens containing a digit.
_VARIABLE_REGEX = (
    r'"[^"\n]*"|(?<!\S)[^\s/\\]*+[/\\]\S*|(?<![\w-])[A-Za-z_-]*+\d[\w-]*+(?:[.:]\d++)*+'
)


def extract_free_text_messages(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return non-blank messages from deduplicated log events and step errors, tagged by `source`."""
    log_messages = events.select(
        "event_id", "logged_at", is_error().alias("is_error"), "message"
    ).distinct()
    step_errors = attempts.unpivot(
        "started_at", list(schemas.ATTEMPT_ERRORS), "source", "message"
    )
    return (
        log_messages.select(
            lit("log").alias("source"),
            col("logged_at").alias("seen_at"),
            "is_error",
            "message",
        )
        .union(step_errors.select("source", "started_at", lit(True), "message"))
        .filter(has_text("message"))
    )


def mine_message_patterns(
    messages: DataFrame, new_since: datetime, min_variants: int = 5
) -> DataFrame:
    """Return one row per source and pattern, with counts, an example and an `is_new` flag.

    The first pass masks variables by regex and strips stack frames, counting messages that had them
    in `with_trace`. The second pass masks a token when at least `min_variants` patterns differ only
    at that position. Patterns that differ in more tokens stay separate, so a rare failure is never
    merged into a common one.
    """
    # Most messages differ only in their digits. Pre-aggregate so the expensive regexes run on few rows.
    preaggregated = _merge_equal_patterns(
        messages.select(
            "source",
            regexp_replace("message", "[0-9]+", "0").alias("pattern"),
            lit(1).alias("occurrences"),
            col("is_error").cast("int").alias("error_count"),
            col("message").rlike(_STACK_FRAME_REGEX).cast("int").alias("with_trace"),
            col("seen_at").alias("first_seen"),
            col("seen_at").alias("last_seen"),
            col("message").alias("example"),
        )
    )
    masked_text = regexp_replace(
        regexp_replace("pattern", _STACK_FRAME_REGEX, ""), _VARIABLE_REGEX, WILDCARD
    )
    masked_messages = _merge_equal_patterns(
        preaggregated.withColumn(
            "pattern", trim(regexp_replace(masked_text, r"\s+", " "))
        )
    )
    patterns = _merge_equal_patterns(
        _mask_varying_word(
            materialize(masked_messages, "masked-messages"), min_variants
        )
    )
    return patterns.withColumn("is_new", col("first_seen") >= lit(new_since))


def _merge_equal_patterns(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("source", "pattern").agg(
        *(
            F.sum(column).alias(column)
            for column in ("occurrences", "error_count", "with_trace")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def _mask_varying_word(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Mask the token position with the most variants in each pattern, if it has at least `min_variants`."""
    patterns = patterns.withColumn("text_id", xxhash64("source", "pattern"))
    tokens = split("pattern", " ")
    # XORing one token's hash out of the pattern hash gives a key for the remaining tokens.
    token_hashes = patterns.select(
        "text_id",
        "source",
        transform(tokens, lambda token, pos: xxhash64(pos, token)).alias("words"),
    )
    pattern_hash = aggregate(
        "words", xxhash64("source", size("words")), lambda acc, x: acc.bitwiseXOR(x)
    )
    token_positions = (
        token_hashes.withColumn("whole", pattern_hash)
        .select("text_id", "whole", posexplode("words").alias("slot", "word"))
        .select("text_id", "slot", col("whole").bitwiseXOR(col("word")).alias("rest"))
    )
    variant_counts = materialize(
        token_positions.groupBy("rest").count().filter(col("count") >= min_variants),
        "varying-words",
    )
    mask_positions = (
        lookup_join(
            token_positions, variant_counts, ["rest"], "inner", spread_by=["text_id"]
        )
        .groupBy("text_id")
        .agg(max_by("slot", struct("count", "slot")).alias("slot"))
    )

    def mask_token(token: Column, pos: Column) -> Column:
        return when(pos == col("slot"), WILDCARD).otherwise(token)

    return patterns.join(mask_positions, "text_id", "left").withColumn(
        "pattern", array_join(transform(tokens, mask_token), " ")
    )
