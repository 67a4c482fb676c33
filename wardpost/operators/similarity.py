"""Find all string pairs within edit distance 2 by joining on signatures, avoiding a cross join.

Two exact methods generate the candidate pairs:

- Segment signatures: split a string into three segments; two edits leave at least one unchanged
  (Li et al., "Pass-Join", 2011). This needs few signatures, but a frequent segment produces many
  false positives.
- Deletion signatures: two strings within two edits become equal after deleting up to two characters
  from each, at the first and last positions where they differ. Finding those positions takes a row
  per character, but only very similar strings share a signature.

The first method handles infrequent segments, and the second all strings that match a hot segment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from wardpost.functions.columns import nested_literal
from wardpost.operators.joins import lookup_join, salted_join
from wardpost.sources.workspace import materialize

MAX_EDITS = 2

# Above roughly this many strings per segment, pairwise verification costs more than deletion signatures.
_LARGE_BUCKET_THRESHOLD = 256
# Possible shifts of each of the three segments, keyed by how much longer the probe string is.
_SEGMENT_SHIFTS = {
    0: ((0,), (-1, 0, 1), (0,)),
    1: ((0,), (0, 1), (1,)),
    2: ((0,), (1,), (2,)),
}


def find_similar_pairs(
    df: DataFrame, max_bucket_size: int = _LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return same-block pairs (`left_id` < `right_id`) within two edits, with their distance as `edits`.

    `df` must have non-null `id`, `block` and `text` columns, with `id` unique and `text` unique
    within each block. It is read several times and should be a plain scan.
    """
    index_df = _segment_signatures(df, {0: ((0,), (0,), (0,))})
    probe_df = _segment_signatures(df, _SEGMENT_SHIFTS)
    hot_segments_df = materialize(
        index_df.groupBy("signature").count().filter(col("count") > max_bucket_size),
        "crowded-pieces",
    )
    if hot_segments_df.isEmpty():
        return _verify_candidate_pairs(probe_df, index_df).distinct()

    hot_ids_df = (
        lookup_join(probe_df, hot_segments_df, ["signature"], "left_semi", ["id"])
        .select("id")
        .distinct()
    )
    hot_texts_df = materialize(df.join(hot_ids_df, "id", "left_semi"), "crowded-texts")
    deletions_df = _drop_singleton_signatures(_deletion_signatures(hot_texts_df))
    rare_df = lookup_join(index_df, hot_segments_df, ["signature"], "left_anti", ["id"])
    return (
        _verify_candidate_pairs(probe_df, rare_df)
        .unionByName(_verify_candidate_pairs(deletions_df, deletions_df))
        .distinct()
    )


def _segment_signatures(df: DataFrame, segment_shifts: dict[int, tuple]) -> DataFrame:
    """Generate a signature for each position that could match a segment of a string `surplus` characters shorter."""
    positions = [
        {"surplus": length_diff, "piece": segment, "shift": shift}
        for length_diff, shifts_by_segment in segment_shifts.items()
        for segment, shifts in enumerate(shifts_by_segment)
        for shift in shifts
    ]
    length = F.length("text") - col("surplus")
    start, end = (
        (length * boundary / 3).cast("int")
        for boundary in (col("piece"), col("piece") + 1)
    )
    signature = xxhash64(
        "block",
        length,
        "piece",
        substring("text", start + col("shift") + 1, end - start),
    )
    exploded_df = df.select(
        "*",
        inline(
            nested_literal(
                positions, "array<struct<surplus: int, piece: int, shift: int>>"
            )
        ),
    )
    return exploded_df.select("id", "block", "text", signature.alias("signature"))


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two characters where a string first and last differs from another.

    If the other string only lacks two adjacent characters, both are deleted at the first difference.
    """
    end = F.length("text") + 1
    # An out-of-range position deletes nothing.
    deletions_df = (
        df.join(_find_branch_positions(df), "id")
        .withColumn("first", explode(array_append("first_differences", 0)))
        .withColumn(
            "second",
            explode(array_union("last_differences", array(end, col("first") + 1))),
        )
    )
    first, second = col("first"), col("second")
    remainder = concat(
        left("text", first - 1),
        substring("text", first + 1, second - first - 1),
        substr("text", second + 1),
    )
    return deletions_df.filter(first < second).select(
        "id", "block", "text", xxhash64("block", remainder).alias("signature")
    )


def _find_branch_positions(df: DataFrame) -> DataFrame:
    """Return, per `id`, the positions where its string first and last differs from others in its block.

    These are the branching nodes on its paths through the tries of the strings and of their reversals.
    """
    is_reversed = col("from_end") == 1
    prefix_length = col("shared")
    prefixes_df = (
        df.select(
            "id",
            "block",
            posexplode(array("text", reverse("text"))).alias("from_end", "text"),
        )
        .withColumn("shared", explode(sequence(lit(0), F.length("text"))))
        .select(
            "id",
            when(~is_reversed, prefix_length + 1).alias("first"),
            when(is_reversed, F.length("text") - prefix_length).alias("last"),
            xxhash64("block", "from_end", left("text", prefix_length)).alias("stem"),
            xxhash64(substring("text", prefix_length + 1, 1)).alias("next"),
        )
    )
    branch_nodes_df = (
        prefixes_df.groupBy("stem")
        .agg((F.min("next") != F.max("next")).alias("forks"))
        .filter("forks")
    )
    branches_df = lookup_join(
        prefixes_df,
        materialize(branch_nodes_df, "forks"),
        ["stem"],
        "left_semi",
        ["id"],
    )
    position_aggs = (
        collect_list(column).alias(f"{column}_differences")
        for column in ("first", "last")
    )
    return materialize(branches_df.groupBy("id").agg(*position_aggs), "forks-of-texts")


def _drop_singleton_signatures(df: DataFrame) -> DataFrame:
    """Drop signatures that belong to only one string. Nearly all do, and the check needs only the IDs."""
    flags_df = df.groupBy("signature").agg(
        (F.min("id") != F.max("id")).alias("is_shared")
    )
    shared_df = materialize(flags_df.filter("is_shared"), "shared-signatures")
    return materialize(
        lookup_join(df, shared_df, ["signature"], "left_semi", ["id"]).distinct(),
        "signed-texts",
    )


def _verify_candidate_pairs(longer_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    """Join on signature and keep the pairs whose Levenshtein distance is at most `MAX_EDITS`."""
    other_df = shorter_df.withColumnsRenamed(
        {column: f"other_{column}" for column in ("id", "block", "text")}
    )
    is_ordered_pair = struct(F.length("other_text"), "other_id") < struct(
        F.length("text"), "id"
    )
    # Hint a sort-merge join: Spark's size estimates ignore exploded rows, so it would broadcast the signatures.
    return (
        salted_join(
            longer_df, other_df.hint("merge"), ["signature"], "inner", spread_by=["id"]
        )
        .filter(is_ordered_pair & (col("block") == col("other_block")))
        .select(
            least("id", "other_id").alias("left_id"),
            greatest("id", "other_id").alias("right_id"),
            levenshtein("text", "other_text", MAX_EDITS).alias("edits"),
        )
        .filter(col("edits") >= 0)
    )
