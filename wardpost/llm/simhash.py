"""Near-duplicate clustering by SimHash fingerprint (Charikar 2002), with exact Hamming radius search.

Fingerprints within distance r agree on all but at most r of any disjoint bit fields, so only those
that share a bucket in one of a few hash tables are compared (Manku et al. 2007). Fingerprints are
deduplicated first, oversized buckets are split into tiles of bounded size, and the comparison is
bit-sliced (see `bit_planes`). Each task emits a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardpost.functions.columns import nested_literal
from wardpost.llm.batches import (
    Batches,
    each_value,
    find_run_boundaries,
    rebatch_on_key_boundaries,
)
from wardpost.llm.bit_planes import BITS, find_pairs_within_radius
from wardpost.llm.frames import document_key, get_unique_column_name, stage, text_bytes
from wardpost.operators.components import connected_components
from wardpost.operators.joins import lookup_join

_SEED = 42
# The largest batch that cannot overflow the 16-bit counters.
_SHINGLE_BATCH_SIZE = 0xFFFF
# Shuffling one more row costs about as much as comparing it with this many others.
_COMPARISONS_PER_SHUFFLED_ROW = 512
_ROW_BATCH_SIZE = 1 << 14


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 8192
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its cluster.

    Clusters are connected components, with an edge between fingerprints within Hamming distance `radius`.
    `tile_rows` roughly limits the rows a task compares at once, and does not affect the result.

    Texts without words, including nulls, have fingerprint zero and are clustered normally. Rows with
    null ids are clustered too, but are ignored when choosing the smallest id. Rows with duplicate ids
    are each clustered by their own text. Other columns are ignored.
    """
    clustered = _assign_cluster_representatives(
        documents, shingle_words, radius, tile_rows
    )
    return clustered.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 8192
) -> DataFrame:
    """Keep exactly one full row per cluster, choosing the smallest id (see `cluster_near_duplicates`)."""
    key_col = get_unique_column_name(documents, "document")
    row_number_col = get_unique_column_name(documents, "copy")
    clustered = _assign_cluster_representatives(
        documents, shingle_words, radius, tile_rows
    )
    representatives = (
        clustered.filter(col("document") == col("leader"))
        .select(col("document").alias(key_col))
        .distinct()
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(documents["*"]).dropFields("text")))
    )
    # Spark would push a semi join below the window, where it cannot reuse the window's shuffle of the texts.
    return (
        documents.withColumn(
            key_col, document_key().cast(representatives.schema[key_col].dataType)
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, row_number_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges (`left`, `right`) that span each cluster of a deduplicated `fingerprint` column."""

    def find_tile_edges(batches: Batches) -> Batches:
        for tiles in rebatch_on_key_boundaries(batches, "tile", _ROW_BATCH_SIZE):
            values = tiles["fingerprint"].to_numpy()
            bounds = find_run_boundaries(tiles["tile"].to_numpy())
            roots = values[
                _find_component_roots(
                    len(values),
                    find_pairs_within_radius(
                        values, np.repeat(bounds[1:], np.diff(bounds)), radius
                    ),
                )
            ]
            yield pa.record_batch(
                {"left": values[values != roots], "right": roots[values != roots]}
            )

    masks = nested_literal(
        choose_table_masks(fingerprints.count(), radius), "array<bigint>"
    )
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    tiles = (
        _split_buckets_into_tiles(bucketed, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return tiles.mapInArrow(find_tile_edges, "left long, right long")


def choose_table_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two values within `radius` match under at least one.

    More bit fields mean more tables but smaller buckets. The count is chosen to minimize the estimated cost.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")

    def estimate_cost(num_fields: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (
            BITS * (num_fields - radius) / num_fields
        )
        return math.comb(num_fields, radius) * (
            _COMPARISONS_PER_SHUFFLED_ROW + bucket_rows / 2
        )

    num_fields = min(range(radius + 1, BITS + 1), key=estimate_cost)
    field_masks = [
        sum(1 << bit for bit in range(first_bit, BITS, num_fields))
        for first_bit in range(num_fields)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(field_masks, num_fields - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_cluster_representatives(
    documents: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and cluster representative key (`leader`)."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in each_value(texts)], pa.int64()
        )

    fingerprinted = documents.select(
        document_key().alias("document"),
        fingerprint_udf(text_bytes()).alias("fingerprint"),
    )
    fingerprinted = stage(fingerprinted, "fingerprints")
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("best")),
        "distinct-fingerprints",
    )

    components = connected_components(
        find_spanning_edges(distinct, radius, tile_rows)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left")
    members = stage(
        members.withColumn("component", coalesce("component", "fingerprint")),
        "fingerprint-components",
    )
    representatives = members.groupBy("component").agg(
        F.min("best")["document"].alias("leader")
    )
    assignments = lookup_join(
        members.drop("best"),
        representatives,
        ["component"],
        "inner",
        spread_by=["fingerprint"],
    )
    return lookup_join(
        fingerprinted,
        assignments.drop("component"),
        ["fingerprint"],
        "inner",
        spread_by=["document"],
    )


def _split_buckets_into_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Assign one `tile` per bucket. Oversized buckets are split into half tiles, and each pair forms a tile."""
    sizes = bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
    oversized = stage(
        sizes.select("bucket", ceil(2 * col("count") / tile_rows).alias("halves")),
        "crowded-buckets",
    )
    num_splits = coalesce("halves", lit(1))
    split_id = pmod(xxhash64("fingerprint"), num_splits)
    paired_id = pmod(split_id + col("shift"), num_splits)
    return (
        lookup_join(bucketed, oversized, ["bucket"], "left", spread_by=["fingerprint"])
        .withColumn(
            "shift", explode(sequence(least(num_splits - 1, lit(1)), num_splits - 1))
        )
        .select(
            "fingerprint",
            xxhash64(
                "bucket", least(split_id, paired_id), greatest(split_id, paired_id)
            ).alias("tile"),
        )
    )


def _find_component_roots(
    num_nodes: int, edge_batches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    for edges in edge_batches:
        endpoints = roots[np.stack(edges)]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
    return roots
