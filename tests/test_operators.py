"""Tests for the generic operators: correctness against brute-force references, and handling of skewed keys."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import create_df, get_physical_plan, collect_sorted_rows
from wardpost.operators import ordered, similarity
from wardpost.operators.components import connected_components
from wardpost.operators.joins import lookup_join, salted_join
from wardpost.operators.numbering import assign_ids
from wardpost.operators.quantiles import exact_percentiles
from wardpost.operators.ranges import compute_covering_ranges, in_ranges
from wardpost.operators.similarity import find_similar_pairs
from wardpost.operators.skew import MIN_SLICE_ROWS_SETTING, plan_balanced_partitioning
from wardpost.sources.workspace import materialize


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_ordered_scan_matches_brute_force(spark, at_any_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, f"k{position % 9}"]),
            position,
            rng.choice([None, -3, 1, 8]),
        )
        for position in range(300)
    ]
    df = create_df(
        spark, "key string, place long, value long", rng.sample(rows, len(rows))
    )
    result = ordered.plan_ordered_groups(df, ["key"], ["place"]).scan(
        df,
        number=ordered.row_number(),
        before=ordered.previous("value"),
        after=ordered.lead_value("value"),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("place"),
        low=ordered.preceding_min("value"),
        high=ordered.preceding_max("value"),
    )
    assert result.count() == len(rows)
    for key, position, value, *actual in result.collect():
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        non_null = [v for v in preceding if v is not None]
        assert actual == [
            len(preceding) + 1,
            preceding[-1] if preceding else None,
            following[0] if following else None,
            sum(non_null) + (value or 0),
            sum(p for k, p, _ in rows if k == key),
            min(non_null, default=None),
            max(non_null, default=None),
        ]


def test_assigns_contiguous_ids_in_key_order(spark, at_any_size):
    keys = [-(2**63), -7, *range(100), *range(2**62, 2**62 + 100), 2**63 - 1]
    df = create_df(
        spark, "key long, children int", [(key, key % 3) for key in reversed(keys)]
    )
    assert collect_sorted_rows(
        assign_ids(df, ["key"], "id", after=2**40), "key", "id"
    ) == [(key, 2**40 + position) for position, key in enumerate(keys, 1)]
    assert collect_sorted_rows(
        assign_ids(df, ["key"], "id", size=col("children")), "key", "id"
    ) == [
        (key, 1 + sum(prev_key % 3 for prev_key in keys[:position]))
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, at_any_size, how):
    keys = ["hot", "hot", "hot", None, "absent", "cold"] * 40
    df = create_df(spark, "id long, key string", list(enumerate(keys)))
    dim_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
    )
    assert collect_sorted_rows(
        lookup_join(df, dim_df, ["key"], how, ["id"])
    ) == collect_sorted_rows(df.join(dim_df, "key", how))


def test_lookup_join_respects_broadcast_threshold(spark, set_conf):
    df = spark.range(10)
    dim_df = materialize(spark.range(1000), "table")
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, dim_df, ["id"], "left", ["id"])
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100b")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, dim_df, ["id"], "left", ["id"])
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, as_if_large):
    df = create_df(spark, "key long, id long", [(1, n) for n in range(50)])
    with pytest.raises(ValueError, match="full"):
        salted_join(df, df, ["key"], "full", ["id"])
    with pytest.raises(TypeError, match="differ in type"):
        salted_join(df, create_df(spark, "key int", [(1,)]), ["key"], "inner", ["id"])


@pytest.mark.parametrize("operator", ["join", "scan", "ids", "repartition"])
def test_hot_key_is_split_across_partitions(spark, set_conf, operator):
    set_conf(MIN_SLICE_ROWS_SETTING, "1000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(100_000, numPartitions=4).withColumn(
        "key", col("id") % 2 * col("id")
    )
    builders = {
        "join": lambda: lookup_join(
            df, df.groupBy("key").agg(F.count("*").alias("n")), ["key"], "inner", ["id"]
        ),
        "scan": lambda: ordered.plan_ordered_groups(df, ["key"], ["id"]).scan(
            df, n=ordered.row_number()
        ),
        "ids": lambda: assign_ids(df, ["id"], "n"),
        "repartition": lambda: df.repartition(
            8, *plan_balanced_partitioning(df, ["key"], ["id"])
        ).toDF("n", "key"),
    }
    partition_sizes = [
        n
        for _, n in builders[operator]()
        .groupBy(spark_partition_id())
        .agg(F.count("n"))
        .collect()
    ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


def test_exact_percentiles(spark, at_any_size):
    rng = random.Random(2)
    values = {
        "many": [rng.randrange(-50, 50) for _ in range(200)],
        None: [4, 9, None],
        "unknown": [None],
    }
    histogram = [
        (key, *entry)
        for key, group in values.items()
        for entry in Counter(group).items()
    ]
    result = exact_percentiles(
        create_df(spark, "key string, v long, n long", histogram),
        ["key"],
        "v",
        "n",
        p50=50,
        p90=90,
    )
    assert result.count() == len(values)
    for key, total, non_null_count, *actual in result.collect():
        non_null = sorted(value for value in values[key] if value is not None)
        assert (total, non_null_count) == (len(values[key]), len(non_null))
        assert actual == [
            non_null[math.ceil(len(non_null) * pct / 100) - 1] if non_null else None
            for pct in (50, 90)
        ]


@pytest.mark.parametrize(
    "links_per_collapse", [1, 1_000_000], ids=["stars only", "with collapsing"]
)
def test_connected_components_of_chains_hubs_and_cycles(
    spark, at_any_size, links_per_collapse
):
    rng = random.Random(3)
    shuffled_chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((2**62, leaf) for leaf in range(-50, -1)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
        (9000, 9000),
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    result = connected_components(
        create_df(spark, "a long, b long", [*edges, *edges[:5], (7, None)]),
        links_per_collapse,
    )
    assert collect_sorted_rows(result) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize(
    "crowd_size", [0, 4, 1_000_000], ids=["deletions only", "both", "pieces only"]
)
def test_similar_pairs_match_brute_force(spark, at_any_size, crowd_size):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab😀", k=rng.randrange(1, 10))) for _ in range(250)}
    for _ in range(60):
        start = rng.randrange(16)
        texts.add(
            "the quick brown fox"[:start]
            + rng.choice(["", "x", "xy"])
            + "the quick brown fox"[start + 1 :]
        )
    rows = [(i, i % 2, text) for i, text in enumerate(sorted(texts))]
    expected = [
        (left_id, right_id, distance)
        for (left_id, left_block, left_text), (
            right_id,
            right_block,
            right_text,
        ) in combinations(rows, 2)
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= 2
    ]
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                create_df(spark, "id long, block int, text string", rows), crowd_size
            )
        )
        == expected
    )


def test_long_texts_with_shared_prefix_use_few_signatures_without_truncation(spark):
    rng = random.Random(5)
    texts = ["x" * 100 + "".join(rng.choices("abcdefgh", k=200)) for _ in range(300)]
    texts += [texts[0][:-1] + "?", texts[1][:150] + texts[1][151:] + "?"]
    texts_df = create_df(
        spark,
        "id long, block int, text string",
        [(i, 1, text) for i, text in enumerate(texts)],
    )
    assert similarity._deletion_signatures(texts_df).count() < 50 * len(texts)
    assert collect_sorted_rows(find_similar_pairs(texts_df)) == [
        (0, 300, 1),
        (1, 301, 2),
    ]


@pytest.mark.parametrize("count", [0, 5, 500, 20_000])
def test_bounded_number_of_ranges_covers_all_values(spark, count):
    values_df = create_df(
        spark, "value long", [(None,), *((i**2 * (-1) ** i,) for i in range(count))]
    )
    ranges = compute_covering_ranges(values_df, col("value"), bucket_bits=1)
    assert len(ranges) <= 32
    assert values_df.filter(in_ranges("value", ranges)).count() == count
    assert count != 5 or ranges == [(-10, -9), (-2, 1), (4, 5), (16, 17)]


def test_signatures_are_never_broadcast(spark):
    texts_df = materialize(
        spark.range(50).select("id", lit(1).alias("block"), F.hex("id").alias("text")),
        "texts",
    )
    assert "Broadcast" not in get_physical_plan(find_similar_pairs(texts_df))
