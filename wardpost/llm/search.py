"""Exact top-k inner product search over a forest of M-trees (see `mtree`).

Vectors are hash-partitioned into trees of bounded size, which are built once and stored with one row
per page. Each query block searches every tree, and the per-tree results are merged into a global top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardpost.llm import mtree
from wardpost.llm.frames import LARGE_ROW_PARQUET_OPTIONS, stage

_PAGE_SCHEMA = (
    "tree long, page long, ids array<long>, points array<double>, to_parent array<double>, "
    "radii array<double>, children array<long>"
)
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class VectorIndex:
    """The stored `pages` of `trees` M-trees, each indexing about `tree_rows` vectors of length `dimensions`."""

    pages: DataFrame
    trees: int
    tree_rows: int
    dimensions: int


def build_index(
    vectors: DataFrame, tree_values: int = 1 << 20, page_size: int = 128
) -> VectorIndex:
    """Index rows of `vec_id` and a numeric array `vector`, with about `tree_values` components per tree.

    Rows are skipped if the id or vector is null, or if any component is null or non-finite. Shorter
    vectors are zero-padded. Rows with duplicate ids are all indexed. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    row_count, max_length = valid_vectors.agg(
        F.count("*"), F.max(size("vector"))
    ).first()
    dimensions = max_length or 1
    tree_rows = max(tree_values // dimensions, 1)
    num_trees = max(math.ceil(row_count / tree_rows), 1)

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by([("vec_id", "ascending"), ("draw", "ascending")])
        pages = mtree.build(
            group["vec_id"].to_numpy(),
            _to_matrix(group["vector"], dimensions),
            page_size,
        )
        fields = {
            name: [values.ravel() for values in field]
            for name, field in zip(mtree.Page._fields, zip(*pages))
        }
        return pa.table(
            {
                "tree": pa.repeat(group["tree"][0], len(pages)),
                "page": np.arange(len(pages)),
                **fields,
            }
        )

    bucketed = valid_vectors.withColumn(
        "draw", xxhash64("vec_id", "vector")
    ).withColumn("tree", pmod("draw", lit(num_trees)))
    pages = stage(
        bucketed.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA),
        "tree-pages",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    return VectorIndex(pages, num_trees, tree_rows, dimensions)


def top_inner_products(
    index: VectorIndex, queries: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties are broken by the smaller `vec_id`. If there are fewer than `k` candidates, all are returned.
    With `exclude_self`, rows that share the query's id are excluded. Scores are doubles, so they are
    exact for integer inputs while the sums stay below 2^53. Queries (`vec_id`, `vector`) are filtered
    like indexed rows and deduplicated by id, keeping the lexicographically smallest vector.
    """
    dimensions = index.dimensions
    queries = stage(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        "queries",
    )
    num_blocks = max(math.ceil(queries.count() / index.tree_rows), 1)

    def search_tree(page_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        pages = [
            _row_to_page(row, dimensions)
            for row in page_rows.sort_by("page").to_struct_array()
        ]
        results = [
            _build_results_table(
                np.zeros(0, np.int64), np.zeros((0, k), np.int64), np.zeros((0, k))
            )
        ]
        for start in range(0, len(query_rows) if pages else 0, _QUERY_BATCH_SIZE):
            batch = query_rows.slice(start, _QUERY_BATCH_SIZE)
            query_ids = batch["vec_id"].to_numpy()
            matches = mtree.search(
                pages,
                _to_matrix(batch["vector"], dimensions),
                k,
                query_ids if exclude_self else None,
            )
            results.append(_build_results_table(query_ids, matches.ids, matches.scores))
        return pa.concat_tables(results)

    pages = index.pages.withColumn("block", _explode_range(num_blocks))
    replicated_queries = queries.withColumns(
        {
            "block": pmod(xxhash64("vec_id"), lit(num_blocks)),
            "tree": _explode_range(index.trees),
        }
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        pages.groupBy("tree", "block")
        .cogroup(replicated_queries.groupBy("tree", "block"))
        .applyInArrow(search_tree, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    return typed.filter(col("vec_id").isNotNull() & all_finite)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond `dimensions` cannot affect scores and are dropped."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _row_to_page(row: pa.StructScalar, dimensions: int) -> mtree.Page:
    page = mtree.Page(*(row[name].values.to_numpy() for name in mtree.Page._fields))
    return page._replace(points=page.points.reshape(-1, dimensions + 1))


def _build_results_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    query_idx, match_idx = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[query_idx, match_idx],
            "score": scores[query_idx, match_idx],
        }
    )
