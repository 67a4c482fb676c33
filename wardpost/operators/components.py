"""Exact connected components for graphs of any diameter.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The iteration count grows only logarithmically with component size.
Between iterations, each task contracts the components within its partition, and leaf nodes are
pruned and reattached at the end, so each iteration processes far fewer edges than the previous one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from wardpost.operators.joins import lookup_join
from wardpost.session import register_pickle_by_value
from wardpost.sources.workspace import materialize

register_pickle_by_value(__name__)

# Limits task memory to a few hundred megabytes.
_MAX_EDGES_PER_CONTRACTION = 2_000_000


def connected_components(
    input_edges: DataFrame, edges_per_contraction: int = _MAX_EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's smallest node id.

    `input_edges` has two columns of 64-bit ids. The output omits the smallest node of each component
    and any isolated nodes.
    """
    left, right = input_edges.columns
    edges = _normalize_edges(
        input_edges.select(greatest(left, right), least(left, right))
    )
    edge_history = []
    while True:
        edges = materialize(
            _contract_within_partitions(edges, edges_per_contraction), "links"
        )
        internal_edges = materialize(_drop_leaf_edges(edges), "inner-links")
        if internal_edges.isEmpty():
            break
        edge_history.append(edges)
        edges = _small_star(materialize(_large_star(internal_edges), "links"))

    components = edges.distinct()
    for previous_edges in reversed(edge_history):
        components = materialize(
            _remap_parents(previous_edges.unionByName(components), components),
            "components",
        )
    return components.withColumnRenamed("parent", "component")


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    """Convert (larger, smaller) id pairs to distinct (`node`, `parent`) edges, dropping self-loops."""
    return pairs.toDF("node", "parent").filter(col("node") != col("parent")).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _remap_parents(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's parent with its target in `mapping`, if any. `mapping` has one row per node."""
    joined = lookup_join(
        edges, mapping.toDF("parent", "target"), ["parent"], "left", spread_by=["node"]
    )
    return _normalize_edges(joined.select("node", coalesce("target", "parent")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent."""
    return _remap_parents(edges, _get_min_parents(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other parents, to its smallest parent."""
    joined = lookup_join(
        edges, _get_min_parents(edges), ["node"], "inner", spread_by=["parent"]
    )
    source = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return _normalize_edges(joined.select(source, "lowest"))


def _drop_leaf_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges whose node has multiple parents or is itself a parent."""
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    internal_nodes = (
        endpoints.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("is_inner"))
        .filter("is_inner")
    )
    return lookup_join(
        edges, internal_nodes, ["node"], "left_semi", spread_by=["parent"]
    )


def _contract_within_partitions(
    edges: DataFrame, edges_per_contraction: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_contraction):
                buffer.append(batch.slice(start, edges_per_contraction))
                buffered_rows += len(buffer[-1])
                if buffered_rows >= edges_per_contraction:
                    yield _contract_to_stars(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, "node long, parent long")


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[has_parent], "parent": ids[roots[has_parent]]})
