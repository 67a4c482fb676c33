"""Pack documents into full training sequences with balanced compute cost.

When attention is restricted to each chunk, a sequence with one long chunk costs more than one with
many short chunks, and the most expensive sequence determines the training step time. Chunks are
therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardpost.llm.batches import (
    Batches,
    build_binary_array,
    batch_by_size,
    split_batches_by_key,
    concat_ranges,
)
from wardpost.llm.frames import text_bytes
from wardpost.llm.tokens import Vocabulary, make_document_encoder

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a chunk, in units of the dense-layer cost of one token.

    A transformer layer of width h takes 24*h^2*n operations in its dense layers and 4*h*n^2 in
    attention, so the quadratic coefficient is 1 / (6*h). The default assumes h = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, num_tokens: int) -> float:
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Placement(NamedTuple):
    """A slice of `length` tokens from `item`, starting at offset `skipped`."""

    item: int
    skipped: int
    length: int


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `cost`, `ids` and `pieces`.

    `ids` holds unpadded token ids as little-endian uint32. Each entry in `pieces` describes a chunk:
    its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, and its `offset`
    in the sequence. Every token of every document belongs to exactly one chunk.

    Chunks are hash-partitioned into pools covering about `pool_bytes` of text. Each pool is packed
    independently and leaves less than one sequence of unused capacity. Sequence ids are unique but
    not consecutive, and are deterministic across partitionings and retries.

    A null or empty text produces only the end token. Long texts are split every `capacity` tokens.
    Rows with null or duplicate ids are packed normally, ties are broken by id, and other columns
    are ignored.
    """
    texts_df = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    pool_key = pmod(
        xxhash64("doc_id", "start", "ids"), lit(math.ceil(total_bytes / pool_bytes))
    )
    id_type = vocabulary.id_type

    def pack_pools(batches: Batches) -> Batches:
        for pool_id, keyed_batches in groupby(
            split_batches_by_key(batches, "pool"), itemgetter(0)
        ):
            sequence_ids = count(pool_id << 32)
            # A pool only grows large enough to be split here if a heavily duplicated row skews it.
            for batch_group in batch_by_size(
                map(itemgetter(1), keyed_batches), 16 * pool_bytes, attrgetter("nbytes")
            ):
                chunks = pa.Table.from_batches(batch_group).to_pylist()
                sequences = _build_sequences(
                    chunks, sequence_ids, id_type, capacity, cost
                )
                yield pa.RecordBatch.from_pylist(list(sequences), _SEQUENCE_SCHEMA)

    return (
        _tokenize_and_chunk(texts_df, vocabulary, capacity)
        .withColumn("pool", pool_key)
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "start", "doc_tokens", "ids")
        .mapInArrow(pack_pools, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def balance(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Placement]]:
    """Bin-pack items into the fewest sequences, longest first, each into the lowest-cost sequence it fits.

    An item that fits nowhere fills the sequence with the most free space, and its remainder is requeued.
    """
    sequences: list[list[Placement]] = [
        [] for _ in range(math.ceil(sum(lengths) / capacity))
    ]
    free_space = [capacity] * len(sequences)
    seq_costs = [0.0] * len(sequences)
    candidate_heap = [(0.0, seq_idx) for seq_idx in range(len(sequences))]
    deferred_heap: list[tuple[int, int]] = []
    pending_items = sorted((-length, item, 0) for item, length in enumerate(lengths))

    while pending_items:
        neg_length, item, start = heapq.heappop(pending_items)
        length = -neg_length
        while deferred_heap and free_space[deferred_heap[0][1]] >= length:
            _, seq_idx = heapq.heappop(deferred_heap)
            heapq.heappush(candidate_heap, (seq_costs[seq_idx], seq_idx))
        while candidate_heap and free_space[candidate_heap[0][1]] < length:
            _, seq_idx = heapq.heappop(candidate_heap)
            heapq.heappush(deferred_heap, (-free_space[seq_idx], seq_idx))

        _, seq_idx = heapq.heappop(candidate_heap or deferred_heap)
        placed_length = min(length, free_space[seq_idx])
        sequences[seq_idx].append(Placement(item, start, placed_length))
        free_space[seq_idx] -= placed_length
        seq_costs[seq_idx] += cost(placed_length)
        if free_space[seq_idx]:
            heapq.heappush(candidate_heap, (seq_costs[seq_idx], seq_idx))
        if placed_length < length:
            heapq.heappush(
                pending_items, (placed_length - length, item, start + placed_length)
            )
    return sequences


def _tokenize_and_chunk(
    texts_df: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    encode = make_document_encoder(texts_df.sparkSession, vocabulary)

    def chunk_documents(batches: Batches) -> Batches:
        for encoded in encode(batches):
            doc_tokens = np.diff(encoded.offsets)
            chunk_counts = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            token_ids = build_binary_array(
                encoded.ids,
                np.append(encoded.offsets[doc_idx] + starts, len(encoded.ids)),
            )
            columns = [
                encoded.doc_ids.take(doc_idx),
                starts,
                doc_tokens[doc_idx],
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "doc_tokens", "ids"])

    return texts_df.mapInArrow(
        chunk_documents, "doc_id long, start long, doc_tokens long, ids binary"
    )


def _build_sequences(
    chunks: list[dict],
    sequence_ids: Iterator[int],
    id_type: np.dtype,
    capacity: int,
    cost: AttentionCost,
) -> Iterator[dict]:
    token_ids = [np.frombuffer(chunk["ids"], id_type) for chunk in chunks]
    for placements in balance([len(ids) for ids in token_ids], capacity, cost):
        chunk_metadata, token_slices, offset = [], [], 0
        for item, start, length in placements:
            chunk = chunks[item]
            chunk_metadata.append(
                (
                    chunk["doc_id"],
                    chunk["start"] + start,
                    length,
                    chunk["doc_tokens"],
                    offset,
                )
            )
            token_slices.append(token_ids[item][start : start + length])
            offset += length
        yield {
            "sequence_id": next(sequence_ids),
            "n_tokens": offset,
            "cost": sum(cost(len(tokens)) for tokens in token_slices),
            "ids": np.concatenate(token_slices, dtype="<u4").tobytes(),
            "pieces": chunk_metadata,
        }
