"""Tests for cost-balanced packing: sequence assignment and packing every token exactly once."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, stored
from tests.support import collect_sorted_rows
from wardpost.llm.packing import AttentionCost, balance, pack_documents
from wardpost.llm.queries import packed_pieces
from wardpost.llm.tokens import Vocabulary

QUADRATIC_COST = AttentionCost(linear=0, quadratic=1)


def get_placement_lengths(sequences):
    return [[placement.length for placement in placements] for placements in sequences]


def pack_brute_force(lengths, capacity, cost):
    sequences = [[] for _ in range(math.ceil(sum(lengths) / capacity))]
    pending = sorted(lengths)
    while pending:
        length = pending.pop()
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            min(candidates, key=lambda sequence: sum(map(cost, sequence))).append(
                length
            )
        else:
            shortest = min(sequences, key=sum)
            shortest.append(capacity - sum(shortest))
            pending = sorted([*pending, length - shortest[-1]])
    return sequences


def test_assigns_to_lowest_cost_sequence_instead_of_shortest():
    assert get_placement_lengths(balance([6, 4, 3, 2], 10, QUADRATIC_COST)) == [
        [6],
        [4, 3, 2],
    ]
    assert get_placement_lengths(
        balance([6, 4, 3, 2], 10, AttentionCost(quadratic=0))
    ) == [[6, 2], [4, 3]]


def test_splits_documents_exceeding_remaining_capacity():
    assert balance([7, 7, 6], 10, QUADRATIC_COST) == [
        [(0, 0, 7), (2, 0, 3)],
        [(1, 0, 7), (2, 3, 3)],
    ]
    assert balance([], 10, QUADRATIC_COST) == []


def test_heap_assignment_matches_brute_force():
    for seed in range(30):
        lengths = random.Random(seed).choices(range(1, 65), k=80)
        assert get_placement_lengths(
            balance(lengths, 64, QUADRATIC_COST)
        ) == pack_brute_force(lengths, 64, QUADRATIC_COST)


def test_cost_variance_is_lower_than_sequential_packing():
    lengths = random.Random(0).choices(range(20, 600), k=2000)
    balanced_costs = [
        sum(map(QUADRATIC_COST, sequence))
        for sequence in get_placement_lengths(balance(lengths, 2048, QUADRATIC_COST))
    ]
    stream = np.repeat(np.arange(len(lengths)), lengths)
    chunks = stream[: len(stream) // 2048 * 2048].reshape(-1, 2048)
    sequential_costs = [
        int((np.unique(chunk, return_counts=True)[1] ** 2).sum()) for chunk in chunks
    ]
    assert statistics.stdev(balanced_costs) < statistics.stdev(sequential_costs) / 10


def test_packs_edge_cases_losslessly_regardless_of_partitioning(spark, ids_of):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, prose(i, i)) for i in range(80)),
        *[(7, prose(1, 30))] * 700,
    ]
    input_df = documents(spark, rows)
    vocabulary = Vocabulary.load(1)
    sequences = collect_sorted_rows(
        pack_documents(input_df, vocabulary, capacity=128, pool_bytes=5000)
    )
    assert sequences == collect_sorted_rows(
        pack_documents(
            input_df.repartition(5), vocabulary, capacity=128, pool_bytes=5000
        )
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)

    packed_tokens = Counter()
    for _, n_tokens, _, token_bytes, pieces in sequences:
        token_ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert (
            len(token_ids)
            == n_tokens
            == sum(piece["length"] for piece in pieces)
            <= 128
        )
        for piece in pieces:
            indexed_tokens = enumerate(
                token_ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            packed_tokens.update((piece["doc_id"], *token) for token in indexed_tokens)
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 1])
    )


def test_query_packs_all_documents_with_minimal_padding(spark, small_data_dir, ids_of):
    tokens_by_doc = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in stored(small_data_dir, "documents", "doc_id", "text")
    }
    pieces = collect_sorted_rows(packed_pieces(spark, small_data_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, crc, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(tokens_by_doc[doc_id]))
        assert crc == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_lengths[doc_id] += length
    for sequence_id, offset, length in sorted(
        (piece[5], piece[6], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) == math.ceil(sum(doc_lengths.values()) / 2048)
