"""Tests for benchmark decontamination against a brute-force comparison of all document-item pairs."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from wardpost.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from wardpost.llm.queries import benchmark_matches

ITEM_SIZES = [5, 6, 9, 14, 20, 37, 54, 130, 700]
BENCHMARK_ITEMS = [(size, prose(size + 5000, size)) for size in ITEM_SIZES] + [
    (1, None),
    (2, "?!"),
    (3, "one"),
    (None, prose(77, 20)),
]
ITEM_TEXT_BY_ID = dict(BENCHMARK_ITEMS)
WORDS = ITEM_TEXT_BY_ID[54].split()
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (
            size,
            f"{prose(size, 3 * size)} {ITEM_TEXT_BY_ID[size]} {prose(size + 1, 5000)}",
        )
        for size in ITEM_SIZES
    ),
    (1000, " ".join(WORDS[:44])),
    (1001, " ".join(WORDS[:43])),
    (1002, f"{' '.join(WORDS[27:])} {prose(3, 9000)} {' '.join(WORDS[:27])}"),
    (1003, "“" + ITEM_TEXT_BY_ID[20].upper().replace(" ", ",\n") + "”"),
    (1004, replace_words(ITEM_TEXT_BY_ID[130], 30, 60, 90)),
    (1005, replace_words(ITEM_TEXT_BY_ID[20], 10)),
    (
        1006,
        f"one {ITEM_TEXT_BY_ID[14]}. {ITEM_TEXT_BY_ID[37]} {ITEM_TEXT_BY_ID[14]} {ITEM_TEXT_BY_ID[None]}",
    ),
    (None, ITEM_TEXT_BY_ID[9]),
    *[(1007, ITEM_TEXT_BY_ID[6])] * 2,
]


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_contamination_brute_force(rows, items):
    shingled_docs, shingled_items = (
        [(key, get_shingles(text)) for key, text in records]
        for records in (rows, items)
    )
    return Counter(
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    )


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(index_bytes=8000)],
    ids=["one index", "in blocks"],
)
def test_detection_and_filtering_match_brute_force(spark, benchmark, rule):
    input_df = documents(spark, ROWS)
    matches = collect_sorted_rows(find_contamination(input_df, benchmark, rule))
    assert Counter(matches) == find_contamination_brute_force(ROWS, BENCHMARK_ITEMS)
    assert {row[0] for row in matches} == {
        None,
        *ITEM_SIZES,
        1000,
        1002,
        1003,
        1004,
        1006,
        1007,
        9003,
    }

    clean_df = drop_contaminated(input_df, benchmark, rule)
    assert clean_df.columns == input_df.columns
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        row
        for row in ROWS
        if not find_contamination_brute_force([row], BENCHMARK_ITEMS)
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_query_matches_brute_force_without_shuffle(spark, small_data_dir):
    matches_df = benchmark_matches(spark, small_data_dir)
    assert "Exchange" not in get_physical_plan(matches_df)
    items = stored(small_data_dir, "benchmark", "item_id", "text")
    expected = find_contamination_brute_force(
        stored(small_data_dir, "documents", "doc_id", "text"), items
    )
    assert Counter(collect_sorted_rows(matches_df)) == expected != Counter()
