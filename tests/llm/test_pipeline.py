"""Tests for the end-to-end corpus pipeline and for every query on empty or all-null tables."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from wardpost.llm import queries
from wardpost.llm.tables import SCHEMAS, read_corpus_table
from wardpost.sources.workspace import materialize

# Expected row count per query when every input table has two all-null rows.
NULL_INPUT_ROW_COUNTS = {
    queries.surrogate_texts: 2,
    queries.nearest_embeddings: 0,
    queries.repeated_substrings: 2,
    queries.simhash_groups: 2,
    queries.packed_pieces: 2,
    queries.benchmark_matches: 0,
    queries.token_file_contents: 2,
    queries.quality_scores: 2,
    queries.predicted_languages: 2,
    queries.url_verdicts: 2,
    corpus_pipeline.run: 1,
}


@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "nulls"])
@pytest.mark.parametrize(
    "query", NULL_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_empty_and_null_tables(spark, tmp_path, query, rows):
    corpus_dir = write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, [{}] * rows))
    assert len(query(spark, corpus_dir).collect()) == (
        NULL_INPUT_ROW_COUNTS[query] if rows else 0
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    # The email address is synthetic.
    benchmark_item = prose(700, 30)
    email = "kim.lee@mail.example.org"
    high_quality = {doc_id: prose(doc_id, 60) for doc_id in range(40)}
    low_quality = {
        doc_id: prose(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(40, 70)
    }
    injected = {
        100: prose(100, 4000),
        101: replace_words(prose(100, 4000), 0),
        102: high_quality[3],
    }
    injected |= {
        103: f"{prose(103, 300)} {benchmark_item}",
        104: f"{prose(104, 200)} {email}",
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [
                *(high_quality | low_quality | injected).items(),
                *EDGE_CASE_DOCUMENTS,
            ]
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id in high_quality)}
            for doc_id in range(10, 60)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_item}],
    )

    docs, doc_ids_by_stage = (
        with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents")),
        {},
    )
    input_dtypes = docs.dtypes
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage_fn(spark, docs, corpus_dir), stage_name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[stage_name] = {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.filter("doc_id BETWEEN 0 AND 999"), "doc_id"
            )
        }
    assert doc_ids_by_stage == {
        "quality": {*high_quality, *injected},
        "near_duplicates": {*high_quality, 100, 103, 104},
        "decontamination": {*high_quality, 100, 104},
        "personal_data": {*high_quality, 100, 104},
    }

    texts = collect_sorted_rows(docs, "text", "n_chars")
    assert all(
        email not in text and len(text) == n_chars for text, n_chars in texts if text
    )
    sequences = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir), "ids"
    )
    packed_tokens = np.frombuffer(b"".join(ids for (ids,) in sequences), "<u4")
    assert sorted(packed_tokens.tolist()) == sorted(
        token for text, _ in texts for token in [*ids_of(text), 1]
    )
