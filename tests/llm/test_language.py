"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import zlib

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows
from wardpost.llm.language import fit_language_model, identify_language
from wardpost.llm.queries import predicted_languages

# Synthetic languages. The second is written in two scripts.
FIRST_LANGUAGE_SYLLABLES = "ba ko ri tu men sal ö ve ny pra el dis"
SECOND = "zu fiq wha gge jix oo chu"
SECOND_CYRILLIC = "жу фи ща ге ды оо чу"


def test_handles_multiple_centroids_rejection_and_edge_cases(spark):
    variants = [
        ("aa", FIRST_LANGUAGE_SYLLABLES),
        ("bb", SECOND),
        ("bb", SECOND_CYRILLIC),
    ]
    train_rows = [
        (lang, prose(seed, 40 + seed, syllables))
        for lang, syllables in variants
        for seed in range(40)
    ]
    train_rows += [
        (None, "no language"),
        ("cc", None),
        ("cc", "123"),
        *[train_rows[0]] * 60,
    ]
    model = fit_language_model(
        with_conflicting_columns(
            create_df(spark, "lang string, text string", train_rows)
        ),
        3,
        30,
    )
    assert model.languages == ["aa", "bb"]
    assert list(model.owners).count(1) > 1

    test_rows = [
        *(
            (doc_id, prose(100, 60, syllables).upper())
            for doc_id, (_, syllables) in enumerate(variants)
        ),
        (3, prose(100, 60, "λα μπι θο ξε ψυ")),
        (4, "12 + 34 = 46 🙂"),
        (5, f"{prose(1, 50, FIRST_LANGUAGE_SYLLABLES)} {prose(2, 160_000, SECOND)}"),
    ]
    predictions_df = documents(spark, test_rows + EDGE_CASE_DOCUMENTS).withColumn(
        "language", identify_language(model)
    )
    rows = collect_sorted_rows(predictions_df, "doc_id", "language.*")
    predictions = {doc_id: (lang, rejected) for doc_id, lang, _, rejected in rows}
    assert len(rows) == len(test_rows + EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for _, _, score, _ in rows)
    assert [predictions[doc_id] for doc_id in range(3)] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert predictions[3] in {("aa", True), ("bb", True)}
    assert (predictions[5][0], predictions[2**62][0]) == ("bb", "aa")
    assert {predictions[doc_id] for doc_id in (4, 9000, 9001, 9002)} == {("und", True)}


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_flags = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(30)]
    rows = [
        {
            "doc_id": doc_id,
            "text": prose(doc_id, 30, SECOND if held_out else FIRST_LANGUAGE_SYLLABLES),
            "lang": "bb" if held_out else "aa",
        }
        for doc_id, held_out in enumerate(held_out_flags)
    ]
    predictions_df = predicted_languages(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (*row, "aa") for row in enumerate(held_out_flags)
    ]


def test_held_out_accuracy(spark, data_dir):
    languages = dict(stored(data_dir, "documents", "doc_id", "lang"))
    held_out = collect_sorted_rows(
        predicted_languages(spark, data_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert (
        sum(languages[doc_id] == lang for doc_id, lang, _ in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
    assert sum(rejected for *_, rejected in held_out) <= 0.03 * len(held_out)
