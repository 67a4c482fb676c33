"""Tests for the CNN quality classifier: numerical correctness and held-out accuracy."""

import zlib

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, stored, write_corpus
from tests.support import create_df, collect_sorted_rows
from wardpost.llm import convnet
from wardpost.llm.quality import fit_quality_model, quality_score
from wardpost.llm.queries import quality_scores


def junk(seed, words):
    return prose(seed, words).replace(" ", "$$$ ")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("length", [8, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).integers(0, 250, length, dtype=np.uint8)
    chunks, counts = convnet.chunk_texts([b"", text.tobytes(), b"\xfe" * 9])
    windows = {
        bytes(window)
        for chunk in chunks[1 : 1 + counts[1]]
        for window in sliding_window_view(chunk, 8)
    }
    assert {window for window in windows if 0xFF not in window} == set(
        map(bytes, sliding_window_view(text, 8))
    )


def test_gradients_match_finite_differences():
    texts = [np.random.default_rng(seed).bytes(248) for seed in range(4)]
    chunks = convnet.chunk_texts(texts)[0].reshape(4, 2, -1)
    labels = np.array([1.0, 0, 0, 1])
    network = convnet.ConvNet(
        *(
            param.astype(float)
            for param in convnet.train(list(chunks), 1 - labels, steps=3)
        )
    )

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(chunks, labels)
    ):
        step = 1e-7 * np.random.default_rng(0).normal(size=weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network._replace(**{name: weights - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


def test_scores_full_text_and_handles_edge_cases(spark):
    train_rows = [
        (doc_id, (junk, prose)[doc_id % 2](doc_id, 60)) for doc_id in range(80)
    ] + EDGE_CASE_DOCUMENTS
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (3, None),
        (9006, 1),
        (9006, 1),
        (555, 0),
    ]
    model = fit_quality_model(
        documents(spark, train_rows),
        create_df(spark, "doc_id long, label int", labels),
        60,
        steps=80,
    )

    test_rows = [
        (1, f"{prose(500, 3000)} {junk(501, 30_000)}"),
        (2, f"{junk(502, 3000)} {prose(503, 30_000)}"),
    ]
    scores = collect_sorted_rows(
        documents(spark, test_rows + EDGE_CASE_DOCUMENTS).select(
            "doc_id", quality_score(model)
        )
    )
    assert len(scores) == 2 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] < 0.3 < dict(scores)[2]
    assert dict(scores)[9000] == pytest.approx(dict(scores)[9001])


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [{"doc_id": doc_id, "text": prose(doc_id, 30)} for doc_id in range(40)]
    labels = [
        {"doc_id": doc_id, "quality": 0} for doc_id in range(40) if is_held_out(doc_id)
    ]
    scores_df = quality_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, is_held_out(doc_id), 0.5, 1) for doc_id in range(40)
    ]


def test_held_out_accuracy(spark, data_dir):
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_sorted_rows(quality_scores(spark, data_dir))
    assert [row[:1] for row in scored_rows] == sorted(
        stored(data_dir, "documents", "doc_id")
    )
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
