"""Score document quality with a byte-level convolutional network (see `convnet`)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from wardpost.llm.batches import batch_by_size, each_value
from wardpost.llm.convnet import CHUNK_BYTES, ConvNet, chunk_texts, train
from wardpost.llm.frames import text_bytes

_TEXT_BATCH_BYTES = 1 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4096,
    max_chunks: int = 16,
    steps: int = 400,
) -> ConvNet:
    """Train a quality classifier using text as the only feature.

    `labels` has `doc_id` and a `label` of 1 for good and 0 for bad. Training uses at most
    `max_documents` labelled documents, sampled by id hash, and at most `max_chunks` evenly spaced
    chunks per document.

    Null ids and labels are ignored. For duplicate ids, labels are averaged and the lexicographically
    smallest text is used. If there are no labelled documents, every score is 0.5.
    """
    mean_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        samples = []
        for text in each_value(texts):
            chunks, _ = chunk_texts([text])
            indices = (
                np.linspace(0, len(chunks) - 1, min(len(chunks), max_chunks))
                .round()
                .astype(int)
            )
            samples.append(chunks[indices].tobytes())
        return pa.array(samples, pa.binary())

    training_table = (
        documents.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", sample_chunks("text").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in training_table["chunks"].to_pylist()
    ]
    return train(examples, training_table["label"].to_numpy(), steps)


def quality_score(model: ConvNet) -> Column:
    """Return the probability that the `text` column is good quality, computed over the full text.

    Null text is scored as empty. Rows are scored independently, without a shuffle.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(batch)
            for batch in batch_by_size(each_value(texts), _TEXT_BATCH_BYTES)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text_bytes())
