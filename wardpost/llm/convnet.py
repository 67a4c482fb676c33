"""A small byte-level convolutional text classifier, implemented in NumPy.

    overlapping chunks -> byte embeddings -> convolution -> max pooling per chunk -> hidden layer
                       -> mean pooling over the document's chunks -> probability

Max pooling detects which patterns are present in a chunk. Mean pooling weights low-quality content
by its share of the document, so a single bad chunk does not dominate the score of a long text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardpost.llm.batches import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 128

_FILTER_BYTES = 8
_EMBEDDING_SIZE = 8
_FILTERS = 48
_HIDDEN_UNITS = 24
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_CHUNK_BATCH_SIZE = 64
_DOCUMENTS_PER_STEP = 32
_CHUNKS_PER_DOCUMENT_AND_STEP = 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks of `CHUNK_BYTES` and return the chunks and the chunk count per text.

    Chunks overlap so that the filters cover every position. The last chunk is aligned to the end of
    its text. Texts shorter than one chunk, including empty texts, are padded.
    """
    stride = CHUNK_BYTES - _FILTER_BYTES
    lengths = np.array([len(text) for text in texts])
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // stride) + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = lengths_to_offsets(lengths)[text_idx] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_starts[text_idx]
    )
    chunks = sliding_window_view(
        np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8), CHUNK_BYTES
    )[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None],
        chunks[short_idx],
        _PADDING,
    )
    return chunks, counts


class ConvNet(NamedTuple):
    """Network weights: a few thousand parameters, regardless of the training data size."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        chunk_logits = np.concatenate(
            [self._hidden_layer(self._pooled(batch)) @ self.output for batch in batches]
        )
        totals = np.add.reduceat(
            chunk_logits, lengths_to_offsets(counts)[:-1], dtype=np.float64
        )
        return _sigmoid(totals / counts + self.output_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ConvNet":
        """Compute gradients of the mean log loss, given the same number of `chunks` per labelled document."""
        num_docs, chunks_per_doc, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        activations = self.filters.T @ windows.reshape(-1, len(self.filters)).T
        max_positions = activations.reshape(_FILTERS, len(chunks), -1).argmax(axis=2).T
        rows = np.arange(len(chunks))[:, None]
        max_windows = windows[rows, max_positions]
        pooled = np.einsum("cfw,wf->cf", max_windows, self.filters)
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(num_docs, -1).mean(
            axis=1
        ) + self.output_bias

        grad_chunk_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_doc) / len(
            chunks
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only through the window with each filter's highest activation.
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        max_window_bytes = (
            sliding_window_view(chunks, _FILTER_BYTES, axis=1)[rows, max_positions]
            .ravel()
            .astype(np.intp)
        )
        return ConvNet(
            embedding=np.stack(
                [
                    np.bincount(max_window_bytes, column, 256)
                    for column in grad_windows.T
                ],
                axis=1,
            ),
            filters=np.einsum("cfw,cf->wf", max_windows, grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunk_logits @ hidden,
            output_bias=grad_chunk_logits.sum(keepdims=True),
        )

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Return the maximum activation of each filter in each chunk.

        Windows that start a multiple of the filter width apart are contiguous in memory, so each
        offset takes a single matrix multiplication and no window is copied.
        """
        embedded = self.embedding.take(
            np.append(chunks, chunks[0, :_FILTER_BYTES]), axis=0
        )

        def convolve(offset: int) -> np.ndarray:
            windows = embedded[offset : offset + chunks.size].reshape(
                -1, len(self.filters)
            )
            return (windows @ self.filters).reshape(len(chunks), -1, _FILTERS)

        max_activations = convolve(0)
        last_window = max_activations[:, -1].copy()
        for offset in range(1, _FILTER_BYTES):
            np.maximum(max_activations, convolve(offset), out=max_activations)
        # At nonzero offsets the last window crosses into the next chunk, so restore its offset-0 value.
        max_activations[:, -1] = last_window
        return max_activations.max(axis=1)

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ConvNet:
    """Train a network with AdamW on chunks of labelled documents. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    if not len(examples):
        return network
    chunks = np.concatenate(examples)
    offsets = lengths_to_offsets([len(example) for example in examples])
    labels = labels.astype(np.float32)
    network.output_bias[:] = np.log(
        (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    )

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        doc_idx = rng.integers(len(examples), size=(_DOCUMENTS_PER_STEP, 1))
        chunk_idx = rng.integers(
            offsets[doc_idx],
            offsets[doc_idx + 1],
            (len(doc_idx), _CHUNKS_PER_DOCUMENT_AND_STEP),
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(chunks[chunk_idx], labels[doc_idx.ravel()])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _init_network(rng: np.random.Generator) -> ConvNet:
    def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5

    return ConvNet(
        embedding=rng.standard_normal((256, _EMBEDDING_SIZE), np.float32),
        filters=init_weights(_FILTER_BYTES * _EMBEDDING_SIZE, _FILTERS),
        # At initialisation, a chunk's maximum activation is about two standard deviations above zero.
        filter_bias=np.full(_FILTERS, -2, np.float32),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
