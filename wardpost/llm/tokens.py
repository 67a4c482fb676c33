"""Encode text as token ids with a vocabulary from the `tokenizers` library."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardpost.llm.batches import (
    Batches,
    build_binary_array,
    batch_by_size,
    each_value,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TEXT_BATCH_BYTES = 3 << 20
_MAX_CACHE_BYTES = 64 << 20
# Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, sent to executors with each task, and the end-of-document token id."""

    definition: str
    end_id: int
    size: int
    splits_at_words: bool

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in TOKENIZER_DIR."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(
            definition, end_id, size, _splits_at_word_boundaries(json.loads(definition))
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class EncodedDocuments:
    """Concatenated token ids for a batch of documents. Document `i` is `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def make_document_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Iterator[EncodedDocuments]]:
    """Return a task function that encodes rows of `doc_id` and UTF-8 `text` in order, appending `end_id` to each.

    The ids match those from tokenizing the whole text, but words are cached to avoid tokenizing them again.
    """
    # Python workers reuse broadcast values across tasks, which keeps the encoder's word cache alive.
    worker_cache = spark.sparkContext.broadcast([])

    def encode_documents(batches: Batches) -> Iterator[EncodedDocuments]:
        for batch in batches:
            if not worker_cache.value:
                worker_cache.value.append(_CachingEncoder(vocabulary))
            doc_ids = batch["doc_id"]
            for texts in batch_by_size(each_value(batch["text"]), _TEXT_BATCH_BYTES):
                yield EncodedDocuments(
                    doc_ids[: len(texts)], *worker_cache.value[0].encode(texts)
                )
                doc_ids = doc_ids[len(texts) :]

    return encode_documents


class _CachingEncoder:
    """Splits texts into chunks that tokenize independently, and keeps their token ids in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._word_model = self._tokenizer.model if vocabulary.splits_at_words else None
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = (
            _find_word_boundaries(data)
            if self._vocabulary.splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = build_binary_array(data, boundaries).dictionary_encode()
        id_type = self._vocabulary.id_type
        _, byte_offsets, packed_ids = (
            self._ids_of(chunks.dictionary).take(chunks.indices).buffers()
        )
        doc_byte_offsets = np.frombuffer(byte_offsets, np.int32, len(boundaries))[
            np.searchsorted(boundaries, text_offsets)
        ]
        token_offsets = doc_byte_offsets // id_type.itemsize
        ids = np.frombuffer(packed_ids, id_type, token_offsets[-1])
        return np.insert(
            ids, token_offsets[1:], self._vocabulary.end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk. The chunks must be distinct."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        positions = pc.index_in(self._known["chunk"], chunks)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        type_code = self._vocabulary.id_type.char
        encoded = [
            array(type_code, self._tokenize(chunk)).tobytes()
            for chunk in new_chunks.to_numpy(False)
        ]
        new_ids = pa.array(encoded, pa.binary())
        if encoded:
            self._known = pa.concat_tables(
                [self._known, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _tokenize(self, chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        if self._word_model is not None and text.removeprefix(" ").isalpha():
            # Alphabetic words can skip pre-tokenization, which would take most of the tokenizer's time.
            return [
                token.id
                for token in self._word_model.tokenize(
                    chunk.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return True if no token can span a boundary from `_find_word_boundaries`, as with the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"^\w+$|[\s!-;]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex splits regardless of context.

    It always splits between a visible character and a space or line feed, between a letter and a digit
    or common punctuation mark, and after a single line feed between visible characters.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_visible = ((data > 0x20) & (data < 0x7F)) | is_two_byte_lead
    is_visible[1:] |= is_two_byte_lead[:-1] & (data[1:] >= 0x80)
    is_line_feed = data == ord("\n")
    next_byte = data[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((next_byte == ord(" ")) | is_line_feed[1:])
    is_boundary[1:-1] |= (
        is_letter[:-1] & (next_byte >= ord("!")) & (next_byte <= ord(";"))
    )
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_boundary
