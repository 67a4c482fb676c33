"""Tests for tokenization, the rANS entropy codec and token file round trips."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, stored
from tests.support import collect_sorted_rows
from wardpost.llm.queries import token_file_contents
from wardpost.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from wardpost.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from wardpost.llm.tokens import Vocabulary

SYMBOLS = np.random.default_rng(0).zipf(1.3, 700_001).clip(max=70_000)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2009\u3000.,!;'1é×ßЖ日🙂\u0301\0",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "a",
        "The",
        " word",
        "42",
        "...",
        "<|endoftext|>",
        "<|",
    ),
]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def coder():
    return RansCodec(normalize_frequencies(np.bincount(SYMBOLS)))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5_000, len(SYMBOLS)])
def test_encode_decode_round_trip(coder, size):
    assert np.array_equal(coder.decode(coder.encode(SYMBOLS[:size])), SYMBOLS[:size])


def test_single_symbol_table_needs_no_payload_words():
    codec = RansCodec(normalize_frequencies(np.array([0, 9])))
    block = codec.encode(np.ones(200, int))
    assert codec.decode(block).tolist() == [1] * 200
    assert len(block) < 50
    with pytest.raises(ValueError, match="missing"):
        codec.encode(np.zeros(1, int))


def test_encoded_size_is_close_to_entropy(coder):
    counts = np.unique(SYMBOLS, return_counts=True)[1]
    assert (
        len(coder.encode(SYMBOLS))
        < 1.06 * -(counts * np.log2(counts / len(SYMBOLS))).sum() / 8
    )


def test_decoding_starts_at_any_checkpoint(coder):
    block = coder.encode(SYMBOLS)
    for start, stop in [
        (0, 1),
        (262_143, 262_145),
        (300_000, 600_000),
        (700_000, 900_000),
        (5, 5),
    ]:
        assert np.array_equal(coder.decode(block, start, stop), SYMBOLS[start:stop])


def test_decode_rejects_corrupt_blocks_and_mismatched_frequency_table(coder):
    block = coder.encode(SYMBOLS[:5_000])
    # Deliberate corruption: a bit flip, the same flip with a recomputed outer checksum, and a truncated block.
    flipped_block = block[:-900] + bytes([block[-900] ^ 0x80]) + block[-899:]
    flipped_with_valid_crc = (
        flipped_block[:-4]
        + bytes(400)
        + zlib.crc32(flipped_block[:-4] + bytes(400)).to_bytes(4, "little")
    )
    for corrupt_block in (flipped_block, flipped_with_valid_crc, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="table"):
        RansCodec(normalize_frequencies(np.ones(70_001, int))).decode(block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14))))
        for doc_id in range(6000)
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path / "ids"), Vocabulary.load(7, path)
    )
    tokenizer = Tokenizer.from_file(path)
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "ids")), "doc_id", "ids"
    ) == [
        (
            doc_id,
            pack_token_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 7]),
        )
        for doc_id, text in rows
    ]


def test_edge_case_rows_form_contiguous_stream_ordered_by_doc_id(
    spark, set_conf, tmp_path, ids_of
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, prose(doc_id, 90)) for doc_id in range(99, 0, -1)),
    ]
    output_dir = tmp_path / "ids"
    write_token_files(
        documents(spark, rows), str(output_dir), Vocabulary.load(0), block_tokens=1000
    )

    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, token_ids = zip(*actual)
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (doc_id, pack_token_ids([*ids_of(text), 0])) for doc_id, text in rows
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]

    files = sorted(output_dir.glob("blocks/*/*.parquet"))
    block_starts = [
        start
        for file in files
        for start in pq.ParquetFile(file).read()["start"].to_pylist()
    ]
    assert len(block_starts) > len(files) > 1
    assert block_starts == sorted(block_starts)

    chunks = collect_sorted_rows(read_token_range(spark, str(output_dir), 1234, 60_000))
    assert chunks[0][0] == 1234
    assert (
        b"".join(chunk for _, chunk in chunks)
        == b"".join(token_ids)[4 * 1234 : 4 * 60_000]
    )


def test_token_file_contents_query_matches_reference_tokenizer(
    spark, small_data_dir, ids_of
):
    expected, start = [], 0
    for doc_id, text in sorted(stored(small_data_dir, "documents", "doc_id", "text")):
        token_ids = [*ids_of(text), 0]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        start += len(token_ids)
    assert collect_sorted_rows(token_file_contents(spark, small_data_dir)) == expected
