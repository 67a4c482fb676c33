"""Read and write a corpus as a single entropy-coded stream of token ids, ordered by `doc_id`.

    frequencies/           one row: the frequency table shared by all blocks
    blocks/shard=000000/   one row per block: `start` and `stop` stream offsets, the `doc_ids` and
    blocks/shard=000001/   `lengths` of its documents, and the binary `block` (see `rans`)

Parquet is only the container. It makes the write atomic on any file system Spark supports, and lets
readers skip unneeded blocks. The frequency table is written last and marks the output as complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from wardpost.llm.batches import (
    Batches,
    build_binary_array,
    batch_by_size,
    lengths_to_offsets,
)
from wardpost.llm.frames import LARGE_ROW_PARQUET_OPTIONS, stage, text_bytes
from wardpost.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from wardpost.llm.tokens import Vocabulary, make_document_encoder
from wardpost.sources.workspace import discarding_intermediates

_INDEX_SCHEMA = "start long, stop long, doc_ids array<long>, lengths array<long>"
_BLOCK_SCHEMA = f"{_INDEX_SCHEMA}, block binary, shard string"


@discarding_intermediates()
def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = 1 << 20,
) -> None:
    """Write the documents' token ids to a new folder, in independent blocks of about `block_tokens` tokens.

    Frequencies are counted over all documents. A null or empty text encodes to just the end-of-document
    token, and a very long text produces a larger block. Null `doc_id`s sort first. Rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored. Empty input produces no blocks.
    """
    raw_blocks = stage(
        _build_uncompressed_blocks(documents, vocabulary, block_tokens),
        "token-blocks",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    frequencies = normalize_frequencies(_count_token_ids(raw_blocks, vocabulary))
    shard_offsets = _compute_shard_offsets(raw_blocks)
    id_type = vocabulary.id_type

    def compress(batches: Batches) -> Batches:
        codec = RansCodec(frequencies)
        for batch in batches:
            shards = batch["shard"].to_numpy()
            yield pa.record_batch(
                {
                    "start": batch["start"].to_numpy() + shard_offsets[shards],
                    "stop": batch["stop"].to_numpy() + shard_offsets[shards],
                    "doc_ids": batch["doc_ids"],
                    "lengths": batch["lengths"],
                    "block": [
                        codec.encode(np.frombuffer(ids.as_buffer(), id_type))
                        for ids in batch["ids"]
                    ],
                    "shard": [f"{shard:06}" for shard in shards],
                }
            )

    writer = (
        raw_blocks.mapInArrow(compress, _BLOCK_SCHEMA)
        .sortWithinPartitions("shard", "start")
        .write
    )
    writer.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{folder}/blocks", partitionBy="shard", compression="none"
    )
    frequency_table = documents.sparkSession.range(1, numPartitions=1).select(
        lit(frequencies.tobytes()).alias("frequencies")
    )
    frequency_table.write.parquet(f"{folder}/frequencies")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    frequencies = _read_frequencies(spark, folder)

    def decode(batches: Batches) -> Batches:
        codec = RansCodec(frequencies)
        for batch in batches:
            for row in batch.to_struct_array():
                lengths = row["lengths"].values.to_numpy()
                ids = codec.decode(row["block"].as_py())
                offsets = lengths_to_offsets(lengths)
                if len(ids) != offsets[-1]:
                    raise CorruptBlockError(
                        "the block does not hold as many ids as its documents"
                    )
                columns = [
                    row["doc_ids"].values,
                    row["start"].as_py() + offsets[:-1],
                    lengths,
                ]
                yield pa.record_batch(
                    [*columns, build_binary_array(ids, offsets)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return _read_blocks(spark, folder).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`) as `start` and `ids` per block, decoding only what is needed."""
    frequencies = _read_frequencies(spark, folder)

    def decode(batches: Batches) -> Batches:
        codec = RansCodec(frequencies)
        for batch in batches:
            for block_start, block in zip(batch["start"].to_pylist(), batch["block"]):
                ids = codec.decode(
                    block.as_py(), max(start - block_start, 0), stop - block_start
                )
                yield pa.record_batch(
                    {"start": [max(start, block_start)], "ids": [ids.tobytes()]}
                )

    overlapping_blocks = _read_blocks(spark, folder).filter(
        (col("stop") > start) & (col("start") < stop)
    )
    return overlapping_blocks.select("start", "block").mapInArrow(
        decode, "start long, ids binary"
    )


def _build_uncompressed_blocks(
    documents: DataFrame, vocabulary: Vocabulary, block_tokens: int
) -> DataFrame:
    """Build blocks of uncompressed `ids`. Each `shard` holds a range of documents, with shard-relative offsets."""
    encode = make_document_encoder(documents.sparkSession, vocabulary)

    def pack_blocks(batches: Batches) -> Batches:
        encoded = (
            document
            for batch in encode(batches)
            for document in zip(
                batch.doc_ids.to_pylist(), np.split(batch.ids, batch.offsets[1:-1])
            )
        )
        start = 0
        for block in batch_by_size(
            encoded, block_tokens, lambda document: len(document[1])
        ):
            doc_ids, ids = zip(*block)
            lengths = [len(doc_tokens) for doc_tokens in ids]
            yield pa.record_batch(
                {
                    "start": [start],
                    "stop": [start + sum(lengths)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [lengths],
                    "ids": [b"".join(ids)],
                }
            )
            start += sum(lengths)

    return (
        documents.select(
            col("doc_id").cast("long"),
            text_bytes().alias("text"),
            xxhash64("text").alias("version"),
        )
        .orderBy("doc_id", "version")
        .mapInArrow(pack_blocks, f"{_INDEX_SCHEMA}, ids binary")
        .withColumn("shard", spark_partition_id())
    )


def _count_token_ids(raw_blocks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition_tokens(batches: Batches) -> Batches:
        histogram = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                histogram += np.bincount(
                    np.frombuffer(ids.as_buffer(), id_type), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "seen": histogram[histogram > 0]}
        )

    partial_counts = raw_blocks.select("ids").mapInArrow(
        count_partition_tokens, "id long, seen long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _compute_shard_offsets(raw_blocks: DataFrame) -> np.ndarray:
    """Return each shard's starting token offset. Collects at most one row per shuffle partition."""
    sizes = dict(raw_blocks.groupBy("shard").agg(F.max("stop")).collect())
    return lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    )


def _read_frequencies(spark: SparkSession, folder: str) -> np.ndarray:
    return np.frombuffer(
        spark.read.schema("frequencies binary")
        .parquet(f"{folder}/frequencies")
        .first()[0],
        "<u4",
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
