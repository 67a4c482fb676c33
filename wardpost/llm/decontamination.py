"""Detect and drop documents that contain items from an evaluation benchmark.

An index of the items (see `containment`) is sent to the executors, so the corpus is never shuffled.
A benchmark too large for one index is split into blocks, with one corpus scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardpost.llm.batches import Batches, batch_by_size, each_value
from wardpost.llm.containment import ContainmentIndex
from wardpost.llm.frames import stage, text_bytes

_TEXT_BATCH_BYTES = 1 << 18
_SIGNATURE_BYTES = 1024
_MATCH_COLUMNS = ["doc_id", "item_id", "shared_shingles", "item_shingles"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if it contains at least `threshold` of the item's distinct shingles.

    Case and punctuation are ignored. Reported matches are exact, and the false negative probability
    is below `miss_rate`. `index_bytes` limits the size of the items and signatures in each index.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    index_bytes: int = 128 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `shared_shingles`, `item_shingles`, `containment`.

    `benchmark` must have `item_id` and `text` columns. Null and empty texts never match. An item
    shorter than one shingle matches only documents consisting of exactly its words. In both inputs,
    rows with null or duplicate ids are matched independently and other columns are ignored.
    """
    texts_df = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    match_dfs = []
    for index in _build_indexes(benchmark, rule):
        if match_dfs:
            match_dfs[-1] = stage(match_dfs[-1], "contamination")
        match_dfs.append(_find_matches(texts_df, index))
    containment = col("shared_shingles") / col("item_shingles")
    return reduce(DataFrame.unionByName, match_dfs).withColumn(
        "containment", containment
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, preserving all columns."""
    for block_idx, index in enumerate(_build_indexes(benchmark, rule)):
        documents = _drop_matching_documents(
            stage(documents, "decontaminated") if block_idx else documents, index
        )
    return documents


def _build_indexes(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[ContainmentIndex]:
    """Yield one index per block of items, or a single empty index if the benchmark is empty."""
    items = map(
        tuple,
        benchmark.select(col("item_id").cast("long"), text_bytes()).toLocalIterator(),
    )
    blocks = batch_by_size(
        items, rule.index_bytes, lambda item: len(item[1]) + _SIGNATURE_BYTES
    )
    block = next(blocks, [])
    while block is not None:
        yield ContainmentIndex(
            block, rule.shingle_words, rule.threshold, rule.miss_rate
        )
        block = next(blocks, None)


def _find_matches(texts_df: DataFrame, index: ContainmentIndex) -> DataFrame:
    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_batch in batch_by_size(
                each_value(batch["text"]), _TEXT_BATCH_BYTES
            ):
                if matches := list(index.search(text_batch)):
                    row_indices, *columns = (
                        pa.array(column, pa.int64()) for column in zip(*matches)
                    )
                    yield pa.record_batch(
                        [doc_ids.take(row_indices), *columns], _MATCH_COLUMNS
                    )
                doc_ids = doc_ids[len(text_batch) :]

    return texts_df.mapInArrow(
        search_batches, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def _drop_matching_documents(
    documents: DataFrame, index: ContainmentIndex
) -> DataFrame:
    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = []
        for text_batch in batch_by_size(each_value(texts), _TEXT_BATCH_BYTES):
            matched_positions = {match.text for match in index.search(text_batch)}
            clean_mask.extend(
                position not in matched_positions for position in range(len(text_batch))
            )
        return pa.array(clean_mask, pa.bool_())

    return documents.filter(is_clean(text_bytes()))
