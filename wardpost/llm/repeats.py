"""Exact substring deduplication: remove all but the first occurrence of long substrings in a corpus.

A single suffix structure over the whole corpus would shuffle every byte in every merge pass.
Instead, the corpus is split into segments (see `anchors`) and partitioned so that identical
windows land in the same bucket:

1. Count anchors. A segment with a unique anchor cannot repeat, so its text is not bucketed.
2. Deduplicate identical segments map-side, so that heavily repeated text does not inflate the shuffle.
3. Split skewed anchors (those with too many distinct segments) by longer shared substrings.
4. In each bucket, merge the Burrows-Wheeler transforms of its shards (see `bwt`). Suffixes in the
   same repeated interval start with the same window, and the earliest is its first occurrence.
5. Remove the windows that are not first occurrences from each document.

Hashes are used only for partitioning. Windows are compared by their bytes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardpost.llm import bwt
from wardpost.llm.anchors import iter_segment_batches
from wardpost.llm.batches import (
    Batches,
    batch_by_size,
    each_value,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    rebatch_on_key_boundaries,
)
from wardpost.llm.frames import document_key, stage, text_bytes
from wardpost.operators.joins import lookup_join

_DOCUMENT_DDL = "document struct<doc_id: long, version: long>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

# A run of windows is packed into one integer: start offset in the high bits, window count in the low bits.
_COUNT_BITS = 10
_MAX_WINDOW = 1000
_NUM_SHARDS = 4
# Merges of this size fit in the CPU cache.
_BUCKET_BYTES = 1 << 15
_OUTPUT_BYTES = 1 << 20
_SPLIT_WIDTHS = (16, 4, 1)


def remove_repeats(
    documents: DataFrame, window: int = 100, crowd: int = 8192
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    For each row, returns `doc_id`, `n_bytes`, the maximal `removed` spans of the UTF-8 text as `start`
    and `stop`, and the `kept` bytes. Spans may split a multi-byte character. Earlier means a smaller
    id, or a smaller offset in the same document. Occurrences may overlap, never cross documents, and
    are matched against the original input. `crowd` is the skew threshold: the number of segments that
    may share a bucket key before it is split. It does not affect the result.

    Null text is treated as empty, and texts shorter than `window` are unchanged. Long texts are read
    in pages. Null ids sort first. Different texts with the same id are ordered by hash. Rows with the
    same id and text count as one document and all get the same result. Other columns are ignored.
    """
    if not 4 <= window <= _MAX_WINDOW:
        raise ValueError(f"the window must be from 4 to {_MAX_WINDOW} bytes")
    texts = documents.select(
        document_key().alias("document"), text_bytes().alias("text")
    )
    with_unique_runs = texts.join(
        stage(
            _group_runs_by_document(_find_unique_anchor_runs(texts, window), "lone"),
            "lone-runs",
        ),
        "document",
        "left",
    )
    segments = _split_skewed_keys(
        _extract_shared_segments(with_unique_runs, window), window, crowd
    )
    first_runs = _group_runs_by_document(
        _find_first_occurrence_runs(segments, window), "firsts"
    )
    return _remove_repeated_spans(
        with_unique_runs.join(first_runs, "document", "left"), window
    )


def flag_first_occurrences(segments: list[bytes], window: int) -> np.ndarray:
    """Return a boolean mask over all windows, in segment order, marking the first occurrence of each."""
    lengths = np.array([len(segment) for segment in segments])
    window_counts = lengths - window + 1
    window_offsets = lengths_to_offsets(window_counts)
    sentinel = window_offsets[-1]

    transforms, row_to_window = [], []
    for shard in range(min(_NUM_SHARDS, len(segments))):
        shard_slice = slice(shard, len(segments), _NUM_SHARDS)
        symbols, positions = bwt.transform(
            np.frombuffer(b"".join(segments[shard_slice]), np.uint8)
        )
        position_to_window = np.full(len(symbols), sentinel)
        position_to_window[
            concat_ranges(
                lengths_to_offsets(lengths[shard_slice])[:-1],
                window_counts[shard_slice],
            )
        ] = concat_ranges(window_offsets[shard_slice], window_counts[shard_slice])
        transforms.append(symbols)
        row_to_window.append(position_to_window[positions])

    merged = bwt.merge(transforms, window)
    interval_starts = np.flatnonzero(merged.common < window)
    is_first = np.zeros(sentinel + 1, bool)
    is_first[
        np.minimum.reduceat(np.concatenate(row_to_window)[merged.rows], interval_starts)
    ] = True
    return is_first[:-1]


def _find_unique_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the `run` of each segment whose anchor occurs exactly once."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for segments in iter_segment_batches(batch["text"], window):
                doc_id, version = batch["document"].take(segments.row).flatten()
                run = segments.start << _COUNT_BITS | segments.windows
                yield pa.record_batch(
                    {
                        "anchor": segments.anchor,
                        "doc_id": doc_id,
                        "version": version,
                        "run": run,
                    }
                )

    first_value_aggs = [
        first(name).alias(name) for name in ("doc_id", "version", "run")
    ]
    return (
        texts.mapInArrow(
            extract_anchors, "anchor long, doc_id long, version long, run long"
        )
        .groupBy("anchor")
        .agg(count("*").alias("occurrences"), *first_value_aggs)
        .where(col("occurrences") == 1)
        .select(struct("doc_id", "version").alias("document"), "run")
    )


def _group_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    return (
        runs.repartition("document")
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias(output_col))
    )


def _extract_shared_segments(with_unique_runs: DataFrame, window: int) -> DataFrame:
    """Return segments whose anchor is not unique, with their `bytes` and the anchor as the bucket `key`."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            unique_starts = batch["lone"].flatten().to_numpy() >> _COUNT_BITS
            unique_positions = (
                pc.list_parent_indices(batch["lone"]).to_numpy() << 32 | unique_starts
            )
            for segments in iter_segment_batches(batch["text"], window):
                positions = segments.row << 32 | segments.start
                shared_indices = np.flatnonzero(
                    np.searchsorted(unique_positions, positions)
                    == np.searchsorted(unique_positions, positions, side="right")
                )
                ends = segments.at + segments.windows + window - 1
                first_seen: dict[tuple[int, bytes], int] = {}
                for index, (row, offset, end) in zip(
                    shared_indices,
                    np.column_stack([segments.row, segments.at, ends])[
                        shared_indices
                    ].tolist(),
                ):
                    first_seen.setdefault((row, segments.data[offset:end]), index)
                if first_indices := list(first_seen.values()):
                    yield pa.record_batch(
                        {
                            "key": segments.anchor[first_indices],
                            "lead": segments.lead[first_indices],
                            "bytes": [content for _, content in first_seen],
                            "document": batch["document"].take(
                                segments.row[first_indices]
                            ),
                            "start": segments.start[first_indices],
                        }
                    )

    return with_unique_runs.mapInArrow(
        extract_segments,
        f"key long, lead long, bytes binary, {_DOCUMENT_DDL}, start long",
    )


def _split_skewed_keys(segments: DataFrame, window: int, crowd: int) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split keys that have more than `crowd` segments."""
    balanced_dfs = []
    segments = _deduplicate_segments(segments)
    for width in (width for width in _SPLIT_WIDTHS if width < window):
        key_counts = segments.groupBy("key").count()
        skewed_keys = stage(
            key_counts.where(col("count") > crowd).select("key"), "crowded-anchors"
        )
        if skewed_keys.isEmpty():
            break
        balanced_dfs.append(
            lookup_join(
                segments, skewed_keys, ["key"], "left_anti", spread_by=["bytes"]
            )
        )
        skewed_segments = lookup_join(
            segments, skewed_keys, ["key"], "left_semi", spread_by=["bytes"]
        )
        segments = _deduplicate_segments(
            _split_into_bands(skewed_segments, window, width)
        )
    return reduce(DataFrame.unionByName, balanced_dfs, segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("key", "lead", "bytes").agg(
        F.min(struct("document", "start")).alias("origin")
    )
    return stage(earliest.select("key", "lead", "bytes", "origin.*"), "stretches")


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands of `width` anchor offsets, keyed by the bytes common to all windows in a band.

    Identical windows have the same anchor offset, so they get the same key. At width 1 the key
    covers the whole window.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - (length("bytes") - window)
    max_lead = least(lead, band + width - 1)
    min_lead = greatest(last_lead, band)
    bands = sequence(last_lead - last_lead % width, lead, lit(width).cast("long"))
    return segments.withColumn("band", explode(bands)).select(
        xxhash64(band, substring("bytes", lead - band + 1, window - width + 1)).alias(
            "key"
        ),
        max_lead.alias("lead"),
        substring("bytes", lead - max_lead + 1, max_lead - min_lead + window).alias(
            "bytes"
        ),
        "document",
        (col("start") + lead - max_lead).alias("start"),
    )


def _find_first_occurrence_runs(segments: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that the BWT merge identifies as first occurrences."""
    corpus_order = [
        ("doc_id", "ascending"),
        ("version", "ascending"),
        ("start", "ascending"),
    ]

    def find_bucket_runs(bucket: pa.RecordBatch) -> pa.RecordBatch:
        bucket = bucket.sort_by(corpus_order, null_placement="at_start")
        first_indices = np.flatnonzero(
            flag_first_occurrences(bucket["bytes"].to_pylist(), window)
        )
        window_offsets = lengths_to_offsets(
            pc.binary_length(bucket["bytes"]).to_numpy() - window + 1
        )
        segment_indices = (
            np.searchsorted(window_offsets, first_indices, side="right") - 1
        )
        bounds = find_run_boundaries(
            first_indices + segment_indices - np.arange(len(first_indices))
        )
        first_indices = first_indices[bounds[:-1]]
        segment_indices = segment_indices[bounds[:-1]]
        starts = (
            bucket["start"].to_numpy()[segment_indices]
            + first_indices
            - window_offsets[segment_indices]
        )
        runs = pa.array(starts << _COUNT_BITS | np.diff(bounds))
        return (
            bucket.select(["doc_id", "version"])
            .take(segment_indices)
            .append_column("run", runs)
        )

    def merge_buckets(batches: Batches) -> Batches:
        buckets = rebatch_on_key_boundaries(batches, "key", _BUCKET_BYTES // window)
        yield from map(
            pa.concat_batches,
            batch_by_size(
                map(find_bucket_runs, buckets), _OUTPUT_BYTES, lambda runs: runs.nbytes
            ),
        )

    return (
        segments.select("key", "bytes", "document.*", "start")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(merge_buckets, "doc_id long, version long, run long")
        .select(struct("doc_id", "version").alias("document"), "run")
    )


def _remove_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    def deduplicate_text(doc_id: int | None, text: bytes, runs: list[int]) -> dict:
        removed_spans = _get_duplicate_spans(runs, len(text), window)
        bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
        retained_bytes = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": retained_bytes,
        }

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = map(deduplicate_text, *map(each_value, batch.columns))
            for rows in batch_by_size(
                results, _OUTPUT_BYTES, lambda row: row["n_bytes"]
            ):
                yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)

    runs = sort_array(concat(coalesce("lone", array()), coalesce("firsts", array())))
    return texts.select("document.doc_id", "text", runs.alias("runs")).mapInArrow(
        process_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _get_duplicate_spans(
    first_runs: list[int], text_length: int, window: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by the windows between the sorted first-occurrence runs."""
    spans: list[tuple[int, int]] = []
    duplicate_start = 0
    for run in [*first_runs, max(text_length - window + 1, 0) << _COUNT_BITS]:
        start, num_windows = divmod(run, 1 << _COUNT_BITS)
        if start > duplicate_start:
            if spans and spans[-1][1] >= duplicate_start:
                duplicate_start = spans.pop()[0]
            spans.append((duplicate_start, start + window - 1))
        duplicate_start = start + num_windows
    return spans
