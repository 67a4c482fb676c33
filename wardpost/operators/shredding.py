"""Shred JSON text into typed, nested columns according to a declared layout.

A layout is a sequence of `Field`s and `RepeatedField`s. Each document is parsed once and stays in
a single row, so document-level validation needs neither a join nor a shuffle.

Spark's parser limits document size and depth. The rare documents that may exceed those limits go
through a fallback parser without them, are pruned to the declared fields, and are then shredded
with the same layout.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exists,
    inline,
    inline_outer,
    isnotnull,
    posexplode,
    struct,
    transform,
    try_parse_json,
    when,
)

from wardpost.functions.columns import any_of
from wardpost.functions.json_text import Shape, flatten_by_shape, read_json
from wardpost.functions.json_values import (
    TEXT,
    Node,
    try_cast_text,
    document_root,
    is_well_formed,
    may_exceed_parser_limits,
    needs_type_validation,
    parse_document,
)
from wardpost.functions.text import truncate_to_width, has_text

# Cap for fields without a declared width. Well before this length, a value is already too wide
# or is not a valid date or number.
_MAX_TEXT_LENGTH = 1_000_000


@dataclass(frozen=True)
class Field:
    """A scalar field. Text longer than `width` is truncated."""

    name: str
    path: str
    data_type: str = TEXT
    width: int | None = None

    @property
    def typed_paths(self) -> list[tuple[str, str]]:
        """The (path, type) pairs that require a cast and can therefore fail validation."""
        return [] if self.data_type == TEXT else [(self.path, self.data_type)]

    @property
    def shape(self) -> Shape:
        return self.width or _MAX_TEXT_LENGTH

    def value(self, parent: Node) -> Column:
        node = parent.child(self.path)
        if self.data_type != TEXT:
            return node.read(self.data_type)
        return (
            node.text()
            if self.width is None
            else truncate_to_width(node.text(), self.width)
        )

    def failed(self, parent: Node) -> Column:
        node = parent.child(self.path)
        return try_cast_text(node.read(TEXT), self.data_type).isNull() & has_text(
            node.text()
        )


@dataclass(frozen=True)
class RepeatedField:
    """A field holding a single object or an array of objects, read as an array of structs.

    An empty `path` refers to the parent itself.
    """

    name: str
    path: str
    members: tuple["Field | Entries", ...]

    @property
    def typed_paths(self) -> list[tuple[str, str]]:
        return [
            typed_path for member in self.members for typed_path in member.typed_paths
        ]

    @property
    def shape(self) -> Shape:
        return [_build_path_tree(self.members)]

    def value(self, parent: Node) -> Column:
        def read_entry(entry: Column) -> Column:
            return struct(
                *(
                    member.value(parent.entry(entry)).alias(member.name)
                    for member in self.members
                )
            )

        return transform(parent.child(self.path).entries(), read_entry)

    def failed(self, parent: Node) -> Column:
        def has_failure(entry: Column) -> Column:
            return any_of(
                member.failed(parent.entry(entry))
                for member in self.members
                if member.typed_paths
            )

        return exists(parent.child(self.path).entries(), has_failure)


Layout = Sequence[Field | RepeatedField]


def shred(
    df: DataFrame,
    payload: str,
    layout: Layout,
    also_check: Layout = (),
    array_root: bool = False,
    any_size: bool = True,
) -> DataFrame:
    """Parse the JSON text in column `payload` into one typed column per layout member.

    Two validation columns are also added:

    - `well_formed`: whether the text is a single JSON object, or an array if `array_root` is set;
    - `failed`: a struct with a flag for each member containing dates or numbers, true if a value
      is present but cannot be cast. The member's own column is then null.

    Members of `also_check` are reported in `failed` but get no output column. Setting `any_size` to
    False skips the scan for oversized documents; the caller must then find them among the malformed ones.
    """
    regular_df, oversized_df = (
        split_off_oversized(df, is_oversized(payload)) if any_size else (df, None)
    )
    root = _root_node(in_parts=False)
    is_valid_root = (
        root.is_object() | root.is_array() if array_root else root.is_object()
    )
    parsed_df = regular_df.withColumn("_parsed", parse_document(payload))
    shredded_df = _extract_layout_columns(
        parsed_df,
        payload,
        layout,
        also_check,
        is_well_formed(col("_parsed")) & is_valid_root,
    )
    if oversized_df is None:
        return shredded_df
    parsed_df = oversized_df.withColumn(
        "_parsed",
        _parse_in_parts(payload, _build_path_tree([*layout, *also_check]), array_root),
    )
    fallback_df = _extract_layout_columns(
        parsed_df, payload, layout, also_check, isnotnull("_parsed"), in_parts=True
    )
    return shredded_df.unionByName(fallback_df)


def is_oversized(payload: str) -> Column:
    """Return whether the JSON text in column `payload` may exceed Spark's parser limits, even if valid."""
    return _is_oversized(payload, SparkSession.active().sparkContext.applicationId)


def split_off_oversized(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular and oversized documents on a non-nullable `condition`.

    The second result is None if a batch scan finds no oversized documents.
    """
    oversized_df = df.filter(condition)
    if df.isStreaming or oversized_df.count():
        return df.filter(~condition), oversized_df
    return df, None


def compute_once(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """Select `keep` and the named `columns` so that downstream filters reuse the computed values.

    Predicate pushdown inlines a projection's expressions into the filter, which would reparse
    each document for every reference. Generators are not inlined, so one acts as a barrier.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*keep, inline(array(record)))


def unnest(
    df: DataFrame, array_col: str, keep: Sequence[str], position: str | None = None
) -> DataFrame:
    """Explode an array of structs into one row per element, with an optional 1-based `position` column."""
    if position is None:
        return df.select(*keep, inline(array_col))
    exploded_df = df.select(*keep, posexplode(array_col).alias("_index", "_entry"))
    return exploded_df.select(*keep, (col("_index") + 1).alias(position), "_entry.*")


def unnest_outer(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into its fields. A null or empty array yields one row with null fields."""
    return df.select(
        *(name for name in df.columns if name != array_col), inline_outer(array_col)
    )


def _extract_layout_columns(
    parsed_df: DataFrame,
    payload: str,
    layout: Layout,
    also_check: Layout,
    well_formed: Column,
    in_parts: bool = False,
) -> DataFrame:
    typed_members = [member for member in (*layout, *also_check) if member.typed_paths]
    repeated_paths = [
        path
        for member in typed_members
        if isinstance(member, RepeatedField)
        for path in member.typed_paths
    ]
    app_id = parsed_df.sparkSession.sparkContext.applicationId
    failed = struct(
        *(
            _fails_validation(member, in_parts, app_id).alias(member.name)
            for member in typed_members
        )
    )
    return (
        parsed_df.withColumn(
            "_in_doubt", needs_type_validation(payload, repeated_paths)
        )
        .withColumns({"well_formed": well_formed, "failed": failed})
        .withColumns(
            {member.name: _value(member, in_parts, app_id) for member in layout}
        )
        .drop("_parsed", "_in_doubt")
    )


def _build_path_tree(members: Layout) -> Shape:
    """Merge the members' JSON paths into a single tree."""
    tree: dict = {}
    for member in members:
        node, segment = tree, "$"
        for key, index in re.findall(r"([^.\[\]]+)|\[(\d+)\]", member.path):
            node = node.setdefault(segment, {})
            segment = key or int(index)
        node[segment] = member.shape
    return tree["$"]


def _parse_in_parts(payload: str, shape: Shape, array_root: bool) -> Column:
    """Return a document's `flatten_by_shape` output as variants, or null if it is malformed."""

    def flatten_document(raw_json: bytes) -> list[list[str]] | None:
        try:
            root = read_json(raw_json.decode(errors="replace"))
        except ValueError:
            return None
        return (
            flatten_by_shape(root, shape)
            if isinstance(root, (dict, list) if array_root else dict)
            else None
        )

    @arrow_udf("array<array<string>>")
    def flatten_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [flatten_document(raw_json.as_py()) for raw_json in batch],
            pa.list_(pa.list_(pa.string())),
        )

    flattened = flatten_batch(col(payload).cast("binary"))
    return transform(flattened, lambda fragments: transform(fragments, try_parse_json))


def _root_node(in_parts: bool) -> Node:
    parsed = col("_parsed")
    return Node(parsed[0][0], lists=parsed) if in_parts else document_root(parsed)


# Building these expressions takes hundreds of JVM calls, so they are cached per Spark
# application instead of being rebuilt for every load or micro-batch.
@lru_cache(maxsize=256)
def _is_oversized(payload: str, application: str) -> Column:
    return may_exceed_parser_limits(payload)


@lru_cache(maxsize=256)
def _fails_validation(
    member: Field | RepeatedField, in_parts: bool, application: str
) -> Column:
    failed = member.failed(_root_node(in_parts))
    return (
        when(col("_in_doubt"), failed).otherwise(False)
        if isinstance(member, RepeatedField)
        else failed
    )


@lru_cache(maxsize=256)
def _value(member: Field | RepeatedField, in_parts: bool, application: str) -> Column:
    value = member.value(_root_node(in_parts))
    return when(~col("failed")[member.name], value) if member.typed_paths else value
