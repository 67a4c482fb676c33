"""Profile a service's JSON payloads to detect schema drift, such as new fields and type changes.

Each value is described by a typed path: its JSON type and its path, separated by a space.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from wardpost.functions.json_text import JsonNumber, read_json
from wardpost.functions.json_values import MAX_DEPTH, Node
from wardpost.operators.shredding import compute_once, is_oversized, split_off_oversized
from wardpost.plans.intake.documents import drop_blank_documents
from wardpost.session import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}
# Spark's parser rejects numbers with over 1,000 digits in total across the integer part, fraction and exponent.
_LONG_NUMBER_PATTERN = r"\d{300}"


def profile_paths(documents: DataFrame) -> DataFrame:
    """Return one row per path and JSON type, at any depth, across the payloads that are JSON objects.

    Each document is traversed within its own row, and only partial aggregates are shuffled. Only
    documents that are too large or too deeply nested for Spark's parser fall back to a Python UDF.
    """
    exceeds_limits = is_oversized("payload") | col("payload").rlike(
        _LONG_NUMBER_PATTERN
    )
    within_limits, oversized = split_off_oversized(
        drop_blank_documents(documents), exceeds_limits
    )
    paths = compute_once(
        _with_root(within_limits),
        ["received_at"],
        places=_extract_variant_paths(col("root")),
    )
    if oversized is not None:
        extract_paths_udf = arrow_udf(_extract_batch_paths, "array<string>")
        paths = paths.union(
            oversized.select(
                "received_at", extract_paths_udf(col("payload").cast("binary"))
            )
        )

    all_and_distinct = array("places", array_distinct("places"))
    path_stats = (
        paths.select(
            "received_at", posexplode(all_and_distinct).alias("is_distinct", "places")
        )
        .select("received_at", "is_distinct", explode("places").alias("place"))
        .groupBy("place")
        .agg(
            count_if(col("is_distinct") == 0).alias("occurrences"),
            count_if(col("is_distinct") == 1).alias("document_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    parts = split("place", " ", 2)
    return path_stats.select(
        parts[1].alias("path"), parts[0].alias("json_kind"), *path_stats.columns[1:]
    )


def _with_root(documents: DataFrame) -> DataFrame:
    """Parse each payload that is a single JSON object into a `root` variant, preserving numeric types.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array and followed by its own hash, a sentinel that the payload cannot spoof.
    """
    sentinel = xxhash64("payload")
    wrapped_json = concat(
        lit("["), "payload", lit(","), sentinel.cast("string"), lit("]")
    )
    parsed = compute_once(
        documents,
        ["received_at"],
        parsed=try_parse_json(wrapped_json),
        end_mark=sentinel,
    )
    root = Node(col("parsed"), "$[0]")
    after_root = Node(col("parsed"), "$[1]")
    valid_objects = parsed.filter(
        root.is_object() & (after_root.read("long") == col("end_mark"))
    )
    return valid_objects.select("received_at", root.read("variant").alias("root"))


def _extract_variant_paths(root: Column) -> Column:
    """Collect the typed paths of all values nested in a variant, using breadth-first traversal."""

    def build_node(path: Column, value: Column) -> Column:
        scalar_type = schema_of_variant(value)
        json_type = (
            when(Node(value).is_object(), "object")
            .when(Node(value).is_array(), "array")
            .when(scalar_type == "STRING", "string")
            .when(scalar_type == "BOOLEAN", "boolean")
            .when(is_variant_null(value), "null")
            .otherwise("number")
        )
        return struct(json_type.alias("kind"), path.alias("path"), value.alias("value"))

    def get_children(node: Column) -> Column:
        members = transform(
            map_entries(Node(node["value"]).read("map<string,variant>")),
            lambda member: build_node(
                concat_ws(".", node["path"], member["key"]), member["value"]
            ),
        )
        elements = transform(
            Node(node["value"]).read("array<variant>"),
            lambda x: build_node(concat(node["path"], lit("[]")), x),
        )
        return (
            when(node["kind"] == "object", members)
            .when(node["kind"] == "array", elements)
            .otherwise(array())
        )

    def build_state(level: Column, paths: Column) -> Column:
        return struct(level.alias("level"), paths.alias("places"))

    def traverse_level(acc: Column, _: Column) -> Column:
        paths = transform(
            acc["level"], lambda node: concat_ws(" ", node["kind"], node["path"])
        )
        next_state = build_state(
            flatten(transform(acc["level"], get_children)), concat(acc["places"], paths)
        )
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    # `aggregate` cannot exit early. Nesting two loops lets shallow documents skip most iterations.
    steps = sequence(lit(0), lit(math.isqrt(MAX_DEPTH)))

    def traverse_level_block(acc: Column, _: Column) -> Column:
        return when(
            size(acc["level"]) > 0, aggregate(steps, acc, traverse_level)
        ).otherwise(acc)

    initial_state = build_state(
        get_children(build_node(lit("$"), root)), array().cast("array<string>")
    )
    return aggregate(steps, initial_state, traverse_level_block)["places"]


def _extract_batch_paths(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_payload_paths(payload.as_py()) for payload in payloads],
        pa.list_(pa.string()),
    )


def _extract_payload_paths(payload: bytes) -> list[bytes]:
    try:
        root = read_json(payload.decode(errors="replace"))
    except ValueError:
        return []
    nodes = [("$", root)] if isinstance(root, dict) else []
    for path, value in nodes:
        if isinstance(value, dict):
            nodes += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            nodes += [(f"{path}[]", element) for element in value]
    # A key may contain an unpaired surrogate, which is not valid UTF-8.
    return [
        f"{_JSON_TYPE_NAMES[type(value)]} {path}".encode(errors="replace")
        for path, value in nodes[1:]
    ]
