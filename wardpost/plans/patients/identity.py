"""Patient entity resolution across medical record numbers (MRNs), name variants and facilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    ltrim,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardpost.functions.text import normalize_code_or_null
from wardpost.operators.components import connected_components
from wardpost.operators.joins import lookup_join, salted_join
from wardpost.operators.similarity import find_similar_pairs
from wardpost.session import shuffle_partition_count
from wardpost.sources.workspace import materialize

_RECORD_KEY_COLUMNS = ("mrn_key", "facility_key")
# Target salt bucket size when pairing records that share a name and birth date.
_RECORDS_PER_SALT_BUCKET = 500


def resolve_patient_identities(requests: DataFrame) -> DataFrame:
    """Group requests by person, assigning each a `person_id` (lowest request id) and `group_size`.

    Requests are linked transitively when they match on facility and MRN, or on name and birth date.
    Each record key and each name key is a graph node identified by its lowest request id, and each
    request is an edge between its two nodes, which avoids generating request pairs.
    """
    keyed = requests.select(
        "req_id",
        *_record_key(),
        normalize_code_or_null("patient_name").alias("name_key"),
        "dob",
    )
    with_nodes = keyed
    for node_column, join_key in (
        ("record_node", _RECORD_KEY_COLUMNS),
        ("name_node", ("name_key", "dob")),
    ):
        nodes = (
            keyed.dropna(subset=list(join_key))
            .groupBy(*join_key)
            .agg(F.min("req_id").alias(node_column))
        )
        with_nodes = lookup_join(
            with_nodes, nodes, join_key, "left", spread_by=["req_id"]
        ).drop(*join_key)
        with_nodes = materialize(with_nodes, "identity-nodes")

    components = connected_components(with_nodes.select("record_node", "name_node"))
    request_nodes = with_nodes.select(
        "req_id", least("record_node", "name_node", "req_id").alias("node")
    )
    person_ids = materialize(
        lookup_join(
            request_nodes, components, ["node"], "left", spread_by=["req_id"]
        ).select("req_id", coalesce("component", "node").alias("person_id")),
        "people",
    )
    group_sizes = person_ids.groupBy("person_id").agg(count("*").alias("group_size"))
    return lookup_join(
        person_ids, group_sizes, ["person_id"], "inner", ["req_id"]
    ).select("req_id", "person_id", "group_size")


def find_similar_records(requests: DataFrame) -> DataFrame:
    """Return all patient record pairs with the same birth date and names at most two `edits` apart.

    A record is identified by its lowest-id request that has a name and a birth date. Names are
    deduplicated before comparison, and only matching pairs are expanded back to records.
    """
    name = ltrim(normalize_code_or_null("patient_name")).alias("text")
    records = materialize(
        requests.select("req_id", *_record_key(), col("dob").alias("block"), name)
        .dropna()
        .groupBy(*_RECORD_KEY_COLUMNS)
        .agg(F.min(struct("req_id", "block", "text")).alias("first"))
        .select("first.*"),
        "patient-records",
    )
    distinct_names = materialize(
        records.groupBy("block", "text").agg(
            F.min("req_id").alias("id"), count("*").alias("records")
        ),
        "spellings",
    )
    exact_matches = distinct_names.filter(col("records") > 1).select(
        col("id").alias("left_id"), col("id").alias("right_id"), lit(0).alias("edits")
    )
    pairs = materialize(
        find_similar_pairs(distinct_names.drop("records")).unionByName(exact_matches),
        "similar-spellings",
    )
    return _expand_to_record_pairs(pairs, distinct_names, records)


def _expand_to_record_pairs(
    pairs: DataFrame, distinct_names: DataFrame, records: DataFrame
) -> DataFrame:
    """Expand name pairs into record pairs, salting common names to avoid join skew."""
    with_bucket_counts = distinct_names.withColumn(
        "parts", ceil(col("records") / _RECORDS_PER_SALT_BUCKET)
    )
    salted_records = salted_join(
        records, with_bucket_counts, ["block", "text"], "inner", ["req_id"]
    ).select("id", pmod(xxhash64("req_id"), "parts"), "req_id")
    for side, other_side in (("left", "right"), ("right", "left")):
        hot_keys = with_bucket_counts.select(
            col("id").alias(f"{side}_id"), "parts"
        ).filter(col("parts") > 1)
        pairs = lookup_join(
            pairs, hot_keys, [f"{side}_id"], "left", spread_by=[f"{other_side}_id"]
        )
        max_salt = coalesce("parts", lit(1)) - 1
        pairs = pairs.withColumn(
            f"{side}_part", explode(sequence(lit(0), max_salt))
        ).drop("parts")
    num_partitions = shuffle_partition_count(pairs.sparkSession)
    for side in ("left", "right"):
        join_key = [f"{side}_id", f"{side}_part"]
        pairs = pairs.repartition(num_partitions, *join_key).join(
            salted_records.toDF(*join_key, f"{side}_record"), join_key
        )
    is_unique_pair = (col("left_id") != col("right_id")) | (
        col("left_record") < col("right_record")
    )
    return pairs.filter(is_unique_pair).select(
        least("left_record", "right_record").alias("left_req_id"),
        greatest("left_record", "right_record").alias("right_req_id"),
        "edits",
    )


def _record_key() -> list[Column]:
    return [
        normalize_code_or_null(column).alias(key)
        for column, key in zip(("mrn", "facility_code"), _RECORD_KEY_COLUMNS)
    ]
