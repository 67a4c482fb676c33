"""Look up each facility's form and check that its template file exists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from wardpost.functions.records import template_file_name
from wardpost.functions.text import canonical
from wardpost.operators.joins import lookup_join
from wardpost.plans.states import is_claimable
from wardpost.sources.tables import read_tables


@dataclass(frozen=True)
class FormTables:
    """The `facility_map` and `template_files` lookup tables used by a run."""

    facility_map: DataFrame
    templates: DataFrame


def read_forms(spark: SparkSession, data_dir: str) -> FormTables:
    """Read the facility map and the template listing from `data_dir`."""
    return FormTables(*read_tables(spark, data_dir, "facility_map", "template_files"))


def get_valid_facilities(facility_map: DataFrame) -> DataFrame:
    """Return each facility's oldest map entry that has both a form name and a page count."""
    form = struct(col("application_name").alias("doc_file_name"), "num_of_pages")
    return (
        facility_map.dropna(subset=["application_name", "num_of_pages"])
        .groupBy(canonical("facility_code").alias("facility_key"))
        .agg(min_by(form, "map_id").alias("form"))
        .select("facility_key", "form.*")
    )


def with_form(
    requests: DataFrame, facility_map: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the facility's `doc_file_name` and `num_of_pages`. An 'inner' join drops unmatched requests."""
    keyed = requests.withColumn("facility_key", canonical("facility_code"))
    return lookup_join(
        keyed, get_valid_facilities(facility_map), ["facility_key"], how, ["req_id"]
    ).drop("facility_key")


def with_template_check(
    df: DataFrame, templates: DataFrame, row_key: str = "req_id"
) -> DataFrame:
    """Add `has_template`: whether a template file exists for the row's `doc_file_name` (case-insensitive)."""
    available = templates.select(
        upper("file_name").alias("file_key"), lit(True).alias("has_template")
    ).distinct()
    keyed = df.withColumn("file_key", upper(template_file_name("doc_file_name")))
    joined = lookup_join(keyed, available, ["file_key"], "left", spread_by=[row_key])
    return joined.select(*df.columns, isnotnull("has_template").alias("has_template"))


def readiness(requests: DataFrame, forms: FormTables) -> DataFrame:
    """Return the backlog and readiness status of each facility with claimable requests.

    'unmapped' means no map entry, 'incomplete' no valid entry, and 'no_template' no template file for the form.
    """
    facility_key = canonical("facility_code").alias("facility_key")
    backlog = (
        requests.filter(is_claimable())
        .groupBy(facility_key)
        .agg(count("*").alias("waiting"), F.min("req_date").alias("oldest_req_date"))
    )
    mapped_facilities = (
        forms.facility_map.select(facility_key)
        .distinct()
        .withColumn("is_mapped", lit(True))
    )
    status = (
        when(isnull("is_mapped"), "unmapped")
        .when(isnull("doc_file_name"), "incomplete")
        .when(~col("has_template"), "no_template")
        .otherwise("ready")
    )
    facilities = backlog.join(mapped_facilities, "facility_key", "left").join(
        get_valid_facilities(forms.facility_map), "facility_key", "left"
    )
    return with_template_check(
        facilities, forms.templates, row_key="facility_key"
    ).select(
        col("facility_key").alias("facility_code"),
        status.alias("readiness"),
        "waiting",
        "oldest_req_date",
        "doc_file_name",
        (col("waiting") * col("num_of_pages")).alias("total_pages"),
    )
