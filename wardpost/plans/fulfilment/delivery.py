"""Delivery: copy each request's mail file and template to a single flat outbox folder."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    upper,
    when,
)

from wardpost.functions.records import mail_file_name, template_file_name
from wardpost.operators.joins import lookup_join
from wardpost.plans.fulfilment.mail import mail_path, write_mail
from wardpost.settings import FulfilmentSettings
from wardpost.sources.files import NAME_TAKEN, copy_files


def build_manifest(requests: DataFrame, settings: FulfilmentSettings) -> DataFrame:
    """Build the delivery manifest: a 'mail' and a 'template' row per request, each with a `source` and a `target`.

    `collides` is true if a different file has the same target (case-insensitive). Only mail files can
    collide: their names omit the request id, whereas templates with the same name are the same file.
    """

    def build_entry(
        kind: str, folder: str, path: Column, name: Column, collides: Column
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            concat(lit(f"{folder}/"), path).alias("source"),
            concat(lit(f"{settings.outbox_folder}/"), name).alias("target"),
            collides.alias("collides"),
        )

    template_name = template_file_name("doc_file_name")
    entries = array(
        build_entry(
            "mail",
            settings.mail_folder,
            mail_path(),
            mail_file_name(),
            isnotnull("first_with_name"),
        ),
        build_entry(
            "template",
            settings.template_folder,
            template_name,
            template_name,
            lit(False),
        ),
    )
    return _with_name_collisions(requests, mail_file_name()).select(
        "req_id", inline(entries)
    )


def find_new_collisions(manifests: DataFrame) -> DataFrame:
    """Return the `req_id` and `kind` of files that collide across the combined manifests but are not yet flagged."""
    mail = _with_name_collisions(manifests.filter(col("kind") == "mail"), col("target"))
    return (
        mail.filter(isnotnull("first_with_name") & ~col("collides"))
        .select("req_id", "kind")
        .distinct()
    )


def deliver_files(
    requests: DataFrame, templates: DataFrame, settings: FulfilmentSettings
) -> DataFrame:
    """Copy the manifest's files to the outbox and return the `req_id` and `error` of each failed request.

    Templates are copied first, once each, so that no mail is sent without its form. A missing mail
    file is regenerated from its request. Mail in the outbox is never overwritten, and when file names
    collide only the oldest request's file is copied. The other requests fail and can be resumed once
    the outbox has been collected.
    """
    has_error = isnotnull("error")
    template_results = _copy_templates(requests, templates, settings)
    with_forms = lookup_join(
        requests, template_results, ["doc_file_name"], "left", spread_by=["req_id"]
    )
    write_results = write_mail(
        with_forms.filter(~has_error), settings, overwrite=False, tolerant=True
    )
    files = write_results.filter(~has_error).select(
        "req_id", "path", substring_index("path", "/", -1).alias("name")
    )
    collision_error = when(col("first_with_name") != col("req_id"), NAME_TAKEN)
    checked = _with_name_collisions(files, col("name")).withColumn(
        "error", collision_error
    )
    unique_files = checked.filter(~has_error).select(*files.columns)
    copy_results = copy_files(
        unique_files, settings.mail_folder, settings.outbox_folder, overwrite=False
    )
    failures = (
        df.filter(has_error).select("req_id", "error")
        for df in (with_forms, write_results, checked, copy_results)
    )
    return reduce(DataFrame.unionByName, failures)


def _copy_templates(
    requests: DataFrame, templates: DataFrame, settings: FulfilmentSettings
) -> DataFrame:
    """Copy each required template to the outbox, using the facility map's casing for the target name."""
    name = template_file_name("doc_file_name")
    required = requests.select(
        "doc_file_name", name.alias("name"), upper(name).alias("file_key")
    ).distinct()
    available = templates.groupBy(upper("file_name").alias("file_key")).agg(
        F.min("file_name").alias("path")
    )
    files_to_copy = required.join(available, "file_key", "left").withColumn(
        "path", coalesce("path", "name")
    )
    return copy_files(
        files_to_copy, settings.template_folder, settings.outbox_folder
    ).select("doc_file_name", "error")


def _with_name_collisions(requests: DataFrame, file_name: Column) -> DataFrame:
    """Add `first_with_name`: the lowest `req_id` among requests sharing a mail file name, or null if it is unique."""
    keyed = requests.withColumn("name_key", upper(file_name))
    collisions = (
        keyed.groupBy("name_key")
        .agg(count("*").alias("sharers"), F.min("req_id").alias("first_with_name"))
        .filter(col("sharers") > 1)
        .drop("sharers")
    )
    return lookup_join(
        keyed, collisions, ["name_key"], "left", spread_by=["req_id"]
    ).drop("name_key")
