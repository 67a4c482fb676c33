"""Reconcile the mail folder with the request queue.

The repair writes a new folder alongside the old one and deletes nothing, so an interrupted or
incorrect repair loses no mail. Point the workers at the new folder, and expire the old one later.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    when,
)

from wardpost import schemas
from wardpost.functions.columns import holds
from wardpost.functions.records import mail_file_name
from wardpost.plans.fulfilment.forms import with_form
from wardpost.plans.fulfilment.mail import LINE_ENDING, mail_line
from wardpost.plans.states import is_pending
from wardpost.sources.files import MAX_NAME_BYTES, read_files, write_files
from wardpost.sources.folders import Folder
from wardpost.sources.workspace import materialize

# Values of `action`.
ORPHAN = "orphan"
REMOVED = "removed"
KEPT = "kept"
BLOCKED = "blocked"
REBUILT = "rebuilt"
REPLACED = "replaced"
INTACT = "intact"


def plan_repairs(
    files: DataFrame, requests: DataFrame, facility_map: DataFrame, shipping_method: str
) -> DataFrame:
    """Return the repair `action` and resulting `file_name` and `content` for each request that has or needs a file.

    A pending request at the mail-written stage requires a file. The file is rebuilt if missing and
    replaced if stale, unless the request is blocked by a missing form or an invalid file name. Files
    of completed or dismissed requests are removed. Orphans and all other files are left unchanged.
    """
    requires_file = holds(is_pending() & (col("stage_code") == schemas.MAIL_WRITTEN))
    name = mail_file_name()
    line = mail_line(shipping_method)
    action = (
        when(isnull("is_known"), ORPHAN)
        .when(col("status_code").isin(schemas.DISMISSED, schemas.COMPLETED), REMOVED)
        .when(~requires_file, KEPT)
        .when(
            isnull("doc_file_name")
            | (octet_length(name) > MAX_NAME_BYTES)
            | name.contains("\0"),
            BLOCKED,
        )
        .when(isnull("file_name"), REBUILT)
        .when(
            (col("file_name") != name) | (_strip_line_ending(col("content")) != line),
            REPLACED,
        )
        .otherwise(INTACT)
    )

    def apply_action(expected: Column, column: str) -> Column:
        action_col = col("action")
        return (
            when(action_col.isin(REBUILT, REPLACED), expected)
            .when(action_col != REMOVED, col(column))
            .alias(column)
        )

    known_requests = with_form(requests, facility_map).withColumn("is_known", lit(True))
    repairs = (
        known_requests.join(files, "req_id", "full")
        .filter(requires_file | isnotnull("file_name"))
        .withColumn("action", action)
    )
    content = concat(line, lit(LINE_ENDING))
    return repairs.select(
        "req_id",
        "action",
        apply_action(name, "file_name"),
        apply_action(content, "content"),
    )


def write_repaired_folder(repairs: DataFrame, folder: str) -> DataFrame:
    """Write the `plan_repairs` result to a new folder; return each `action` with the `file_name` and `line` read back."""
    if Folder(repairs.sparkSession, folder).exists():
        raise FileExistsError(
            f"{folder} exists, and may hold files that the repair should leave out"
        )
    repairs = materialize(repairs, "mail-repairs")
    path = concat_ws("/", "req_id", "file_name").alias("path")
    files = repairs.dropna(subset="file_name").select(
        "req_id", "file_name", path, col("content").cast("binary")
    )
    written = read_files(write_files(files, folder).filter(isnull("error")), folder)
    lines = written.select(
        "req_id",
        "file_name",
        _strip_line_ending(col("content").cast("string")).alias("line"),
    )
    return repairs.select("req_id", "action").join(lines, "req_id", "left")


def _strip_line_ending(text: Column) -> Column:
    return regexp_replace(text, r"\r?\n\z", "")
