"""Record serialization and file naming for downstream systems."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
    translate,
)

from wardpost.functions.columns import ColumnOrName, as_column


def text_or_empty(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def record_to_json(*fields: ColumnOrName) -> Column:
    """Serialize fields to a JSON object, preserving their order and including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def record_to_csv(*fields: ColumnOrName) -> Column:
    """Serialize fields to a fully quoted CSV line. Embedded quotes are doubled; nothing else is escaped."""
    quote, escaped_quote = lit('"'), lit('""')
    escaped_fields = [
        replace(text_or_empty(field), quote, escaped_quote) for field in fields
    ]
    return concat(quote, concat_ws('","', *escaped_fields), quote)


def mail_file_name() -> Column:
    """Build a request's file name: '<patient_name>_<account_number>_<mrn>.DAT'.

    Path separators are replaced so that values cannot introduce subdirectories.
    """
    stem = concat_ws(
        "_", *map(text_or_empty, ("patient_name", "account_number", "mrn"))
    )
    return concat(translate(stem, "/\\", "__"), lit(".DAT"))


def template_file_name(form_name: ColumnOrName) -> Column:
    """Build the PDF template file name for a facility's form."""
    return concat(form_name, lit(".pdf"))
