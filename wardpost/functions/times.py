"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    right,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_millis,
    unix_seconds,
)

from wardpost.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(moment) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def format_mail_date(date: ColumnOrName) -> Column:
    """Format a date for the mail vendor, e.g. 12/31/2023."""
    return date_format(date, "MM/dd/yyyy")


def log_day(moment: ColumnOrName) -> Column:
    """Format a timestamp as a daily log directory name, e.g. 12.31.2023."""
    return date_format(utc_date(moment), "MM.dd.yyyy")


def log_time(moment: ColumnOrName) -> Column:
    """Format a log timestamp, truncated to seconds, e.g. 2023/12/31 23:59:58."""
    return concat(
        date_format(utc_date(moment), "yyyy/MM/dd "), _format_utc_time(moment)
    )


def report_time(moment: ColumnOrName) -> Column:
    """Format an outcome report timestamp, truncated to milliseconds, e.g. 2023-12-31 23:59:58:007."""
    millis = lpad(pmod(unix_millis(moment), lit(1000)).cast("string"), 3, "0")
    return concat(
        date_format(utc_date(moment), "yyyy-MM-dd "),
        _format_utc_time(moment),
        lit(":"),
        millis,
    )


def _format_utc_time(moment: ColumnOrName) -> Column:
    """Format the UTC time as HH:mm:ss via TIMESTAMP_NTZ, since date_format would apply the session time zone."""
    second_of_day = pmod(unix_seconds(moment), lit(SECONDS_PER_DAY))
    timestamp_ntz = timestamp_add(
        "SECOND", second_of_day, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return right(timestamp_ntz.cast("string"), lit(8))
