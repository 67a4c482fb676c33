"""Mail files for the mailing house: one file per request, containing a single 14-field CSV record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, decode, encode, isnull, lit, rtrim

from wardpost import schemas
from wardpost.functions.records import mail_file_name, record_to_csv
from wardpost.functions.times import format_mail_date
from wardpost.settings import FulfilmentSettings
from wardpost.sources.files import read_files, write_files

LINE_ENDING = "\r\n"


def mail_fields(shipping_method: str) -> list[Column]:
    """Return the mail record fields in the order the mailing house expects."""
    return [
        format_mail_date("req_date").alias("req_date"),
        *map(
            col,
            (
                "account_number",
                "facility_code",
                "request_type",
                "patient_name",
                *schemas.ADDRESS_COLUMNS,
            ),
        ),
        col("doc_file_name"),
        col("num_of_pages"),
        lit(shipping_method).alias("shipping_method"),
        col("user_name"),
    ]


def mail_path() -> Column:
    """Return a request's file path relative to the mail folder: `<req_id>/<file name>`."""
    return concat(col("req_id").cast("string"), lit("/"), mail_file_name())


def build_mail_records(requests: DataFrame, shipping_method: str) -> DataFrame:
    """Build the mail record for each request. The requests must already have their form columns."""
    return requests.select("req_id", *mail_fields(shipping_method))


def mail_line(shipping_method: str) -> Column:
    """Serialize a request's mail record as a CSV line, without the line ending."""
    return record_to_csv(*mail_fields(shipping_method))


def write_mail(
    requests: DataFrame,
    settings: FulfilmentSettings,
    overwrite: bool = True,
    tolerant: bool = False,
) -> DataFrame:
    """Write each request's record to its own file as a quoted CSV line, and return `req_id`, `path` and `error`.

    An invalid file name, such as one that is too long, fails only that request. A storage error fails
    the job unless `tolerant` is set, in which case the caller must handle each `error`.
    """
    content = encode(
        concat(mail_line(settings.shipping_method), lit(LINE_ENDING)),
        settings.mail_encoding,
    )
    files = requests.select(
        "req_id", mail_path().alias("path"), content.alias("content")
    )
    return write_files(files, settings.mail_folder, overwrite, tolerant)


def read_mail(write_results: DataFrame, settings: FulfilmentSettings) -> DataFrame:
    """Read back the `line` of each file that `write_mail` reported as written."""
    files = read_files(
        write_results.filter(isnull("error")).drop("error"), settings.mail_folder
    )
    text = decode("content", settings.mail_encoding)
    return files.select("req_id", "path", rtrim(text, lit(LINE_ENDING)).alias("line"))
