"""Default settings for the built-in queries. The clock is fixed so that results are reproducible."""

from datetime import date, datetime, timezone

from wardpost.settings import FulfilmentSettings, IngestionSettings, RunContext

CONTEXT = RunContext(
    run_id="run-1",
    host="host-1",
    user="user-1",
    process="requests",
    clock=datetime(2024, 1, 1, tzinfo=timezone.utc),
)

TODAY = CONTEXT.clock.date()

INGESTION = IngestionSettings(request_types="CHRTY|CSUCF")

FULFILMENT = FulfilmentSettings(
    shipping_method="First Class",
    mail_folder="mail",
    template_folder="templates",
    outbox_folder="outbox",
    log_folder="logs",
)

PERFORMER = "U1"

# The six-month reporting period.
PERIOD_START = date(2023, 7, 1)
PERIOD_END = date(2023, 12, 31)

# Completed or dismissed requests are archived if their last activity is before this date.
ARCHIVE_BEFORE = date(2023, 10, 1)
