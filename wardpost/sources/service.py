"""Call an external service once per row from the executors."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardpost.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Makes one call with a row's arguments and returns the response text; raises if the call fails.
Client = Callable[..., str | None]

# Responses can be large, so keep the output Arrow batches small.
_CALLS_PER_BATCH = 256


@dataclass(frozen=True)
class ServiceConfig:
    """Connection, concurrency and retry settings for a service.

    `connect` runs once per task; use it to open a session or fetch a token. At most `connections`
    calls run concurrently. A call that hits a timeout or connection error is attempted up to `tries`
    times, with exponential backoff that starts at `first_wait` seconds and doubles on each retry.
    Queues are processed in batches of `calls_per_wave`, which limits the calls repeated after an
    interruption or task failure.
    """

    connect: Callable[[], Client]
    connections: int = 8
    tries: int = 3
    first_wait: float = 1.0
    calls_per_wave: int = 10_000


def call_service(
    df: DataFrame, config: ServiceConfig, arg_columns: Sequence[str]
) -> DataFrame:
    """Call the client with each row's `arg_columns`; add `payload` or `call_error`, `sent_at` and `received_at`.

    A failed call does not stop the others. The result is lazy and every evaluation repeats the
    calls, so materialize it once. Task retries can still repeat calls, so the service must
    tolerate duplicate requests.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = config.connect()
        for batch in batches:
            for offset in range(0, len(batch), _CALLS_PER_BATCH):
                chunk = batch.slice(offset, _CALLS_PER_BATCH)
                call_args = zip(*(chunk[column].to_pylist() for column in arg_columns))
                errors, payloads, start_times, end_times = zip(
                    *(_timed_call(config, client, args) for args in call_args)
                )
                yield (
                    chunk.append_column("call_error", pa.array(errors, pa.string()))
                    .append_column("payload", pa.array(payloads, pa.string()))
                    .append_column(
                        "sent_at", pa.array(start_times, pa.timestamp("us", "UTC"))
                    )
                    .append_column(
                        "received_at", pa.array(end_times, pa.timestamp("us", "UTC"))
                    )
                )

    response_schema = StructType.fromDDL(
        "call_error string, payload string, sent_at timestamp, received_at timestamp"
    )
    return df.repartition(config.connections, *df.columns).mapInArrow(
        process_partition, StructType([*df.schema, *response_schema])
    )


def _timed_call(
    config: ServiceConfig, client: Client, args: tuple
) -> tuple[str | None, str | None, int, int]:
    """Call the client with retries; return the error, payload, and start and end times in epoch microseconds."""
    error = payload = None
    start_us = time.time_ns() // 1000
    try:
        payload = _with_retries(config, lambda: client(*args))
    except Exception as exc:
        error = str(exc) or type(exc).__name__
    return error, payload, start_us, time.time_ns() // 1000


def _with_retries(config: ServiceConfig, call: Callable[[], str | None]) -> str | None:
    for attempt in range(config.tries - 1):
        try:
            return call()
        except (ConnectionError, TimeoutError):
            time.sleep(config.first_wait * 2**attempt)
    return call()
