"""Run configuration. Settings are validated on construction, before any data is written."""

import getpass
import socket
from dataclasses import dataclass, field, fields
from datetime import datetime, timezone


class MissingSettingError(ValueError):
    """Raised when a required setting is missing or blank."""


@dataclass(frozen=True)
class _ValidatedSettings:
    def __post_init__(self) -> None:
        values = {setting.name: getattr(self, setting.name) for setting in fields(self)}
        missing = [
            name
            for name, value in values.items()
            if value is None or not str(value).strip()
        ]
        if missing:
            raise MissingSettingError(
                f"{type(self).__name__} lacks: {', '.join(missing)}"
            )


@dataclass(frozen=True)
class RunContext(_ValidatedSettings):
    """Audit metadata for a run, recorded in new rows, reports and log lines.

    `run_id` identifies the run's batches in the store. Rerunning with the same ID resumes an
    interrupted run without repeating committed steps.
    """

    run_id: str
    host: str = field(default_factory=socket.gethostname)
    user: str = field(default_factory=getpass.getuser)
    process: str = "requests"
    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def batch(self, step: str) -> str:
        """Return the batch name used to commit a step of this run."""
        return f"{self.run_id}/{step}"


@dataclass(frozen=True)
class IngestionSettings(_ValidatedSettings):
    """Ingestion options. `request_types` is a pipe-delimited list of worklists to load, e.g. 'CHRTY|CSUCF'."""

    request_types: str
    with_financials: bool = True

    @property
    def request_type_list(self) -> list[str]:
        return self.request_types.split("|")


@dataclass(frozen=True)
class FulfilmentSettings(_ValidatedSettings):
    """Mail shipping options and the folders referenced by manifests and reports."""

    shipping_method: str
    mail_folder: str
    template_folder: str
    outbox_folder: str
    log_folder: str
    mail_encoding: str = "UTF-8"
