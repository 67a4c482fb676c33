"""CLI option definitions and the context that resolves them to a Spark session, store and tables."""

import argparse
from dataclasses import fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardpost import schemas
from wardpost.catalog import QUERIES
from wardpost.plans.fulfilment.forms import FormTables
from wardpost.session import build_session
from wardpost.settings import (
    FulfilmentSettings,
    IngestionSettings,
    MissingSettingError,
    RunContext,
)
from wardpost.sources.folders import require_folders
from wardpost.sources.landing import read_documents, read_templates
from wardpost.sources.store import Store
from wardpost.streaming.feeds import read_folder_stream

# An option is required unless it has a default.
OPTIONS = {
    "store": {"dest": "root", "help": "root folder of the store"},
    "run-id": {
        "help": "names this run; give it again to finish a stopped run without repeating anything"
    },
    "data": {"help": "folder that holds one <table>.parquet per table"},
    "name": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a query from the 'list' command",
    },
    "output": {
        "default": None,
        "help": "new folder for the result as Parquet; without it, some rows are shown",
    },
    "tables": {"nargs": "+", "choices": schemas.TABLES, "metavar": "TABLE"},
    "table": {"choices": schemas.TABLES, "metavar": "TABLE"},
    "stored-table": {"help": "a table from the 'describe' command"},
    "worklist-documents": {
        "help": "Parquet file or landing folder of worklist responses"
    },
    "account-documents": {
        "help": "Parquet file or landing folder of account responses"
    },
    "json-folder": {"help": "folder that holds one <doc_id>.json per response"},
    "only-new": {
        "action": "store_true",
        "default": False,
        "help": "leave out the tasks that the worklist has",
    },
    "only-changes": {
        "action": "store_true",
        "default": False,
        "help": "leave out what was published this way before",
    },
    "until": {
        "type": date.fromisoformat,
        "default": None,
        "help": "leave out documents received after this UTC date",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "archive what has been idle since before this date",
    },
    "mail-files": {
        "help": "Parquet file or folder that lists the present mail files with their text"
    },
    "new-mail-folder": {
        "help": "where to write the repaired mail folder; it must not exist yet"
    },
    "landing": {"help": "folder in which new Parquet files land"},
    "request-types": {
        "help": "worklists to load, separated by pipes, such as 'CHRTY|CSUCF'"
    },
    "no-financials": {
        "action": "store_true",
        "default": False,
        "help": "load no totals and lines",
    },
    "shipping-method": {"help": "stamped on every mail record"},
    "mail-folder": {"help": "where each request's mail file is written"},
    "template-folder": {"help": "holds one <form name>.pdf per form"},
    "outbox-folder": {"help": "where mail files and templates are delivered"},
    "log-folder": {"help": "where CSV logs are kept"},
    "mail-encoding": {
        "default": "UTF-8",
        "help": "of the mail files (default: %(default)s)",
    },
    "with-files": {
        "action": "store_true",
        "default": False,
        "help": "also write and deliver the files themselves",
    },
    "client": {
        "help": "module:function that connects to the service and returns a client"
    },
    "performer": {"help": "user code on whose behalf accounts are checked out"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "open at the same time (default: %(default)s)",
    },
    "url": {"help": "JDBC URL; keep it in an @file if it holds a password"},
    "source-table": {"help": "name of the table in the database"},
    "key": {"help": "its integer key column"},
    "updates": {"help": "Parquet file or folder of stage and status commands"},
    "attempts": {"help": "Parquet file or folder of the workers' attempts"},
    "idle-hours": {
        "type": float,
        "default": 24.0,
        "help": "after which a lock is stale (default: %(default)s)",
    },
    "silent-minutes": {
        "type": float,
        "default": 30.0,
        "help": "after which a run has stalled (default: %(default)s)",
    },
    "max-parts": {
        "type": int,
        "default": 16,
        "help": "folders that a table may have (default: %(default)s)",
    },
    "batch-size": {"type": int, "help": "requests per batch"},
}


class CommandContext(argparse.Namespace):
    """Parsed CLI arguments, with lazy access to the Spark session, store, settings and input tables."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.root)

    @cached_property
    def context(self) -> RunContext:
        return RunContext(self.run_id)

    @property
    def ingestion(self) -> IngestionSettings:
        return IngestionSettings(
            self.request_types, with_financials=not self.no_financials
        )

    @property
    def fulfilment(self) -> FulfilmentSettings:
        settings = FulfilmentSettings(
            **{
                field.name: getattr(self, field.name)
                for field in fields(FulfilmentSettings)
            }
        )
        require_folders(
            self.spark,
            settings.mail_folder,
            settings.template_folder,
            settings.outbox_folder,
            settings.log_folder,
        )
        return settings

    @property
    def forms(self) -> FormTables:
        require_folders(self.spark, self.template_folder)
        return FormTables(
            self.stored("facility_map"),
            read_templates(self.spark, self.template_folder),
        )

    @property
    def documents(self) -> list[DataFrame]:
        return [
            self.scan(getattr(self, table), table)
            for table in ("worklist_documents", "account_documents")
        ]

    @property
    def json_documents(self) -> DataFrame:
        require_folders(self.spark, self.json_folder)
        return read_documents(self.spark, self.json_folder)

    def stored(self, table: str) -> DataFrame:
        if not self.store.has_table(table):
            raise MissingSettingError(
                f"the store has no {table}; load, adopt or import it first"
            )
        return self.store.read(table)

    def scan(self, path: str, table: str) -> DataFrame:
        require_folders(self.spark, path)
        return self.spark.read.schema(schemas.TABLES[table]).parquet(path)

    def watch(self, folder: str, table: str) -> DataFrame:
        require_folders(self.spark, folder)
        return read_folder_stream(self.spark, folder, table)
