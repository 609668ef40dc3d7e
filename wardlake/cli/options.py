"""Shared CLI options and the context that resolves them to sources and sinks."""

from __future__ import annotations

import argparse
import functools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlake.hospital import TABLES, TABLES_BY_NAME, TOPIC_PREFIX
from wardlake.operators.layers import ARRIVAL_DAY, ARRIVAL_MONTH
from wardlake.operators.transactions import (
    DatabaseTransaction,
    StoreTransaction,
    Transaction,
)
from wardlake.sources.database import Database
from wardlake.sources.deliveries import CsvFolder
from wardlake.sources.lake import Lake
from wardlake.sources.logs import FileLog, KafkaLog, MessageLog
from wardlake.sources.store import TableStore
from wardlake.spec import TableSpec, with_topic_prefix
from wardlake.streaming.runner import TRIGGER_SECONDS

MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]


@dataclass(frozen=True)
class Site:
    """Builds sources and sinks from CLI arguments. Requesting an unconfigured one raises ``ValueError``."""

    spark: SparkSession
    args: Arguments

    @functools.cached_property
    def tables_by_name(self) -> dict[str, TableSpec]:
        return with_topic_prefix(TABLES, self.args.topic_prefix)

    def tables(self) -> list[TableSpec]:
        """Return the tables selected with ``--tables``."""
        return [
            table
            for name, table in self.tables_by_name.items()
            if name in self.args.tables
        ]

    def csv_folder(self) -> CsvFolder:
        return CsvFolder(self.spark, self.args.csv)

    def store(self) -> TableStore:
        if not self.args.store:
            raise ValueError("Name the source tables with --store")
        return TableStore(self.spark, self.args.store)

    def database(self) -> Database:
        if not self.args.jdbc_url:
            raise ValueError("Name the database with --jdbc-url")
        return Database(
            self.spark,
            self.args.jdbc_url,
            self.args.jdbc_options,
            self.args.connections,
        )

    def read_source(self, table: TableSpec) -> DataFrame:
        """Read a source table from the database if ``--jdbc-url`` is set, otherwise from the store."""
        return (
            self.database().read(table)
            if self.args.jdbc_url
            else self.store().read(table.name)
        )

    def transaction(self) -> Transaction:
        if self.args.jdbc_url:
            return DatabaseTransaction(self.database())
        return StoreTransaction(self.store(), self.log(), self.args.position)

    def has_source(self) -> bool:
        return bool(self.args.store or self.args.jdbc_url)

    def log(self) -> MessageLog:
        if self.args.kafka:
            return KafkaLog(
                self.spark,
                self.args.kafka,
                self.args.batch_size,
                self.args.kafka_options,
            )
        if self.args.log:
            return FileLog(self.spark, self.args.log, self.args.batch_size)
        raise ValueError("Name the message log with --kafka or --log")

    def lake(self) -> Lake:
        if not self.args.lake:
            raise ValueError("Name the lake with --lake")
        return Lake(self.spark, self.args.lake, self.args.format)

    def trigger_seconds(self) -> float | None:
        return None if self.args.drain else self.args.trigger_seconds


class Command(NamedTuple):
    """A CLI subcommand. ``run`` provides its name and help text, and returns True on success."""

    run: Callable[[Site, Arguments], bool]
    options: Sequence[Option]


def command(*options: Option) -> Callable[[Callable[[Site, Arguments], bool]], Command]:
    return lambda run: Command(run, options)


def option(name: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def show_or_save(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        show(df)


def assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", help="database with the source tables")
    parser.add_argument(
        "--jdbc-options",
        type=json_file,
        default={},
        help="JSON file with user, password and so on",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="parallel reads or writes",
    )


def log_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument("--log", help="Parquet file or folder of messages")
    parser.add_argument(
        "--kafka-options",
        type=json_file,
        default={},
        help="JSON file with further Kafka options",
    )
    parser.add_argument("--topic-prefix", default=TOPIC_PREFIX)
    parser.set_defaults(batch_size=None)


def lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", help="root folder of the lake")
    parser.add_argument(
        "--format", choices=["parquet", "orc", "delta"], default="parquet"
    )


def pace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    parser.add_argument(
        "--drain", action="store_true", help="work off what is there, then stop"
    )
    parser.add_argument(
        "--batch-size", type=int, help="most Kafka messages, or files, per micro-batch"
    )


csv_option = option(
    "--csv", required=True, help="folder with <table>.csv files or <table> folders"
)
store_option = option("--store", help="folder of the source tables")
tables_option = option(
    "--tables", nargs="+", choices=TABLES_BY_NAME, default=list(TABLES_BY_NAME)
)
run_date_option = option(
    "--run-date",
    type=date.fromisoformat,
    help="the day to take ages on; today by default",
)
position_option = option(
    "--position",
    type=int,
    help="the log position (lsn) of the events; by default the time, which outranks a database connector's changes",
)
partition_option = option(
    "--partition-by", choices=[ARRIVAL_DAY, ARRIVAL_MONTH], default=ARRIVAL_DAY
)
save_option = option(
    "--save",
    help="write the whole result to this new folder instead of showing its first rows",
)
