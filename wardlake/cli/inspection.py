"""Commands for inspecting, validating and reporting on a deployment."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.cli.lake import AUXILIARY_STREAMS
from wardlake.cli.options import (
    Arguments,
    Site,
    assignment,
    command,
    database_options,
    lake_options,
    log_options,
    option,
    pace_options,
    save_option,
    show,
    show_or_save,
    store_option,
    tables_option,
)
from wardlake.hospital import TABLES, TABLES_BY_NAME
from wardlake.operators.maintenance import audit_lake
from wardlake.operators.topics import count_messages_by_topic, summarize_messages
from wardlake.operators.validation import (
    CHECK_GROUPS,
    Deployment,
    checks_to_df,
    verdicts_to_df,
)
from wardlake.plans.catalog import discover_jobs, parse_parameters
from wardlake.runtime import scratch_folder
from wardlake.sources.lake import LAYERS, RAW, Lake
from wardlake.spec import get_topics
from wardlake.streaming.current import CURRENT, CurrentTable
from wardlake.streaming.layers import read_layer
from wardlake.streaming.runner import StreamRunner, await_streams


def _parse_row_count(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    if name not in TABLES_BY_NAME or not count.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected TABLE=ROWS with one of {', '.join(TABLES_BY_NAME)}"
        )
    return name, int(count)


_location_options = (
    store_option,
    database_options,
    log_options,
    tables_option,
    lake_options,
)
_expect_option = option(
    "--expect", nargs="+", type=_parse_row_count, default=[], metavar="TABLE=ROWS"
)


@command(log_options, tables_option)
def topics(site: Site, args: Arguments) -> bool:
    """Show a preview of decoded messages and the message count for each topic."""
    messages = site.log().read()
    show(summarize_messages(messages, site.tables()))
    show(count_messages_by_topic(messages, site.tables()).orderBy("topic"))
    return True


@command(log_options, tables_option, pace_options)
def follow(site: Site, args: Arguments) -> bool:
    """Tail the topics, showing the first decoded messages of each micro-batch without persisting them."""
    log = site.log()
    scratch_lake = Lake(site.spark, scratch_folder(site.spark, "follow"))
    summaries = summarize_messages(log.stream(get_topics(site.tables())), site.tables())
    runner = StreamRunner(log, scratch_lake, site.trigger_seconds())
    await_streams(
        [
            runner.start(
                summaries,
                "follow",
                scratch_lake.root,
                lambda batch_df, _: show(batch_df),
            )
        ]
    )
    return True


@command(option("statement"), *_location_options, save_option)
def sql(site: Site, args: Arguments) -> bool:
    """Run a SQL query on the deployment.

    The available views are the source tables (by name), the change log (messages), the lake tables (raw_<table>,
    bronze_<table>, silver_<table> and current_<table>) and the tables written by stream --also.
    """
    for name, df in _load_views(site, args).items():
        df.createOrReplaceTempView(name)
    show_or_save(site.spark.sql(args.statement), args)
    return True


def _load_views(site: Site, args: Arguments) -> dict[str, DataFrame]:
    """Return DataFrames, keyed by view name, for the locations given on the command line."""
    views, tables = {}, site.tables()
    if site.has_source():
        views |= {table.name: site.read_source(table) for table in tables}
    if args.log or args.kafka:
        views["messages"] = site.log().read()
    if args.lake:
        lake = site.lake()
        for table in tables:
            views |= {
                f"{layer}_{table.name}": read_layer(lake, layer, table)
                for layer in (RAW, *LAYERS)
            }
            views[f"{CURRENT}_{table.name}"] = CurrentTable.of(lake, table).read()
        views |= {
            name: make_job(site).read(lake)
            for name, make_job in AUXILIARY_STREAMS.items()
        }
    return views


@command(
    *_location_options,
    _expect_option,
    option("--only", nargs="+", choices=CHECK_GROUPS, default=CHECK_GROUPS),
)
def validate(site: Site, args: Arguments) -> bool:
    """Validate the source tables, topics and silver tables."""
    checks = _build_deployment(site, args.only).validate(args.only)
    show(checks_to_df(site.spark, checks))
    print(f"{sum(check.passed for check in checks)} of {len(checks)} checks passed")
    return all(check.passed for check in checks)


@command(*_location_options, _expect_option)
def health(site: Site, args: Arguments) -> bool:
    """Report the overall health of the deployment."""
    statuses = _build_deployment(site, CHECK_GROUPS).health()
    show(verdicts_to_df(site.spark, statuses))
    return statuses[-1].passed


def _build_deployment(site: Site, check_groups: Sequence[str]) -> Deployment:
    if "tables" in check_groups and not site.has_source():
        raise ValueError("Name the source tables with --store or --jdbc-url")
    return Deployment(
        site.spark,
        site.tables(),
        read_source=site.read_source,
        expected_rows=dict(site.args.expect),
        log=site.log() if "topics" in check_groups else None,
        lake=site.lake() if "lake" in check_groups else None,
    )


@command(lake_options)
def audit(site: Site, args: Arguments) -> bool:
    """Check every bronze and silver table for committed data files."""
    findings = audit_lake(site.lake(), TABLES)
    show(findings)
    return findings.where("NOT passed").isEmpty()


@command(
    option(
        "job", choices=discover_jobs(), metavar="job", help="see wardlake --list-jobs"
    ),
    option("--data", required=True, help="folder with one <table>.parquet per input"),
    option("--output", help="folder for the tables that the job stores"),
    option(
        "--set",
        nargs="+",
        type=assignment,
        default=[],
        metavar="PARAMETER=VALUE",
        help="e.g. run_date=2026-07-01",
    ),
    save_option,
)
def run(site: Site, args: Arguments) -> bool:
    """Run one of the jobs in wardlake.plans on a folder of Parquet inputs."""
    job = discover_jobs()[args.job]
    raw_params = dict(args.set) | ({"output": args.output} if args.output else {})
    show_or_save(job(site.spark, args.data, **parse_parameters(job, raw_params)), args)
    return True


COMMANDS = (topics, follow, sql, validate, health, audit, run)
