"""Commands for lake ingestion and maintenance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql.streaming import StreamingQuery

from wardlake.cli.options import (
    Arguments,
    Site,
    command,
    csv_option,
    database_options,
    lake_options,
    log_options,
    option,
    pace_options,
    partition_option,
    position_option,
    run_date_option,
    show,
    store_option,
    tables_option,
)
from wardlake.hospital import PATIENTS, TABLES
from wardlake.operators import erasure, maintenance
from wardlake.operators.layers import raw_to_messages
from wardlake.plans import end_to_end
from wardlake.sources.lake import LAYERS, RAW, SILVER
from wardlake.streaming.alerts import AbnormalAlerts
from wardlake.streaming.current import CurrentTable
from wardlake.streaming.evolution import start_evolving_bronze
from wardlake.streaming.layers import start_layer, start_layers, start_raw
from wardlake.streaming.monitors import (
    BurstDetector,
    DeadLetterQueue,
    ChangeDeduplicator,
    HourlyCounts,
)
from wardlake.streaming.pairs import LabVisitPairs
from wardlake.streaming.progress import RECORD_EVERY_SECONDS, ProgressRecorder
from wardlake.streaming.runner import (
    COMPACT_EVERY_BATCHES,
    StreamJob,
    StreamRunner,
    await_streams,
    every,
)
from wardlake.streaming.visits import GoldVisits

# Optional jobs that run alongside the bronze and silver streams, keyed by output table name.
AUXILIARY_STREAMS: dict[str, Callable[[Site], StreamJob]] = {
    "dead_letters": lambda site: DeadLetterQueue(site.tables()),
    "distinct_changes": lambda site: ChangeDeduplicator(site.tables()),
    "hourly_counts": lambda site: HourlyCounts(site.tables()),
    "bursts": lambda site: BurstDetector(site.tables()),
    "abnormal_alerts": lambda site: AbnormalAlerts(
        site.read_source, site.tables_by_name["lab_results"]
    ),
    "lab_visit_pairs": lambda site: LabVisitPairs(
        results=site.tables_by_name["lab_results"],
        appointments=site.tables_by_name["appointments"],
    ),
    "visits": lambda site: GoldVisits(*site.tables_by_name.values()),
}


@command(
    csv_option,
    log_options,
    tables_option,
    lake_options,
    run_date_option,
    position_option,
    partition_option,
)
def deploy(site: Site, args: Arguments) -> bool:
    """Load CSV files, publish the resulting CDC events and stream them into the lake. Safe to rerun."""
    runner = StreamRunner(site.log(), site.lake())
    show(
        end_to_end.deploy(
            site.csv_folder(),
            runner,
            site.tables(),
            args.run_date,
            args.position,
            args.partition_by,
        )
    )
    return True


@command(
    log_options,
    tables_option,
    lake_options,
    pace_options,
    run_date_option,
    partition_option,
    option(
        "--compact-every",
        type=int,
        default=COMPACT_EVERY_BATCHES,
        help="batches between compactions; 0 for none",
    ),
    option(
        "--separate-layers",
        action="store_true",
        help="give each layer a stream of its own",
    ),
    option(
        "--keep-new-fields",
        action="store_true",
        help="like --separate-layers, but bronze gains unknown fields",
    ),
    option("--raw", action="store_true", help="also keep every message unparsed"),
    option(
        "--current",
        action="store_true",
        help="also keep each table as it is now, with deletes applied",
    ),
    option(
        "--also",
        nargs="+",
        choices=AUXILIARY_STREAMS,
        default=[],
        help="further streams; alerts need the source",
    ),
    store_option,
    database_options,
)
def stream(site: Site, args: Arguments) -> bool:
    """Stream CDC events from the topics into the bronze and silver tables."""
    lake = site.lake()
    runner = StreamRunner(site.log(), lake, site.trigger_seconds(), args.compact_every)
    auxiliary_jobs = [AUXILIARY_STREAMS[name](site) for name in args.also]
    recorder = ProgressRecorder(lake, args.trigger_seconds)

    def start_queries() -> Iterator[StreamingQuery]:
        for table in site.tables():
            if args.raw:
                yield start_raw(runner, table, args.partition_by)
            if args.current:
                yield CurrentTable.of(lake, table).start(runner)
            if args.keep_new_fields:
                yield start_evolving_bronze(runner, table, args.partition_by)
                yield start_layer(
                    runner, table, SILVER, args.run_date, args.partition_by
                )
            elif args.separate_layers:
                yield from (
                    start_layer(runner, table, layer, args.run_date, args.partition_by)
                    for layer in LAYERS
                )
        if not (args.keep_new_fields or args.separate_layers):
            yield start_layers(runner, site.tables(), args.run_date, args.partition_by)
        yield from (job.start(runner) for job in auxiliary_jobs)

    await_streams(start_queries(), every(RECORD_EVERY_SECONDS, recorder.record))
    return True


@command(
    log_options,
    tables_option,
    lake_options,
    run_date_option,
    option("--layer", choices=LAYERS, required=True),
    option(
        "--from-raw",
        action="store_true",
        help="read the lake's raw layer instead of the log",
    ),
    option("--first-day", type=date.fromisoformat, required=True),
    option("--last-day", type=date.fromisoformat, required=True),
)
def backfill(site: Site, args: Arguments) -> bool:
    """Backfill a date range in tables partitioned by arrival day."""
    lake = site.lake()
    for table in site.tables():
        if args.from_raw:
            messages = raw_to_messages(lake.table(RAW, table.name).read())
        else:
            messages = site.log().read([table.topic])
        maintenance.backfill_days(
            lake,
            args.layer,
            table,
            messages,
            args.first_day,
            args.last_day,
            args.run_date,
        )
    return True


@command(
    lake_options,
    option("--layer", required=True),
    option("--table", required=True),
    option("--target-mb", type=int, default=maintenance.TARGET_FILE_BYTES >> 20),
)
def compact(site: Site, args: Arguments) -> bool:
    """Compact the small files of a lake table."""
    if args.format == "delta":
        raise ValueError("Delta tables are compacted with Delta's own OPTIMIZE command")
    maintenance.compact(site.lake().table(args.layer, args.table), args.target_mb << 20)
    return True


@command(
    lake_options,
    option(
        "--patients",
        required=True,
        help="Parquet file or folder with the column patient_id",
    ),
)
def erase(site: Site, args: Arguments) -> bool:
    """Erase the listed patients and their appointments and lab results from the raw, bronze and silver layers.

    The old files are moved out of the tables but not deleted. This command prints the folders they were moved to;
    the erasure is not complete until you delete those folders.
    """
    erasure.erase_data_subjects(
        site.lake(), TABLES, PATIENTS, site.spark.read.parquet(args.patients)
    )
    return unused.run(site, args)


@command(lake_options)
def unused(site: Site, args: Arguments) -> bool:
    """List folders no longer referenced by the tables under --lake. Delete them only while no job is writing."""
    for folder in site.lake().unused_folders():
        print(folder)
    return True


COMMANDS = (deploy, stream, backfill, compact, erase, unused)
