"""Audit a CDC log for missing, late and out-of-order changes and their downstream effects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from wardlake.functions.temporal import (
    MICROS_PER_HOUR,
    date_or_today,
    epoch_micros,
    floor_div,
    from_epoch_millis,
)
from wardlake.functions.values import is_true, switch
from wardlake.operators.changes import (
    ROW_ID_COLUMNS,
    ROW_KEY,
    deduplicate_changes,
    committed_at,
    is_live,
    latest_change_sort_key,
)
from wardlake.operators.envelopes import (
    CREATE,
    DELETE,
    READ,
    UPDATE,
    classify_messages,
    parse_events,
    image_primary_key,
)
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.ordered import OrderedGroups, min_after, preceding
from wardlake.operators.profiling import quantile_columns
from wardlake.runtime import stage
from wardlake.spec import TableSpec


def find_out_of_order_changes(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Find changes that arrived after a newer change to the same row, with the earliest newer change's arrival time."""
    arrivals = stage(
        deduplicate_changes(parse_events(messages, tables), "msg_time"), "arrivals"
    )
    return (
        OrderedGroups.of(arrivals, ROW_KEY, ["lsn"])
        .scan(overtaken_at=min_after(col("msg_time")))
        .rows.where(col("overtaken_at") < col("msg_time"))
        .select(
            *ROW_ID_COLUMNS,
            "lsn",
            "op",
            col("msg_time").alias("arrived_at"),
            "overtaken_at",
        )
    )


def _with_previous_operation(changes: DataFrame) -> DataFrame:
    """Add ``previous`` (the ``op`` and ``lsn`` of the row's preceding change) and ``was_live``."""
    groups = OrderedGroups.of(stage(changes, "operations"), ROW_KEY, ["lsn"])
    scanned = groups.scan(previous=preceding(struct("op", "lsn")))
    return scanned.rows.withColumn("was_live", is_true(col("previous.op") != DELETE))


def find_lifecycle_violations(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Find changes that are invalid given the row's previous state, which indicates a missing change."""
    op, was_live = col("op"), col("was_live")
    violation = (
        when((op == UPDATE) & ~was_live, "update_without_row")
        .when((op == DELETE) & ~was_live, "delete_without_row")
        .when((op == CREATE) & was_live, "create_on_live_row")
    )
    return (
        _with_previous_operation(deduplicate_changes(parse_events(messages, tables)))
        .select(
            *ROW_ID_COLUMNS,
            "lsn",
            violation.alias("violation"),
            col("previous.op").alias("previous_op"),
            col("previous.lsn").alias("previous_lsn"),
        )
        .where(col("violation").isNotNull())
    )


def compute_daily_row_counts(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Count added rows, removed rows and the end-of-day total per table and commit date.

    Any non-delete change to an absent row counts as an addition, so a missing create or a repeated snapshot
    does not distort the counts.
    """
    cumulative_window = Window.partitionBy("table_name").orderBy("commit_day")
    return (
        _with_previous_operation(
            deduplicate_changes(parse_events(messages, tables), "commit_ms")
        )
        .groupBy("table_name", committed_at().cast("date").alias("commit_day"))
        .agg(
            count_if(is_live() & ~col("was_live")).alias("n_added"),
            count_if(col("was_live") & ~is_live()).alias("n_removed"),
        )
        .withColumn(
            "n_rows", F.sum(col("n_added") - col("n_removed")).over(cumulative_window)
        )
    )


def summarize_redeliveries(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Report redelivered changes, duplicate counts and the maximum delay per table and first arrival date."""
    first_arrival = col("first")
    last_arrival = col("last")
    n_duplicates = col("copies") - 1
    delay_hours = (
        epoch_micros(last_arrival) - epoch_micros(first_arrival)
    ) / MICROS_PER_HOUR
    return (
        parse_events(messages, tables)
        .groupBy(*ROW_KEY, "lsn")
        .agg(
            count("*").alias("copies"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
        .groupBy("table_name", first_arrival.cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("n_changes"),
            count_if(n_duplicates > 0).alias("n_redelivered"),
            F.sum(n_duplicates).alias("n_extra_copies"),
            F.max(when(n_duplicates > 0, delay_hours)).alias("max_delay_hours"),
        )
    )


def find_early_arriving_children(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Find child changes that arrived before their parent's first non-delete change, or whose parent has none."""
    foreign_keys = {column for table in tables for column in table.parents}
    upserts = deduplicate_changes(
        parse_events(messages, tables, foreign_keys), "msg_time", "image"
    ).where(is_live())
    upserts = stage(upserts.withColumnRenamed("msg_time", "arrived_at"), "arrivals")

    fk_refs = [
        struct(
            lit(column).alias("fk_column"),
            lit(parent.name).alias("parent_table"),
            when(
                col("table_name") == table.name, col("image")[column].cast("bigint")
            ).alias("parent_id"),
        )
        for table in tables
        for column, parent in table.parents.items()
    ]
    children = upserts.select(
        *ROW_ID_COLUMNS, "lsn", "arrived_at", inline(array(*fk_refs))
    ).where("parent_id IS NOT NULL")
    parents = (
        upserts.where(
            col("table_name").isin(
                [parent.name for table in tables for parent in table.parents.values()]
            )
        )
        .groupBy(
            col("table_name").alias("parent_table"), col("row_id").alias("parent_id")
        )
        .agg(F.min("arrived_at").alias("parent_arrived_at"))
    )
    return (
        join_dimensions(
            children,
            Dimension(parents, ["parent_table", "parent_id"]),
            spread_by=["row_id", "lsn"],
        )
        .where(~is_true(col("parent_arrived_at") <= col("arrived_at")))
        .select(
            *ROW_ID_COLUMNS,
            "lsn",
            "fk_column",
            "parent_id",
            "arrived_at",
            "parent_arrived_at",
        )
    )


def summarize_transactions(
    messages: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per database transaction, with its change counts and first and last arrival times."""
    changes = deduplicate_changes(
        parse_events(messages, tables), "tx_id", "commit_ms", "msg_time"
    )
    op = col("op")
    table_changed_flags = [
        bool_or(col("table_name") == table.name).cast("bigint") for table in tables
    ]
    return (
        changes.where((op != READ) & col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(
            count_if(op == CREATE).alias("n_creates"),
            count_if(op == UPDATE).alias("n_updates"),
            count_if(op == DELETE).alias("n_deletes"),
            sum(table_changed_flags).alias("n_tables"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            from_epoch_millis(F.max("commit_ms")).alias("committed_at"),
            F.min("msg_time").alias("first_arrival"),
            F.max("msg_time").alias("last_arrival"),
        )
    )


def compute_capture_lag(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Compute commit-to-broker lag quantiles in milliseconds per table and commit date, excluding snapshots."""
    lag_ms = try_subtract(floor_div(epoch_micros(col("msg_time")), 1000), "commit_ms")
    return (
        parse_events(messages, tables)
        .where(col("op") != READ)
        .select(
            "table_name",
            committed_at().cast("date").alias("commit_day"),
            lag_ms.alias("lag"),
        )
        .groupBy("table_name", "commit_day")
        .agg(
            count("*").alias("n_events"),
            *quantile_columns("lag", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("lag").alias("max_ms"),
        )
    )


def find_stale_silver_rows(
    messages: DataFrame, tables: Sequence[TableSpec], run_date: date | None = None
) -> DataFrame:
    """Find ids in the append-only silver layer whose latest change is a delete or fails the table's rule.

    A message can produce a silver row, a change event, or both. Each case yields its own record, so a single
    parse and shuffle computes both the silver row count and the latest change.
    """
    effective_date = date_or_today(run_date)
    after = col("envelope.after")
    passes_rule = is_true(
        switch(
            col("table_name"),
            {table.name: table.rule.keep(after, effective_date) for table in tables},
        )
    )
    reason = when(~is_live(), "deleted").when(~passes_rule, "no_longer_qualifies")

    def build_record(row_id: Column, in_silver: bool) -> Column:
        return struct(row_id.alias("row_id"), lit(in_silver).alias("in_silver"))

    records = array(
        build_record(
            when(passes_rule, image_primary_key(after, tables)), in_silver=True
        ),
        build_record(when(col("fault").isNull(), col("row_id")), in_silver=False),
    )
    change_status = struct(
        latest_change_sort_key(), reason.alias("reason"), "lsn", "commit_ms"
    )
    return (
        classify_messages(
            messages, tables, {name for table in tables for name in table.rule.reads}
        )
        .select("table_name", change_status.alias("verdict"), inline(records))
        .where(col("row_id").isNotNull())
        .groupBy(*ROW_KEY)
        .agg(
            count_if("in_silver").alias("n_silver_rows"),
            F.min(when(~col("in_silver"), col("verdict"))).alias("last"),
        )
        .where((col("n_silver_rows") > 0) & col("last.reason").isNotNull())
        .select(
            *ROW_ID_COLUMNS,
            "last.reason",
            "n_silver_rows",
            col("last.lsn").alias("last_lsn"),
            from_epoch_millis(col("last.commit_ms")).alias("last_committed_at"),
        )
    )
