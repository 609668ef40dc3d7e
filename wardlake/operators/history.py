"""Derive history from a table's change log: SCD Type 2 versions, audit trails and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardlake.functions.temporal import MILLIS_PER_HOUR, from_epoch_millis
from wardlake.operators.changes import (
    deduplicate_changes,
    committed_at,
    decode_image_columns,
    is_live,
)
from wardlake.operators.envelopes import UPDATE, parse_table_events
from wardlake.operators.joins import as_of_join
from wardlake.operators.ordered import OrderedGroups, count_before, following, preceding
from wardlake.runtime import run_concurrently, stage
from wardlake.spec import TableSpec


def _row_states(
    messages: DataFrame, table: TableSpec, columns: Sequence[str], typed: bool
) -> DataFrame:
    """Return the row's ``state`` after each change: a struct of ``columns``, or null after a delete."""
    values = (
        decode_image_columns(table, columns)
        if typed
        else [f"image.{name}" for name in columns]
    )
    changes = deduplicate_changes(
        parse_table_events(messages, table, columns), "commit_ms", "image"
    )
    state = when(is_live(), struct(*values)).alias("state")
    return stage(changes.select("row_id", "lsn", "op", "commit_ms", state), "states")


def _with_previous_state(states: DataFrame) -> OrderedGroups:
    """Add ``previous.state``. ``previous`` itself is null only for a row's first change."""
    return OrderedGroups.of(states, ["row_id"], ["lsn"]).scan(
        previous=preceding(struct("state"))
    )


def build_scd2_history(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Build a Type 2 slowly changing dimension: every version of each row with its validity period.

    No-op updates do not create a version. A delete closes the current version, and numbering continues
    if the row is recreated.
    """
    state = col("state")
    state_changes = (
        _with_previous_state(_row_states(messages, table, table.columns, typed=True))
        .where(~state.eqNullSafe(col("previous.state")))
        .scan(
            earlier_versions=count_before(state.isNotNull()),
            end_ms=following(col("commit_ms")),
        )
    )
    return state_changes.rows.where(state.isNotNull()).select(
        "state.*",
        (zeroifnull("earlier_versions") + 1).alias("version_no"),
        col("lsn").alias("from_lsn"),
        from_epoch_millis(col("commit_ms")).alias("valid_from"),
        from_epoch_millis(col("end_ms")).alias("valid_to"),
        col("end_ms").isNull().alias("is_current"),
    )


def extract_column_changes(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per changed field, with its old and new values as wire-format strings.

    Updates usually carry no before image, so the old value is taken from the row's previous change.
    """
    old, new = col("previous.state"), col("state")
    fields = [
        struct(
            lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        for name in table.value_columns
    ]
    return (
        _with_previous_state(
            _row_states(messages, table, table.value_columns, typed=False)
        )
        .rows.where(old.isNotNull() & new.isNotNull())
        .select("row_id", "lsn", "commit_ms", inline(array(*fields)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            col("row_id").alias(table.key),
            "lsn",
            "column_name",
            committed_at(),
            "old_value",
            "new_value",
        )
    )


def summarize_transitions(
    messages: DataFrame, table: TableSpec, column: str
) -> DataFrame:
    """Count transitions between values of ``column``, with the mean and maximum hours spent at the old value.

    Deletes are skipped, and null is treated as a regular value.
    """
    state = col("state")
    live_states = _row_states(messages, table, [column], typed=True).where(
        state.isNotNull()
    )
    transitions = (
        _with_previous_state(live_states)
        .where(~state.eqNullSafe(col("previous.state")))
        .scan(left=preceding(struct("state", "commit_ms")))
        .rows.where(col("left").isNotNull())
    )
    # Whole milliseconds sum exactly, so the mean does not depend on row order.
    wait_ms = col("commit_ms").cast("double") - col("left.commit_ms")
    return transitions.groupBy(
        col("left.state")[column].alias(f"from_{column}"),
        state[column].alias(f"to_{column}"),
    ).agg(
        count("*").alias("n_transitions"),
        count_distinct("row_id").alias(f"n_{table.name}"),
        (avg(wait_ms) / MILLIS_PER_HOUR).alias("mean_wait_hours"),
        (F.max(wait_ms) / MILLIS_PER_HOUR).alias("max_wait_hours"),
    )


def find_noop_updates(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return rows that had no-op updates, with their total and no-op update counts and the latest no-op time."""
    is_noop = col("state").eqNullSafe(col("previous.state"))
    return (
        _with_previous_state(_row_states(messages, table, table.columns, typed=True))
        .rows.where(col("op") == UPDATE)
        .groupBy(lit(table.name).alias("table_name"), "row_id")
        .agg(
            count("*").alias("n_updates"),
            count_if(is_noop).alias("n_idle"),
            from_epoch_millis(F.max(when(is_noop, col("commit_ms")))).alias(
                "last_idle_at"
            ),
        )
        .where(col("n_idle") > 0)
    )


def join_parent_as_of(
    messages: DataFrame,
    table: TableSpec,
    foreign_key: str,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Join each non-delete change to its parent row as of the change's LSN.

    ``parent_lsn`` and ``parent_columns`` are null if the parent was unknown or deleted at the time.
    """
    join_sides = [(table, [foreign_key]), (table.parents[foreign_key], parent_columns)]
    children, parents = run_concurrently(
        messages.sparkSession,
        lambda side: _row_states(messages, *side, typed=True),
        join_sides,
    )
    joined = as_of_join(
        children.where("state IS NOT NULL").select(
            "row_id", "lsn", f"state.{foreign_key}"
        ),
        parents.select(col("row_id").alias(foreign_key), "lsn", "state"),
        key=foreign_key,
        position="lsn",
        row_id="row_id",
    )
    parent_lsn = when(col("version.state").isNotNull(), col("version.lsn")).alias(
        "parent_lsn"
    )
    return joined.select(
        col("row_id").alias(table.key),
        "lsn",
        foreign_key,
        parent_lsn,
        "version.state.*",
    )
