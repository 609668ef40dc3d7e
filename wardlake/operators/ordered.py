"""Skew-resistant window calculations that split large groups across tasks.

A standard window sorts each group in a single task, which creates a straggler when one key accounts for
a large share of all changes. This module splits large groups into slices of consecutive rows. The window
runs per slice, and results are carried across slices through one summary row per slice.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from wardlake.runtime import task_slots

MIN_SLICE_ROWS = 20_000
MAX_SLICES = 4096
SAMPLES_PER_SLICE = 32

_SLICE, _IS_CUT = "_slice", "_is_cut"


@dataclass(frozen=True, eq=False)
class Scan:
    """A running aggregate over all rows before, or all rows after, the current row in its group.

    ``summarise`` aggregates a whole slice from its values and their sort keys. ``combine`` merges the
    partial result for nearer rows with the partial result for farther rows.
    """

    value: Column
    looks_ahead: bool
    aggregate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def preceding(value: Column) -> Scan:
    """Build a scan for the nearest non-null value before the current row."""
    return _nearest_non_null(value, False, max_by)


def following(value: Column) -> Scan:
    """Build a scan for the nearest non-null value after the current row."""
    return _nearest_non_null(value, True, min_by)


def _nearest_non_null(
    value: Column, looks_ahead: bool, agg_func: Callable[[Column, Column], Column]
) -> Scan:
    return Scan(
        value,
        looks_ahead,
        aggregate=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, position: agg_func(
            values, when(values.isNotNull(), position)
        ),
        combine=coalesce,
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts preceding rows matching the condition. The count is null for a group's first row."""
    return Scan(
        condition.cast("bigint"),
        looks_ahead=False,
        aggregate=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda left, right: coalesce(left + right, left, right),
    )


def min_after(value: Column) -> Scan:
    """Build a scan for the minimum value after the current row."""
    return Scan(
        value,
        looks_ahead=True,
        aggregate=F.min,
        summarise=lambda values, _: F.min(values),
        combine=least,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group the rows, slicing any group that exceeds a fraction of the average row count per task.

        This produces at most about ``MAX_SLICES`` slice boundaries, regardless of table size. ``df`` is
        scanned several times, so it should be read directly from files.
        """
        n_rows = df.count()
        if n_rows <= MIN_SLICE_ROWS:
            return cls(df, keys, order_by)
        bounds_df = _sample_slice_boundaries(
            df,
            keys,
            order_by,
            slice_rows=max(MIN_SLICE_ROWS, n_rows // _slice_count(df)),
        )
        # Collect the sampled boundaries so that a recomputed task uses the same ones as the other tasks.
        bounds = bounds_df.toArrow()
        if not bounds.num_rows:
            return cls(df, keys, order_by)
        joined_df = _join_slice_values(
            df, df.sparkSession.createDataFrame(bounds, bounds_df.schema), keys
        )
        sliced_df = _with_slice(
            joined_df, col("_cuts"), max(map(len, bounds["_cuts"])), _position(order_by)
        )
        return cls(
            sliced_df.withColumn(_IS_CUT, col("_cuts").isNotNull()).drop("_cuts"),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _IS_CUT)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent scans reuse the slices without another shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        is_sliced = _SLICE in self._rows.columns
        # With ``_IS_CUT`` in the partition keys, a later scan's summaries recompute this scan only for sliced groups.
        keys = [*self.keys, _SLICE, _IS_CUT] if is_sliced else self.keys
        df = self._rows.withColumns(
            {
                name: scan.over(scan.value, keys, self.order)
                for name, scan in scans.items()
            }
        )
        if is_sliced:
            combined = {
                name: scan.combine(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            df = (
                _join_slice_values(df, self._carried(scans), [*self.keys, _SLICE])
                .withColumns(combined)
                .drop("_carried")
            )
        return replace(self, _rows=df)

    def _carried(self, scans: Mapping[str, Scan]) -> DataFrame:
        """For each slice, compute the scan results over the other slices in its group."""
        summaries_df = (
            self._rows.where(_IS_CUT)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    scan.summarise(scan.value, _position(self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carried_columns = [
            scan.over(col(name), self.keys, [_SLICE]).alias(name)
            for name, scan in scans.items()
        ]
        return summaries_df.select(
            *self.keys, _SLICE, struct(*carried_columns).alias("_carried")
        )


def number_rows(df: DataFrame, order_by: str, name: str, first: int = 1) -> DataFrame:
    """Assign consecutive row numbers ordered by a unique numeric column, without a global sort.

    Rows are split into slices by quantile, and each slice is offset by the row count of the preceding slices.
    ``df`` is scanned three times, so it should be read directly from files.
    """
    bounds = compute_range_boundaries(df, col(order_by), _slice_count(df))
    sliced_df = with_range_number(df, _SLICE, col(order_by), bounds)
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = itertools.accumulate(
        (slice_sizes.get(i, 0) for i in range(len(bounds))), initial=first
    )
    local_index = row_number().over(Window.partitionBy(_SLICE).orderBy(order_by)) - 1
    return sliced_df.withColumn(
        name, get(_array_literal(list(offsets), "bigint"), _SLICE) + local_index
    ).drop(_SLICE)


def compute_range_boundaries(
    df: DataFrame, value: Column, n_ranges: int
) -> list[float]:
    """Return ascending boundaries that split the rows into at most ``n_ranges`` ranges of roughly equal size."""
    if n_ranges == 1:
        return []
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(
        set(
            df.select(value.alias("value")).approxQuantile(
                "value", probabilities, 0.1 / n_ranges
            )
        )
    )


def with_range_number(
    df: DataFrame, name: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add the range index as column ``name``: the number of ascending ``bounds`` at or below ``value``."""
    sliced_df = _with_slice(
        df, _array_literal(bounds, "double"), len(bounds), value.cast("double")
    )
    return sliced_df.withColumnRenamed(_SLICE, name)


def _array_literal(numbers: Sequence[float], data_type: str) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return expr(f"array({', '.join(repr(str(number)) for number in numbers)})").cast(
        f"array<{data_type}>"
    )


def _position(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def _slice_count(df: DataFrame) -> int:
    return min(4 * task_slots(df.sparkSession), MAX_SLICES)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return the keys of each large group, with its sorted slice boundaries in ``_cuts``.

    Boundaries are chosen from a sample of ``SAMPLES_PER_SLICE`` sort keys per slice. They affect only how
    balanced the slices are, not the results.
    """
    step = min(SAMPLES_PER_SLICE, slice_rows)
    return (
        df.select(*keys, _position(order_by).alias("_position"))
        .sample(fraction=step / slice_rows, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_sampled"))
        .where(size("_sampled") > step)
        .select(
            *keys, F.filter("_sampled", lambda _, i: (i + 1) % step == 0).alias("_cuts")
        )
    )


def _with_slice(
    df: DataFrame, bounds: Column, max_bound_count: int, position: Column
) -> DataFrame:
    """Add the slice index: the number of sorted ``bounds`` at or below ``position``.

    The binary search is unrolled because higher-order functions do not support whole-stage code generation.
    """
    slice_index = col(_SLICE)
    df = df.withColumn(_SLICE, lit(0))
    for stride in (
        1 << power for power in reversed(range(max_bound_count.bit_length()))
    ):
        reaches_bound = get(bounds, slice_index + (stride - 1)) <= position
        df = df.withColumn(
            _SLICE, slice_index + when(reaches_bound, stride).otherwise(0)
        )
    return df


def _join_slice_values(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to a broadcast lookup table with at most one row per slice."""
    aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), conditions, "left"
    ).drop(*aliases.values())
