"""Collapse consecutive events with the same key and values into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
)

from parcelstar.functions.columns import is_true
from parcelstar.operators.ranges import RangeBoundaries
from parcelstar.session import materialize


def collapse_runs(
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run: the key, `run_number`, values, `started_at`, `ended_at`, `events`.

    Events within a key are ordered by the timestamp `time_col`, nulls first, then by `tie_break`.
    Value comparison is null-safe. A run ends when the next starts; the last has a null `ended_at`.

    To handle skew, windows are partitioned by (key, time) range rather than by key alone, which
    spreads a hot key over many tasks. Only keys that span a range boundary need a merge step.
    """
    sort_key = struct(key_col, unix_micros(time_col).alias("_micros"), *tie_break)
    events = materialize(
        events.select(
            key_col, time_col, *tie_break, struct(*value_cols).alias("_values")
        )
    )
    ranges = RangeBoundaries.sampled(events, sort_key, events.count())
    events_with_range = events.withColumn("_range", ranges.number_of(sort_key))
    runs = _runs_within_ranges(events_with_range, key_col, time_col, tie_break)

    lower = ranges.boundary(col("_range") - 1)
    upper = ranges.boundary(col("_range"))
    is_boundary_key = is_true(
        (lower[key_col] == col(key_col)) | (upper[key_col] == col(key_col))
    )
    complete_runs = runs.filter(~is_boundary_key).drop("_range")
    return complete_runs.unionByName(
        _merge_runs_across_ranges(runs.filter(is_boundary_key), key_col)
    ).select(key_col, "run_number", "_values.*", "started_at", "ended_at", "events")


def _runs_within_ranges(
    events: DataFrame, key_col: str, time_col: str, tie_break: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key_col, "_range").orderBy(time_col, *tie_break)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = events.withColumns(
        {
            "_opens": ~col("_values").eqNullSafe(lag("_values").over(window)),
            "_place": row_number().over(window),
            "_size": count("*").over(unbounded_window),
        }
    ).filter("_opens")
    next_run_position = coalesce(lead("_place").over(window), col("_size") + 1)
    return run_starts.select(
        key_col,
        "_range",
        "_values",
        row_number().over(window).alias("run_number"),
        col(time_col).alias("started_at"),
        lead(time_col).over(window).alias("ended_at"),
        (next_run_position - col("_place")).alias("events"),
    )


def _merge_runs_across_ranges(runs: DataFrame, key_col: str) -> DataFrame:
    """Renumber each key's runs across ranges and merge runs that span a range boundary."""
    range_summaries = runs.groupBy(key_col, "_range").agg(
        count("*").alias("_runs"),
        min_by("_values", "run_number").alias("_first_values"),
        max_by("_values", "run_number").alias("_last_values"),
        min_by("started_at", "run_number").alias("_start"),
    )
    key_window = Window.partitionBy(key_col).orderBy("_range")
    continues_run = col("_first_values").eqNullSafe(
        lag("_last_values").over(key_window)
    )
    range_offsets = range_summaries.withColumn(
        "_new_runs", col("_runs") - continues_run.cast("int")
    ).select(
        key_col,
        "_range",
        (F.sum("_new_runs").over(key_window) - col("_runs")).alias("_offset"),
        lead("_start").over(key_window).alias("_next_start"),
    )
    # Safe to broadcast: each range has at most two boundary keys, and the range count is capped.
    return (
        runs.join(broadcast(range_offsets), [key_col, "_range"])
        .groupBy(
            key_col,
            (col("run_number") + col("_offset")).cast("int").alias("run_number"),
        )
        .agg(
            first("_values").alias("_values"),
            min_by("started_at", "_range").alias("started_at"),
            max_by(coalesce("ended_at", "_next_start"), "_range").alias("ended_at"),
            F.sum("events").alias("events"),
        )
    )
