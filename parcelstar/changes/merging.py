"""Copy-on-write merges that rewrite only the affected partitions of a table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from parcelstar.functions.columns import is_in_null_safe, is_true
from parcelstar.operators.joins import null_safe_join
from parcelstar.operators.relational import collect_at_most
from parcelstar.sources.tables import BatchId, Table

# Upper bound for monthly partitions with four-digit years.
MAX_PARTITIONS = 12 * 10_000


def get_affected_partitions(
    changes: DataFrame, partitions_col: Column | str
) -> list[object]:
    """Collect the distinct values from an array column of each key's old and new partitions."""
    values = changes.select(explode(partitions_col)).distinct()
    return [value for (value,) in collect_at_most(values, MAX_PARTITIONS, "partitions")]


def merge_changes(
    table: Table,
    changes: DataFrame,
    key: str,
    *,
    partitions: Collection[object] | None = None,
    remove_if: Column | None = None,
    batch: BatchId | None = None,
) -> Table:
    """Replace all rows for each key in `changes`, treating rows matching `remove_if` as deletes.

    If `partitions` is given (see `get_affected_partitions`), only those are read and rewritten;
    otherwise the whole table is rewritten. Neither case requires merge-on-read. Key matching is
    null-safe. `changes` is read twice, so it should be cached or materialized.
    """
    existing = table.read()
    upserts = changes if remove_if is None else changes.filter(~is_true(remove_if))

    def apply_changes(target: DataFrame) -> DataFrame:
        unchanged = null_safe_join(target, changes.select(key), [key], "anti")
        return unchanged.unionByName(upserts.select(*existing.columns))

    if partitions is None:
        return table.replace(
            apply_changes(existing), partition_by=table.partition_by, batch=batch
        )
    affected_rows = existing.filter(is_in_null_safe(table.partition_by, partitions))
    return table.replace_partitions(
        apply_changes(affected_rows), partitions, batch=batch
    )
