"""Shared streaming infrastructure: table locations and exactly-once micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from parcelstar.session import apply_scale_settings, cached, new_scratch_path
from parcelstar.sources.files import Folder
from parcelstar.sources.tables import BatchId, Table

BatchWriter = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables under `root`.

    Restarting with the same `root` resumes from the checkpoint. With a trigger `interval` such as
    '1 minute', the stream runs until stopped. Without one, it processes all available data and
    terminates, which suits scheduled runs.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> StreamJob:
        """Return the job at `root`, defaulting to a new path in the session's scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "stream"))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def no_rows(self, template_df: DataFrame) -> DataFrame:
        """Return an empty batch DataFrame with a stream's schema, for initializing a table."""
        columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in template_df.schema
        )
        return self.spark.range(0).select(*columns).limit(0)

    def opening_stream(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot `df` on the job's first run and stream it in the first micro-batch."""
        table = self.table(name).create_if_missing(df)
        return self.spark.readStream.schema(table.read().schema).parquet(
            *table.folders()
        )

    def for_new_rows(
        self, stream: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start the stream in append mode, calling `write_batch` for each micro-batch.

        Spark replays an uncommitted batch on restart. `write_batch` must pass the `BatchId` to
        every table it writes, so tables that have already committed the batch can skip it.
        """
        return self._start(stream, "append", write_batch)

    def for_changed_keys(
        self, aggregated_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like `for_new_rows`, but in update mode: emit the current row for each updated key."""

        def write_cached_batch(changed_df: DataFrame, batch_id: BatchId) -> None:
            # Materialize the rows so the state store advances even if `write_batch` skips a replay.
            with cached(changed_df.hint("rebalance")) as batch_df:
                write_batch(batch_df, batch_id)

        return self._start(aggregated_df, "update", write_cached_batch)

    def _start(
        self, stream: DataFrame, output_mode: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        apply_scale_settings(self.spark)
        checkpoint = Folder(self.spark, f"{self.root}/_checkpoint")

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
            # A stateful stream's session disables AQE, and therefore skew handling. A union uses
            # the session of its first DataFrame, so this rebinds the batch to the job's session.
            write_batch(
                self.no_rows(batch_df).union(batch_df), BatchId(stream_id, batch_number)
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def deduplicate_batch(
    batch_df: DataFrame, seen_table: Table, key_col: str, time_col: str
) -> DataFrame:
    """Deduplicate a batch and drop rows whose `key_col` already exists in `seen_table`.

    Duplicates are identical in every column, including `time_col`. Only the batch's time range
    therefore has to be read from `seen_table`, and no watermark limits how late they can arrive.
    """
    time_range = batch_df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).collect()[0]
    min_time, max_time = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in time_range
    )
    seen_df = seen_table.read().filter(col(time_col).between(min_time, max_time))
    return batch_df.distinct().join(seen_df.select(key_col), key_col, "anti")
