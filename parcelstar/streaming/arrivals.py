"""Streaming jobs for append-only sources: CSV files, geolocation points and prediction requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from parcelstar.changes.merging import merge_changes
from parcelstar.functions.times import utc_date
from parcelstar.ingest.checked import checked_records
from parcelstar.ingest.load import QUARANTINE
from parcelstar.ml.models import Model, ModelStore
from parcelstar.ml.serving import score_requests
from parcelstar.operators.relational import create_small_dataframe, union_all
from parcelstar.session import map_concurrently
from parcelstar.sources.csv_exports import CsvExports
from parcelstar.sources.files import CommitLog
from parcelstar.sources.schemas import RAW_SCHEMAS
from parcelstar.sources.tables import BatchId
from parcelstar.streaming.job import StreamJob, deduplicate_batch

LOADED_FILES = "loaded_files"
ZIP_CENTROIDS = "zip_centroids"
ANSWERS = "answers"


def start_csv_ingest_stream(
    job: StreamJob,
    file_stream: DataFrame,
    open_files: Callable[[DataFrame], CsvExports],
) -> StreamingQuery:
    """Ingest each incoming CSV file exactly once into the job's raw and quarantine tables.

    `open_files` converts a micro-batch of `file_stream` to `CsvExports`: use `LandingTable` for a
    stream of file contents, or `CsvFiles.arrived` for the `CsvFiles.arrivals` stream. A file is
    recorded in `LOADED_FILES` once all its records are committed.
    """
    tables = {
        name: job.table(name) for name in (*RAW_SCHEMAS, QUARANTINE, LOADED_FILES)
    }

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        exports = open_files(batch_df)
        with checked_records(exports, beside=job.root) as records:
            tables[QUARANTINE].append(records.rejected(), batch=batch)
            map_concurrently(
                job.spark,
                lambda name: tables[name].append(records.hand_over(name), batch=batch),
                [
                    n
                    for n in RAW_SCHEMAS
                    if records.counts[n].headers or not tables[n].exists()
                ],
            )
        tables[LOADED_FILES].append(exports.files(), batch=batch)

    return job.for_new_rows(file_stream, write_batch)


def loads_by_day(job: StreamJob) -> DataFrame:
    """Count files and rows from `start_csv_ingest_stream` by raw table and UTC arrival date."""
    if not job.table(LOADED_FILES).exists():
        counts_ddl = "files bigint, rows_loaded bigint, rows_rejected bigint"
        return create_small_dataframe(
            job.spark, [], f"table_name string, received_date date, {counts_ddl}"
        )
    records = union_all(
        job.table(name)
        .read()
        .select("file_id", lit(name == QUARANTINE).alias("is_rejected"))
        for name in [*RAW_SCHEMAS, QUARANTINE]
    )
    counts_by_file = records.groupBy("file_id").agg(
        count_if(~col("is_rejected")).alias("rows_loaded"),
        count_if("is_rejected").alias("rows_rejected"),
    )
    return (
        job.table(LOADED_FILES)
        .read()
        .join(counts_by_file, "file_id", "left")
        .groupBy("table_name", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("files"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_loaded", "rows_rejected")
            ),
        )
    )


def start_zip_centroids_stream(job: StreamJob, points: DataFrame) -> StreamingQuery:
    """Upsert each zip code's point count and centroid into the job's `ZIP_CENTROIDS` table.

    The state store holds one row of running sums per zip code, so earlier points are never reread.
    """
    centroids = points.groupBy("zip_code").agg(
        count("*").alias("points"), avg("lat").alias("lat"), avg("lng").alias("lng")
    )
    table = job.table(ZIP_CENTROIDS).create_if_missing(job.no_rows(centroids))

    def upsert_batch(changes_df: DataFrame, batch: BatchId) -> None:
        merge_changes(table, changes_df, "zip_code", batch=batch)

    return job.for_changed_keys(centroids, upsert_batch)


def load_pinned_model(
    job: StreamJob, get_initial_store: Callable[[], ModelStore]
) -> Model:
    """Load the model version that was live when the job first started, ignoring later promotions.

    Pinning keeps predictions reproducible across restarts. To use a newer model, start a job in a
    new directory.
    """
    pin_log = CommitLog(job.spark, f"{job.root}/_model")
    if not pin_log.latest()[0]:
        store = get_initial_store()
        pin_log.append({"store": store.root, "version": store.live_version()})
    _, pin = pin_log.latest()
    return ModelStore(job.spark, pin["store"]).load(pin["version"])


def start_request_scoring_stream(
    job: StreamJob, requests: DataFrame, model: Model
) -> StreamingQuery:
    """Deduplicate requests and append one prediction or rejection each to the `ANSWERS` table."""
    table = job.table(ANSWERS).create_if_missing(
        score_requests(job.no_rows(requests), model)
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_requests = deduplicate_batch(batch_df, table, "request_id", "requested_at")
        table.append(score_requests(new_requests, model), batch=batch)

    return job.for_new_rows(requests, write_batch)
