"""CSV ingestion jobs that read the `landing_files` table, falling back to CSVs in `data_dir`.

Tables are written to `raw_dir`, which defaults to the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from parcelstar.ingest.checked import checked_records
from parcelstar.ingest.inference import infer_column_types
from parcelstar.operators.relational import union_all
from parcelstar.session import new_scratch_path
from parcelstar.sources.schemas import RAW_SCHEMAS, raw_schemas
from parcelstar.sources.tables import Table
from parcelstar.warehouse.staging import stage_orders

# Columns (`table.column`) and whole tables that the star schema never reads.
UNUSED_BY_MARTS = (
    "raw_orders.order_approved_at",
    "raw_orders.order_delivered_carrier_date",
    "raw_order_items.shipping_limit_date",
    "raw_order_reviews",
)
