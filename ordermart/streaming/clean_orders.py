"""Continuous order cleaning: each arriving raw order becomes one typed row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.plans.clean import CLEAN_ORDER_COLUMNS, CLEAN_TABLES_SQL, clean_orders
from ordermart.streaming.landing import raw_stream

CLEAN_ORDERS_DDL = (
    "original_order_id string, original_customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, purchase_date date, purchase_year_month string, "
    "delivery_days double, late_delivery_days double, is_late_delivery int"
)


def start_clean_orders(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the cleaning stream: raw_orders in `landing` to Parquet in `output`.

    The file sink commits each micro-batch through its own log, and the source
    offsets live in `checkpoint`, so a restart resumes where the last committed
    batch ended and every order is written exactly once. Rows with
    unparsable times are kept, with nulls.
    """
    cleaned = clean_orders(raw_stream(spark, landing, "raw_orders", max_files_per_trigger)).select(
        *CLEAN_ORDER_COLUMNS
    )
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_clean_orders(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(CLEAN_ORDERS_DDL).parquet(output)


def stream_clean_orders(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Processes everything that has landed, then returns the cleaned orders."""
    start_clean_orders(spark, landing, output, checkpoint, max_files_per_trigger).awaitTermination()
    return read_clean_orders(spark, output)


# DuckDB statement of the cleaned orders once every raw order has arrived.
STREAM_CLEAN_ORDERS_SQL = CLEAN_TABLES_SQL + f"""
SELECT {", ".join(CLEAN_ORDER_COLUMNS)} FROM o
"""
