"""Streaming jobs over the landed source files; each takes ``(spark, folder)``.

Each stream picks up its table's files and runs until everything that has
landed is applied, some files at a time. Given the same warehouse, a later run
goes on where the last one stopped.
"""


from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming.ingest import stream_events, stream_order_loads

FILES_PER_BATCH = 64


def events_stream_ingest(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Delivered events streamed into the cleaned event table, day by touched day."""
    schema = read_table(spark, folder, "site_events").schema
    return stream_events(spark, table_path(folder, "site_events"), schema, warehouse or Warehouse(spark),
                         files_per_batch=FILES_PER_BATCH)


def orders_stream_keyed_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order load batches streamed into the orders table by delete+insert on order_id."""
    schema = read_table(spark, folder, "order_loads").schema
    return stream_order_loads(spark, table_path(folder, "order_loads"), schema, warehouse or Warehouse(spark),
                              files_per_batch=FILES_PER_BATCH)
