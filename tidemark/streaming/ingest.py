"""Structured Streaming versions of the incremental loads.

Both streams read Parquet files as they land in a folder and apply each
micro-batch with ``foreachBatch``; the checkpoint records consumed files, so
a restarted stream resumes after the last committed batch.
``foreachBatch`` is at-least-once — a batch may be replayed after a failure
— so each handler is idempotent:

* events: every event-time day a batch touches is rebuilt from the stored
  rows of that day plus the batch, deduplicated by ``event_id``; replaying a
  batch rebuilds the same days with the same rows.
* order loads: the batch id is stored with the table version it produced
  (one catalog operation), and a batch at or below it is skipped.

No state store is needed: the stored table is the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.operators.incremental import keep_latest_batch
from tidemark.plans.events import EVENT_RANGE, clean_events
from tidemark.session import checkpoint_root
from tidemark.sinks.warehouse import Warehouse


def landed_files(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` or below it (matching ``glob``).

    ``folder`` may name one file, too.
    """
    reader = (spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def run_until_drained(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has landed, then stop (a restartable catch-up run)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_checkpoint(wh: Warehouse, table: str) -> str:
    """Where a stream into ``table`` keeps its progress: the same folder on every run."""
    return f"{checkpoint_root(wh.spark)}/tidemark/streams/{wh.database}/{table}"


# -- events ---------------------------------------------------------------------------
EVENTS_TABLE = "events"


def event_batch_handler(wh: Warehouse, table: str = EVENTS_TABLE) -> Callable[[DataFrame, int], None]:
    """Rebuild every event-time day a batch touches from stored rows plus the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_events(batch, *EVENT_RANGE).persist()
        try:
            days = sorted(r[0] for r in cleaned.select("event_date").distinct().collect())
            if not days:
                return
            if not wh.exists(table):
                wh.create_partitioned(table, cleaned.schema, ["event_date"])
            # Only days already stored need their rows merged in; the batch is
            # deduplicated on its own, so new days skip the second shuffle.
            known = set(wh.partitions(table, "event_date"))
            stored_days = [d for d in days if str(d) in known]
            rebuilt = cleaned
            if stored_days:
                stored = wh.read(table).where(F.col("event_date").isin(*stored_days))
                rebuilt = stored.unionByName(cleaned).dropDuplicates(["event_id"])
            wh.replace_partitions(table, rebuilt, "event_date", days)
        finally:
            cleaned.unpersist()

    return handle


def stream_events(spark: SparkSession, folder: str, schema: StructType, wh: Warehouse, checkpoint: str | None = None,
                  glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream landed event files into the cleaned, day-partitioned event table."""
    checkpoint = checkpoint or stream_checkpoint(wh, EVENTS_TABLE)
    run_until_drained(landed_files(spark, folder, schema, glob, files_per_batch), event_batch_handler(wh),
                      checkpoint)
    return wh.read(EVENTS_TABLE)


# -- order loads ----------------------------------------------------------------------------
ORDERS_TABLE = "orders_stream"
BATCH_PROPERTY = "stream_batch"


def order_batch_handler(wh: Warehouse, table: str = ORDERS_TABLE, key=("order_id",),
                        order_column: str = "load_id") -> Callable[[DataFrame, int], None]:
    """Apply one batch of order load rows by delete+insert on the key, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = wh.properties(table).get(BATCH_PROPERTY)
        if done is not None and int(done) >= batch_id:
            return
        target = wh.read(table) if wh.exists(table) else None
        result = keep_latest_batch(target, batch, list(key), order_column)
        wh.publish(table, result, properties={BATCH_PROPERTY: batch_id})

    return handle


def stream_order_loads(spark: SparkSession, folder: str, schema: StructType, wh: Warehouse,
                       checkpoint: str | None = None, glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream landed order load files into the orders table by delete+insert on order_id."""
    checkpoint = checkpoint or stream_checkpoint(wh, ORDERS_TABLE)
    run_until_drained(landed_files(spark, folder, schema, glob, files_per_batch), order_batch_handler(wh),
                      checkpoint)
    return wh.read(ORDERS_TABLE)
