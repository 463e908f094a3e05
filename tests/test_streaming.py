"""Streams over landed files: batches, restarts, split loads and replays."""

import datetime as dt
import os
import tempfile

from compare import rows_of_spark

from tidemark.operators.incremental import fold_delete_insert
from tidemark.plans.events import clean_events
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming import ingest

EVENT_SCHEMA = ("event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, shopper_id bigint, "
                "session_id string, event_type string, page_url string, order_id bigint, props string")
LOAD_SCHEMA = ("order_id bigint, load_id bigint, shopper_id bigint, order_date date, status string, "
               "updated_at timestamp_ntz, loaded_at timestamp_ntz")


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _events(n0, n1, day):
    """Made-up site events for the tests."""
    base = dt.datetime(2024, 1, day, 10)
    return [(i, base + dt.timedelta(minutes=i), base + dt.timedelta(hours=30), None, "s", " Search", "u", None, None)
            for i in range(n0, n1)]


def test_event_stream_batches_restart_and_replay(spark):
    land = tempfile.mkdtemp(prefix="landing-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    wh = Warehouse(spark)
    _land(spark, land, "b1", _events(0, 5, 1) + [(99, None, dt.datetime(2024, 1, 1), None, "s", "x", "u", None, None)],
          EVENT_SCHEMA)
    _land(spark, land, "b2", _events(3, 8, 1) + _events(10, 12, 2), EVENT_SCHEMA)
    ingest.stream_events(spark, land, schema, wh, ckpt, files_per_batch=1)
    # a stop, more files land, and the stream restarts from its checkpoint
    _land(spark, land, "b3", _events(20, 22, 3) + _events(4, 6, 1), EVENT_SCHEMA)
    out = ingest.stream_events(spark, land, schema, wh, ckpt, files_per_batch=1)
    everything = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(land)
    expected = clean_events(everything)
    assert rows_of_spark(out) == rows_of_spark(expected)
    # replaying a batch changes nothing
    ingest.event_batch_handler(wh)(spark.read.schema(schema).parquet(os.path.join(land, "b2")), 1)
    assert rows_of_spark(wh.read("events")) == rows_of_spark(expected)


def _load_rows(load, orders, status):
    """Made-up order load rows for the tests."""
    day = dt.date(2024, 1, 1) + dt.timedelta(days=load)
    ts = dt.datetime.combine(day, dt.time(2))
    return [(o, load, 7 if o % 2 else None, day, status, ts, ts) for o in orders]


def test_order_stream_split_loads_restart_and_replay(spark):
    land = tempfile.mkdtemp(prefix="landing-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    schema = spark.createDataFrame([], LOAD_SCHEMA).schema
    wh = Warehouse(spark)
    # load 2 is split over two files, with a repeated copy of order 1 in both halves
    _land(spark, land, "l1", _load_rows(1, [1, 2, 3], "placed"), LOAD_SCHEMA)
    _land(spark, land, "l2a", _load_rows(2, [1, 2], "shipped"), LOAD_SCHEMA)
    _land(spark, land, "l2b", _load_rows(2, [1, 4], "shipped"), LOAD_SCHEMA)
    ingest.stream_order_loads(spark, land, schema, wh, ckpt, files_per_batch=1)
    _land(spark, land, "l3", _load_rows(3, [3], "completed"), LOAD_SCHEMA)
    out = ingest.stream_order_loads(spark, land, schema, wh, ckpt, files_per_batch=1)
    everything = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(land)
    expected = fold_delete_insert(None, everything, ["order_id"], "load_id")
    assert rows_of_spark(out) == rows_of_spark(expected)
    assert sum(n for r, n in rows_of_spark(out).items() if r[0] == 1) == 2
    # a batch replayed after a restart is skipped
    ingest.order_batch_handler(wh)(spark.read.schema(schema).parquet(os.path.join(land, "l3")), 0)
    assert rows_of_spark(wh.read("orders_stream")) == rows_of_spark(expected)
