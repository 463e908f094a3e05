"""Tables that are stored in parts: keyed loads by bucket, event-time windows, and runs that stop. All rows are made up."""

import datetime as dt
import random
from dataclasses import replace

import pytest
from compare import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from tidemark.operators.incremental import delete_insert
from tidemark.operators.runs import BucketLoad, window_starts
from tidemark.sinks.warehouse import Warehouse
from tidemark.streaming import ingest

ROWS = "day int, name string, value int"


def test_bucket_loads_equal_plain_delete_insert(spark):
    draws = random.Random(3)
    load = BucketLoad(Warehouse(spark), "t", ["lower(name)"], "day", buckets=4)
    plain = None
    for day in range(1, 6):
        rows = spark.createDataFrame([(day, draws.choice([None, "a", "A", "b", "C", "c", "d", "é"]), i) for i in range(6)], ROWS)
        stored = load.run(rows)
        keyed = rows.selectExpr("*", "lower(name) as k")
        plain = spark.createDataFrame(delete_insert(plain, keyed, ["k"]).collect(), keyed.schema)
        assert stored.columns == ["day", "name", "value"]
        assert_same_rows(rows_of_spark(stored), rows_of_spark(plain.drop("k")))
    again = load.run(rows)
    assert_same_rows(rows_of_spark(again), rows_of_spark(stored))


def test_untouched_buckets_keep_their_files(spark):
    wh = Warehouse(spark)
    load = BucketLoad(wh, "t", ["name"], "day", buckets=16)
    load.run(spark.createDataFrame([(1, f"n{i}", i) for i in range(200)] + [(1, None, 0)], ROWS))
    before = wh.parts("t", load.BUCKET)
    load.run(spark.createDataFrame([(2, "n7", -7), (2, None, 1)], ROWS))
    after = wh.parts("t", load.BUCKET)
    assert len(before) == 17 and len(after) == 18
    assert sum(after.get(bucket) != folder for bucket, folder in before.items()) == 1
    assert {r.value for r in wh.read("t").where("name = 'n7' or name is null").collect()} == {-7, 0, 1}


def test_columns_grow_inside_a_keyed_load(spark):
    load = BucketLoad(Warehouse(spark), "t", ["name"], "day", buckets=4)
    load.run(spark.createDataFrame([(1, "a", 1), (1, "b", 2)], ROWS))
    load.run(spark.createDataFrame([(2, "b", "x")], "day int, name string, extra string"))
    out = load.run(spark.createDataFrame([(3, "c", 5, 0.5)], ROWS + ", share double"))
    assert out.columns == ["day", "name", "value", "extra", "share"]
    assert {tuple(r) for r in out.collect()} == {(1, "a", 1, None, None), (2, "b", None, "x", None), (3, "c", 5, None, 0.5)}


def test_empty_loads(spark):
    load = BucketLoad(Warehouse(spark), "t", ["name"], "day")
    assert load.run(spark.createDataFrame([], ROWS)).count() == 0
    assert load.run(spark.createDataFrame([(1, "a", 1)], ROWS)).count() == 1
    assert load.run(spark.createDataFrame([], ROWS)).count() == 1


EVENTS = ("event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, shopper_id bigint, session_id string, "
          "event_type string, page_url string, order_id bigint, props string")


def _event(number, time, kind="search", session="s"):
    return (number, time, time, None, session, kind, "u", None, None)


def test_window_starts():
    assert [s.month for s in window_starts(dt.datetime(2023, 11, 1), dt.datetime(2024, 3, 1), "month")] == [11, 12, 1, 2]
    assert len(window_starts(dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 1), "hour")) == 48


def test_a_stream_that_stops_before_the_switch_loses_nothing(spark, monkeypatch):
    wh, day = Warehouse(spark), dt.datetime(2024, 1, 3, 5)
    handle = ingest.event_batch_handler(wh)
    handle(spark.createDataFrame([_event(1, day), _event(2, day)], EVENTS), 0)
    batch = spark.createDataFrame([_event(2, day), _event(3, day)], EVENTS)
    with monkeypatch.context() as stop:
        stop.setattr(Warehouse, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handle(batch, 1)
    assert {r.event_id for r in wh.read("events").collect()} == {1, 2}
    handle(batch, 1)
    assert sorted(r.event_id for r in wh.read("events").collect()) == [1, 2, 3]


def test_range_reads_of_a_sorted_table_skip_files(spark):
    start = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(start + dt.timedelta(days=i % 180), i) for i in range(3600)], "day date, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = Warehouse(spark).publish("t", rows, sort_by=["day", "n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.withColumn("file", F.input_file_name())
    assert files.select("file").distinct().count() == 8
    assert files.where("day between date'2024-02-05' and date'2024-02-11'").select("file").distinct().count() <= 2
