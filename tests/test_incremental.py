"""Incremental loads: expected SQL, load-by-load equivalence, restarts and failures."""

import datetime as dt

import pytest
from compare import rows_of_spark

from tidemark.operators.incremental import (IncrementalConfigError, delete_insert, fold_delete_insert,
                                             incremental_load, replace_window)
from tidemark.operators.runs import BatchLoad
from tidemark.sinks.warehouse import Warehouse


# Made-up keyed loads for the tests: copies, NULL key parts, a key whose second part changes.
SCHEMA = "k bigint, k2 bigint, load bigint, v string, d date"
D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 4, 1)
LOADS = [
    (1, 1, 1, "a", D1), (1, 1, 1, "a", D1), (2, None, 1, "b", D2), (3, 3, 1, "c", None),
    (1, 1, 2, "a2", D2), (2, None, 2, "b2", D2), (4, 4, 2, "d", D1),
    (1, 1, 3, "a3", D2), (3, 3, 3, "c3", D2), (4, 5, 3, "d3", D1),
]


def _stepwise(spark, loads, key, predicates=None):
    df = spark.createDataFrame(loads, SCHEMA)
    target = None
    for n in sorted({r[2] for r in loads}):
        target = delete_insert(target, df.where(f"load = {n}"), key, predicates)
    return target


@pytest.mark.parametrize("key", [["k"], ["k", "k2"]])
@pytest.mark.parametrize("with_predicate", [False, True])
def test_fold_equals_load_by_load(spark, key, with_predicate):
    from pyspark.sql import functions as F
    pred = (F.col("d") >= F.lit(dt.date(2024, 3, 1))) if with_predicate else None
    df = spark.createDataFrame(LOADS, SCHEMA)
    folded = fold_delete_insert(None, df, key, "load", pred)
    assert rows_of_spark(folded) == rows_of_spark(_stepwise(spark, LOADS, key, pred))


def test_delete_insert_keeps_batch_copies_and_null_key_rows(spark):
    df = spark.createDataFrame(LOADS, SCHEMA)
    out = rows_of_spark(fold_delete_insert(None, df, ["k", "k2"], "load"))
    # k2 NULL never matches, so both versions of key 2 remain
    assert sum(n for r, n in out.items() if r[0] == 2) == 2
    # a key whose second part changed (4,4) -> (4,5) is a different key
    assert {r[1] for r in out if r[0] == 4} == {4, 5}


def test_missing_key_column_fails_before_writing(spark):
    df = spark.createDataFrame(LOADS, SCHEMA)
    with pytest.raises(IncrementalConfigError):
        incremental_load(None, df, unique_key="nope")
    wh = Warehouse(spark)
    with pytest.raises(IncrementalConfigError):
        BatchLoad(wh, "t", key=["nope"], order_column="load").run(df)
    assert not wh.exists("t")


def test_rerunning_last_load_changes_nothing(spark):
    df = spark.createDataFrame(LOADS, SCHEMA)
    once = fold_delete_insert(None, df, ["k"], "load")
    again = delete_insert(once, df.where("load = 3"), ["k"])
    assert rows_of_spark(once) == rows_of_spark(again)


def test_restart_resumes_after_recorded_load_and_failed_commit_keeps_old_table(spark):
    df = spark.createDataFrame(LOADS, SCHEMA)
    wh = Warehouse(spark)
    load = BatchLoad(wh, "t", key=["k"], order_column="load")
    load.run(df, stop_after=1)
    assert load.applied_through() == 1
    before = rows_of_spark(wh.read("t"))

    def crash(_stored):
        raise RuntimeError("killed mid-write")

    with pytest.raises(RuntimeError):
        load.run(df, check=crash)
    assert rows_of_spark(wh.read("t")) == before and load.applied_through() == 1
    load.run(df, batches_per_commit=1)
    assert load.applied_through() == 3
    assert rows_of_spark(wh.read("t")) == rows_of_spark(fold_delete_insert(None, df, ["k"], "load"))


def test_replace_window_keeps_null_times_and_other_windows(spark):
    t = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2020, 1, 2)), (3, None)],
                              "id int, event_time timestamp_ntz")
    b = spark.createDataFrame([(4, dt.datetime(2020, 1, 2, 5))], "id int, event_time timestamp_ntz")
    out = replace_window(t, b, "event_time", dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3))
    assert sorted(r.id for r in out.collect()) == [1, 3, 4]
    appended = replace_window(t, b, "event_time", None, None)
    assert appended.count() == 4


def test_new_rows_runs_are_idempotent_and_catch_up_equals_daily_runs(spark, tiny):
    from tidemark.operators.runs import NewRowsLoad
    from tidemark.sources.tables import ShopSources
    events = ShopSources(spark, tiny).site_events
    daily = NewRowsLoad(Warehouse(spark), "copy", "received_at")
    day = dt.datetime(2024, 3, 1)
    daily.run(events, day)
    for i in range(1, 15):
        daily.run(events, day + dt.timedelta(days=i))
    daily.run(events, day + dt.timedelta(days=14))  # a rerun of the last run
    caught = NewRowsLoad(Warehouse(spark), "copy", "received_at")
    caught.run(events, day)
    caught.run(events, day + dt.timedelta(days=14))
    assert rows_of_spark(daily.read()) == rows_of_spark(caught.read())
    assert daily.read().count() == events.where(f"received_at < '{day + dt.timedelta(days=14)}'").count()
