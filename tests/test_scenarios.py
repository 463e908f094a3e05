"""Golden scenarios on small made-up tables: schema policies, snapshot runs and column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import dates, hashing
from tidemark.operators.evolution import SchemaChangeError, align
from tidemark.operators.history import SnapshotSpec, is_open, snapshot


# -- schema change policies, one batch at a time --------------------------------------
def _first(spark):
    return spark.createDataFrame([(1, "a", "b"), (2, "c", "d"), (3, "e", "f")], "id int, field1 string, field2 string")


def _second(spark, cols):
    types = {"field1": "string", "field2": "string", "field3": "int", "field4": "string"}
    rows = [(i, *[(f"v{i}" if types[c] == "string" else i) for c in cols]) for i in (4, 5, 6)]
    return spark.createDataFrame(rows, ", ".join(["id int"] + [f"{c} {types[c]}" for c in cols]))


def _load(spark, policy, cols):
    target, batch = align(_first(spark), _second(spark, cols), policy)
    return target.unionByName(batch)


def test_ignore_keeps_stored_columns(spark):
    out = _load(spark, "ignore", ["field1", "field2", "field3", "field4"])
    assert out.columns == ["id", "field1", "field2"] and out.count() == 6


def test_append_adds_new_columns_null_for_old_rows(spark):
    out = _load(spark, "append_new_columns", ["field1", "field2", "field3", "field4"])
    assert out.columns == ["id", "field1", "field2", "field3", "field4"]
    assert out.where("id <= 3 AND (field3 IS NOT NULL OR field4 IS NOT NULL)").count() == 0
    out = _load(spark, "append_new_columns", ["field1", "field3", "field4"])
    assert out.columns == ["id", "field1", "field2", "field3", "field4"]
    assert out.where("id >= 4 AND field2 IS NOT NULL").count() == 0


def test_sync_follows_the_batch(spark):
    out = _load(spark, "sync_all_columns", ["field1", "field3", "field4"])
    assert out.columns == ["id", "field1", "field3", "field4"]
    assert out.where("id <= 3 AND field3 IS NULL AND field4 IS NULL").count() == 3
    assert _load(spark, "sync_all_columns", ["field1"]).columns == ["id", "field1"]


def test_fail_refuses_a_changed_batch(spark):
    with pytest.raises(SchemaChangeError):
        _load(spark, "fail", ["field2"])


# -- snapshot runs -------------------------------------------------------------------
T0 = dt.datetime(2016, 8, 20, 15, 44, 49)
SCHEMA = "id int, first_name string, email string, updated_at timestamp_ntz"


def _source(spark, changed=(), at=None, drop=(), extra=None):
    rows = []
    for i in range(1, 21):
        if i in drop:
            continue
        email = None if i == 7 else ("shared@x.invalid" if i in (3, 4) else f"p{i}@x.invalid")
        upd = T0
        if i in changed:
            email, upd = f"new{i}@x.invalid", at
        rows.append((i, f"n{i}", email, upd) + ((extra(i),) if extra else ()))
    schema = SCHEMA + (", ip string" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_snapshot_golden_runs(spark):
    spec = SnapshotSpec(key=("id",))
    first = snapshot(None, _source(spark), spec, T0)
    assert first.count() == 20 and first.where(is_open(spec)).count() == 20
    later = T0 + dt.timedelta(hours=1)
    second = snapshot(first, _source(spark, changed=range(10, 21), at=later), spec, later)
    assert second.count() == 31
    assert second.where(is_open(spec)).count() == 20
    closed = {r.id: r.valid_to for r in second.where(~is_open(spec)).collect()}
    assert set(closed) == set(range(10, 21)) and closed[10] == later
    assert snapshot(second, _source(spark, changed=range(10, 21), at=later), spec, later).count() == 31


def test_snapshot_with_sentinel_end(spark):
    spec = SnapshotSpec(key=("id",), valid_to_current=dt.datetime(2099, 12, 31))
    later = T0 + dt.timedelta(hours=1)
    h = snapshot(snapshot(None, _source(spark), spec, T0), _source(spark, range(10, 21), later), spec, later)
    ends = [r.valid_to for r in h.where("id = 10").orderBy("valid_from").collect()]
    assert ends == [dt.datetime(2016, 8, 20, 16, 44, 49), dt.datetime(2099, 12, 31)]
    assert h.where(F.col("valid_to") == F.lit("2099-12-31").cast("timestamp_ntz")).count() == 20


def test_snapshot_delete_and_reinsert_with_tombstones(spark):
    spec = SnapshotSpec(key=("id",), hard_deletes="new_record")
    run1, run2, run3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    h = snapshot(None, _source(spark), spec, run1)
    h = snapshot(h, _source(spark, drop=(1,)), spec, run2)
    assert h.where("id = 1").count() == 2
    again = snapshot(h, _source(spark, drop=(1,)), spec, run2 + dt.timedelta(hours=1))
    assert again.where("id = 1 AND is_deleted").count() == 1
    back = snapshot(again, _source(spark), spec, run3)
    assert back.where("id = 1").count() == 3


def test_new_column_with_updates_closes_only_updated_rows(spark):
    spec = SnapshotSpec(key=("id",))
    later = T0 + dt.timedelta(hours=1)
    h = snapshot(None, _source(spark), spec, T0)
    wider = _source(spark, changed=range(11, 21), at=later, extra=lambda i: f"10.0.0.{i}")
    h2 = snapshot(h, wider, spec, later)
    assert "ip" in h2.columns and h2.where(~is_open(spec)).count() == 10


# -- column functions --------------------------------------------------------------------
def test_datediff_counts_whole_units(spark):
    base = dt.datetime(2024, 1, 10, 0, 0)
    rows = [(base, base - dt.timedelta(days=4), "week", 0), (base, base + dt.timedelta(days=7, hours=2), "week", 1),
            (base, base + dt.timedelta(hours=1, minutes=1), "minute", 61), (None, base, "day", None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, part string, want bigint")
    for part in ("week", "minute", "day"):
        got = df.where(F.col("part") == part).select(dates.datediff(part, "a", "b").alias("g"), "want").collect()
        assert all(r.g == r.want for r in got)


def test_dateadd_units_and_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10),)], "t timestamp_ntz")
    r = df.select(dates.dateadd("hour", 5, "t").alias("h"), dates.dateadd("day", 1, "t").alias("d"),
                  dates.dateadd("month", 1, "t").alias("m"), dates.dateadd("year", 1, "t").alias("y")).first()
    assert (r.h, r.d, r.m, r.y) == (dt.datetime(2024, 1, 31, 15), dt.datetime(2024, 2, 1, 10),
                                    dt.datetime(2024, 2, 29, 10), dt.datetime(2025, 1, 31, 10))


def test_intervals_between_and_last_day(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 1), dt.date(2023, 9, 12))], "a date, b date")
    r = df.select(dates.intervals_between("day", "a", "b").alias("days"),
                  dates.last_day_of("quarter", "a").alias("q"), dates.last_day_of("year", "a").alias("y")).first()
    assert (r.days, r.q, r.y) == (11, dt.date(2023, 9, 30), dt.date(2023, 12, 31))


def test_surrogate_key_writes_null_as_empty_and_times_with_six_decimals(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1))], "a int, b string, t timestamp_ntz")
    from pyspark.sql.types import TimestampNTZType
    got = df.select(hashing.surrogate_key(F.col("a"), F.col("b"), (F.col("t"), TimestampNTZType())).alias("k")).first().k
    import hashlib
    assert got == hashlib.md5(b"1||2024-01-01 00:00:00.000000").hexdigest()


def test_date_spine_periods(spark):
    from tidemark.sources.series import date_spine
    days = [r.day for r in date_spine(spark, dt.date(2024, 1, 30), dt.date(2024, 2, 2)).orderBy("day").collect()]
    assert days == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    weeks = date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 16), "week").count()
    months = [r.day for r in date_spine(spark, dt.date(2024, 1, 31), dt.date(2024, 4, 1), "month").orderBy("day").collect()]
    assert weeks == 3 and months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
