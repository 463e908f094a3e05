"""Type-2 history: replay of many runs equals running each night, plus the transition rules."""

import datetime as dt
import random

import pytest
from compare import assert_matches_sql, rows_of_spark
from pyspark.sql import functions as F

from tidemark.operators.history import (HistoryNames, SnapshotError, SnapshotSpec, extend_history, replay,
                                        snapshot, snapshot_changes, validate_source)
from tidemark.plans import history_jobs as hj

CHANGE_SCHEMA = ("change_id bigint, shopper_id bigint, op string, changed_at timestamp_ntz, first_name string, "
                 "last_name string, email string, gender string, ip_address string, updated_at timestamp_ntz")
START = dt.datetime(2024, 1, 1)


def made_up_feed(seed: int, shoppers: int = 12, days: int = 10):
    """A small invented change feed with same-day changes, stale updates, ties, copies, deletes and returns."""
    rnd = random.Random(seed)
    rows, cid = [], 0
    for s in range(1, shoppers + 1):
        t = START + dt.timedelta(hours=rnd.randint(0, 30))
        present, upd = False, None
        for _ in range(rnd.randint(1, 7)):
            cid += 1
            if not present:
                upd = t if rnd.random() > 0.05 else None
                rows.append((cid, s, "insert", t, f"n{s}", "l", f"e{cid}", rnd.choice(["F", "M", None]), "ip", upd))
                present = True
            elif rnd.random() < 0.25:
                rows.append((cid, s, "delete", t, None, None, None, None, None, None))
                present = False
            else:
                stale = rnd.random() < 0.2
                upd = upd if stale else t
                if rnd.random() < 0.08:
                    upd = None  # a change whose source row has no modification time
                rows.append((cid, s, "update", t, f"n{s}", "l", rnd.choice([f"e{cid}", "same"]),
                             rnd.choice(["F", "M", None]), "ip", upd))
            if rnd.random() < 0.15:
                rows.append(rows[-1])  # a repeated delivery
            step = rnd.choice([0, 0, 1, 3, 7, 20, 30]) if rnd.random() < 0.9 else 0
            t = t + dt.timedelta(hours=step)
    return rows


def nightly(spark, changes, spec, first_run, runs):
    history = None
    for i in range(runs):
        run_at = first_run + dt.timedelta(days=i)
        source = hj.shopper_source_at(changes, run_at)
        nxt = snapshot(history, source, spec, run_at)
        # materialise each night so the test's plans stay small
        history = spark.createDataFrame(nxt.collect(), nxt.schema)
    return history


SPECS = [
    SnapshotSpec(key=("shopper_id",)),
    SnapshotSpec(key=("shopper_id",), hard_deletes="invalidate"),
    SnapshotSpec(key=("shopper_id",), hard_deletes="new_record"),
    SnapshotSpec(key=("shopper_id",), strategy="check"),
    SnapshotSpec(key=("shopper_id",), strategy="check", hard_deletes="new_record"),
    SnapshotSpec(key=("shopper_id",), valid_to_current=dt.datetime(2099, 12, 31), hard_deletes="invalidate"),
]


@pytest.mark.parametrize("spec", SPECS, ids=[f"{s.strategy}-{s.hard_deletes}-{bool(s.valid_to_current)}"
                                             for s in SPECS])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_nightly_runs(spark, spec, seed):
    raw = spark.createDataFrame(made_up_feed(seed), CHANGE_SCHEMA)
    changes = raw.dropDuplicates(["change_id"])
    first, runs = dt.datetime(2024, 1, 2), 9
    last = first + dt.timedelta(days=runs - 1)
    expected = nightly(spark, changes, spec, first, runs)
    obs = hj.shopper_observations(changes, first_run=first, last_run=last)
    got = replay(obs, spec, hj.SHOPPER_COLUMNS)
    assert got.columns == expected.columns
    assert rows_of_spark(got) == rows_of_spark(expected)


def _one(spark, rows):
    """A made-up keyed source for the tests."""
    return spark.createDataFrame(rows, "id bigint, v string, updated_at timestamp_ntz")


T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def test_transitions_timestamp_with_tombstones(spark):
    spec = SnapshotSpec(key=("id",), hard_deletes="new_record")
    h = snapshot(None, _one(spark, [(1, "a", T0), (2, "b", T0)]), spec, T0)
    # 1 changes, 2 leaves
    h = snapshot(h, _one(spark, [(1, "a2", T1)]), spec, T1)
    rows = sorted(rows_of_spark(h).keys(), key=lambda r: (r[0], r[4]))
    assert len(rows) == 4
    tomb = [r for r in rows if r[0] == 2 and r[-1] is True]
    # columns: id, v, updated_at, scd_id, row_updated_at, valid_from, valid_to, is_deleted
    assert len(tomb) == 1 and tomb[0][5] == "2024-01-02 00:00:00" and tomb[0][6] is None
    # rerun with 2 still absent: nothing changes (one tombstone only)
    again = snapshot(h, _one(spark, [(1, "a2", T1)]), spec, T1)
    assert rows_of_spark(again) == rows_of_spark(h)
    # 2 returns with an old updated_at: the tombstone closes at its own start, not before it
    back = snapshot(h, _one(spark, [(1, "a2", T1), (2, "b", T0)]), spec, T2)
    live = [r for r in rows_of_spark(back) if r[0] == 2 and r[-1] is False and r[6] is None]
    assert len(live) == 1 and live[0][5] == "2024-01-02 00:00:00"


def test_change_set_rows(spark):
    spec = SnapshotSpec(key=("id",))
    h = snapshot(None, _one(spark, [(1, "a", T0), (2, "b", T0)]), spec, T0)
    cs = snapshot_changes(h, _one(spark, [(1, "a2", T1), (2, "b", T0), (3, "c", T1)]), spec, T2)
    kinds = sorted((r.change_type, r.id) for r in cs.collect())
    assert kinds == [("insert", 1), ("insert", 3), ("update", 1)]


def test_invalid_sources_and_targets_are_refused(spark):
    with pytest.raises(SnapshotError):
        validate_source(_one(spark, [(1, "a", T0), (1, "b", T0)]), ["id"])
    with pytest.raises(SnapshotError):
        validate_source(_one(spark, [(None, "a", T0)]), ["id"])
    spec = SnapshotSpec(key=("id",), names=HistoryNames(valid_from="effective_from"))
    old = snapshot(None, _one(spark, [(1, "a", T0)]), SnapshotSpec(key=("id",)), T0)
    with pytest.raises(SnapshotError):
        snapshot(old, _one(spark, [(1, "a", T1)]), spec, T1)


def test_new_source_column_opens_no_version_under_timestamp(spark):
    spec = SnapshotSpec(key=("id",))
    h = snapshot(None, _one(spark, [(1, "a", T0)]), spec, T0)
    wider = spark.createDataFrame([(1, "a", T0, "x")], "id bigint, v string, updated_at timestamp_ntz, ip string")
    h2 = snapshot(h, wider, spec, T1)
    assert h2.count() == 1 and "ip" in h2.columns and h2.first().ip is None


def test_shopper_history_jobs_keep_one_open_row_per_key(spark, sf001):
    for job in (hj.scd2_timestamp, hj.scd2_tombstones, hj.scd2_check_all, hj.scd2_invalidate_deletes):
        h = job(spark, sf001)
        assert h.where("valid_to IS NULL").groupBy("shopper_id").count().where("count > 1").count() == 0


def test_revived_keys_have_a_closed_tombstone_followed_by_a_live_row(spark, sf001):
    rows = hj.scd2_revive(spark, sf001).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.shopper_id, []).append(r)
    assert by_key
    for versions in by_key.values():
        tombs = [v for v in versions if v.is_deleted and v.valid_to is not None]
        assert tombs
        for t in tombs:
            assert any(v.valid_from == t.valid_to and not v.is_deleted for v in versions)


def test_snapshot_jobs_are_idempotent_on_rerun(spark, sf001):
    changes = hj.shopper_changes(spark, sf001)
    hist = hj.shopper_history(spark, sf001, hj.TIMESTAMP)
    rerun = snapshot(hist, hj.shopper_source_at(changes, hj.LAST_RUN), hj.TIMESTAMP, hj.LAST_RUN)
    assert rows_of_spark(rerun) == rows_of_spark(hist)


REFERENCE = [
    (hj.scd2_timestamp, hj.SCD2_TIMESTAMP_SQL),
    (hj.scd2_valid_to_current, hj.SCD2_VALID_TO_CURRENT_SQL),
    (hj.scd2_meta_names, hj.SCD2_META_NAMES_SQL),
    (hj.scd2_new_columns, hj.SCD2_NEW_COLUMNS_SQL),
    (hj.scd2_composite_key, hj.SCD2_COMPOSITE_KEY_SQL),
    (hj.scd2_check_all, hj.SCD2_CHECK_ALL_SQL),
    (hj.scd2_initial, hj.SCD2_INITIAL_SQL),
    (hj.orders_snapshot_check, hj.ORDERS_SNAPSHOT_CHECK_SQL),
    (hj.events_shopper_version, hj.EVENTS_SHOPPER_VERSION_SQL),
    (hj.scd2_change_set, hj.SCD2_CHANGE_SET_SQL),
    (hj.order_status_durations, hj.ORDER_STATUS_DURATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", REFERENCE, ids=[c[0].__name__ for c in REFERENCE])
def test_history_job_matches_run_grid_sql(spark, sf001, duck, job, sql):
    from compare import assert_matches_sql
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", REFERENCE, ids=[c[0].__name__ for c in REFERENCE])
def test_history_job_on_odd_rows(spark, odd, job, sql):
    from compare import assert_matches_sql
    from conftest import duck_for
    assert_matches_sql(job(spark, odd), duck_for(odd), sql)


def test_nightly_snapshot_runner_matches_replay_and_skips_reruns(spark, tiny):
    from tidemark.operators.runs import SnapshotLoad
    from tidemark.sinks.warehouse import Warehouse
    changes = hj.shopper_changes(spark, tiny)
    first, runs = dt.datetime(2024, 1, 2), 6
    wh = Warehouse(spark)
    load = SnapshotLoad(wh, "history", hj.TIMESTAMP)
    for i in range(runs):
        run_at = first + dt.timedelta(days=i)
        load.run(hj.shopper_source_at(changes, run_at), run_at)
    stored = rows_of_spark(wh.read("history"))
    load.run(hj.shopper_source_at(changes, first), first)
    assert rows_of_spark(wh.read("history")) == stored and load.last_run() == first + dt.timedelta(days=runs - 1)
    obs = hj.shopper_observations(changes, first_run=first, last_run=first + dt.timedelta(days=runs - 1))
    assert stored == rows_of_spark(replay(obs, hj.TIMESTAMP, hj.SHOPPER_COLUMNS))


def test_nightly_snapshot_runner_refuses_a_target_without_history_columns(spark, tiny):
    from tidemark.operators.runs import SnapshotLoad
    from tidemark.sinks.warehouse import Warehouse
    changes = hj.shopper_changes(spark, tiny)
    wh = Warehouse(spark)
    run_at = dt.datetime(2024, 2, 1)
    SnapshotLoad(wh, "history", hj.TIMESTAMP).run(hj.shopper_source_at(changes, run_at), run_at)
    before = rows_of_spark(wh.read("history"))
    with pytest.raises(SnapshotError):
        SnapshotLoad(wh, "history", hj.META).run(hj.shopper_source_at(changes, run_at), run_at + dt.timedelta(days=1))
    assert rows_of_spark(wh.read("history")) == before


COMPOSITE_SPECS = [SnapshotSpec(key=("shopper_id", "gender"), hard_deletes=mode)
                   for mode in ("ignore", "invalidate", "new_record")]


@pytest.mark.parametrize("spec", COMPOSITE_SPECS, ids=[s.hard_deletes for s in COMPOSITE_SPECS])
def test_replay_with_a_composite_key_equals_nightly_runs(spark, spec):
    from tidemark.operators.history import keyed_observations, reject_null_keys
    changes = spark.createDataFrame(made_up_feed(4), CHANGE_SCHEMA).dropDuplicates(["change_id"])
    first, runs = dt.datetime(2024, 1, 2), 9
    history = None
    for i in range(runs):
        run_at = first + dt.timedelta(days=i)
        source = reject_null_keys(hj.shopper_source_at(changes, run_at), spec.key)
        nxt = snapshot(history, source, spec, run_at)
        history = spark.createDataFrame(nxt.collect(), nxt.schema)
    obs = hj.shopper_observations(changes, first_run=first, last_run=first + dt.timedelta(days=runs - 1))
    got = replay(keyed_observations(obs, ["shopper_id"], spec.key), spec, hj.SHOPPER_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(history.select(*got.columns))


def test_runs_go_on_after_the_source_changes_columns(spark):
    """A made-up source loses one column and gains another; neither opens a version."""
    for spec in (SnapshotSpec(key=("id",)), SnapshotSpec(key=("id",), strategy="check", hard_deletes="invalidate", check_cols=("v",))):
        h = snapshot(None, spark.createDataFrame([(1, "a", "x", T0), (2, "b", "y", T0)], "id int, v string, old string, updated_at timestamp_ntz"), spec, T0)
        h = snapshot(h, spark.createDataFrame([(1, "a2", 5, T1), (2, "b", 6, T0)], "id int, v string, new int, updated_at timestamp_ntz"), spec, T1)
        assert h.columns == ["id", "v", "old", "updated_at", "scd_id", "row_updated_at", "valid_from", "valid_to", "new"]
        assert {(r.id, r.v, r.old, r.new, r.valid_to is None) for r in h.collect()} == {
            (1, "a", "x", None, False), (1, "a2", None, 5, True), (2, "b", "y", None, True)}


@pytest.mark.parametrize("spec", [s for s in SPECS if not s.tombstones], ids=lambda s: f"{s.strategy}-{s.hard_deletes}")
def test_extending_a_history_equals_nightly_runs(spark, spec):
    changes = spark.createDataFrame(made_up_feed(4), CHANGE_SCHEMA).dropDuplicates(["change_id"])
    first, runs, early = dt.datetime(2024, 1, 2), 9, dt.datetime(2024, 1, 5)
    last = first + dt.timedelta(days=runs - 1)
    obs = hj.shopper_observations(changes, first_run=first, last_run=last)
    h = replay(obs.where(F.col("_run_at") <= F.lit(early)), spec, hj.SHOPPER_COLUMNS)
    h = extend_history(h, obs.where(F.col("_run_at") > F.lit(early)), spec, hj.SHOPPER_COLUMNS)
    assert rows_of_spark(h) == rows_of_spark(nightly(spark, changes, spec, first, runs))


@pytest.mark.parametrize("job, sql", [(hj.scd2_removed_column, hj.SCD2_REMOVED_COLUMN_SQL), (hj.scd2_new_columns, hj.SCD2_NEW_COLUMNS_SQL)])
def test_histories_across_a_change_of_columns(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)
