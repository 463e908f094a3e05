"""Physical plan properties the jobs rely on at scale."""

import re

from compare import plan_text

from tidemark.operators.incremental import fold_delete_insert
from tidemark.plans import function_jobs as fj, history_jobs as hj, relational_jobs as rj, shop
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import ShopSources


def test_history_replay_shuffles_twice(spark, sf001):
    for spec in (hj.TIMESTAMP, hj.TOMBSTONES, hj.INVALIDATE, hj.CHECK_ALL):
        plan = plan_text(hj.shopper_history(spark, sf001, spec))
        assert plan.count("Exchange") == 2, spec


def test_nightly_keyed_commit_does_not_shuffle_the_stored_table(spark, sf001):
    loads = ShopSources(spark, sf001).order_loads
    wh = Warehouse(spark)
    stored = wh.publish("t", fold_delete_insert(None, loads.where("load_id < 183"), ["order_id"], "load_id"))
    nightly = fold_delete_insert(stored, loads.where("load_id = 183"), ["order_id"], "load_id")
    plan = plan_text(nightly)
    assert re.search(r"BroadcastHashJoin \[[^\]]*\], \[[^\]]*\], LeftOuter", plan)
    # the stored version's scan feeds the join directly, with no exchange between them
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "__v" in line)
    assert "BroadcastHashJoin" in lines[at - 1] or "BroadcastHashJoin" in lines[at - 2]
    assert "Exchange" not in lines[at - 1]
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,183)" in plan_text(nightly, "formatted")


def test_event_time_window_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(rj.scan_event_time(spark, sf001), "formatted")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(event_time" in pushed and "LessThan(event_time" in pushed


def test_projections_prune_the_scan(spark, sf001):
    plan = plan_text(fj.fn_hash(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<shopper_id:bigint,email:string>"


def test_current_orders_preaggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(shop.stg_orders(ShopSources(spark, sf001).order_loads))
    assert "partial_max_by" in plan and plan.count("Exchange") == 1


def test_nightly_snapshot_join_reads_bucketed_history_without_a_shuffle(spark, sf001):
    import datetime as dt
    from tidemark.operators.history import merged_history, snapshot_changes
    from tidemark.operators.runs import SnapshotLoad
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = hj.shopper_changes(spark, sf001)
        load = SnapshotLoad(Warehouse(spark), "history", hj.TIMESTAMP, buckets=8)
        run_at = dt.datetime(2024, 3, 1)
        stored = load.run(hj.shopper_source_at(changes, run_at), run_at)
        nightly = snapshot_changes(stored, hj.shopper_source_at(changes, run_at + dt.timedelta(days=1)),
                                   hj.TIMESTAMP, run_at + dt.timedelta(days=1))
        plan = plan_text(nightly)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
        whole = plan_text(merged_history(stored, hj.shopper_source_at(changes, run_at), hj.TIMESTAMP, run_at))
        assert whole.count("Join") == 1 and whole.count("Exchange") == 1 and whole.count("FileScan") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_event_filters_run_before_deduplication(spark, sf001):
    for job in (rj.join_inner, rj.agg_listagg_limit, rj.date_spine, fj.fn_datediff, fj.fn_date_trunc, fj.fn_cast):
        plan = plan_text(job(spark, sf001)).splitlines()
        scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "event_id" in line)
        above = plan[:scan][::-1]
        exchange = next(i for i, line in enumerate(above) if "Exchange" in line)
        assert any("Filter" in line for line in above[:exchange]), job.__name__
