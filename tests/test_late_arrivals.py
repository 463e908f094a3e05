"""New files, late batches and wide headers are never lost without a word."""

import os
import tempfile

import pytest

from tidemark.operators.relational import null_aware_not_in
from tidemark.operators.runs import BatchLoad, LateBatchError
from tidemark.plans.stream_jobs import events_stream_ingest, orders_stream_keyed_load
from tidemark.sinks.warehouse import Warehouse


def test_late_batch_is_refused(spark):
    rows = [(1, 2), (2, 3), (3, 5)]
    load = BatchLoad(Warehouse(spark), "late", key=["order_id"])
    load.run(spark.createDataFrame(rows, "order_id bigint, load_id bigint"))
    load.run(spark.createDataFrame([*rows, (4, 6)], "order_id bigint, load_id bigint"))
    with pytest.raises(LateBatchError, match="4"):
        load.run(spark.createDataFrame([*rows, (9, 4)], "order_id bigint, load_id bigint"))
    with pytest.raises(ValueError, match="no batch"):
        load.run(spark.createDataFrame([(9, None)], "order_id bigint, load_id bigint"))


def test_view_shows_new_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="source-"), "t.parquet")
    spark.range(3).write.parquet(path)
    wh = Warehouse(spark)
    wh.register_source("landed", path)
    assert wh.read("landed").count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert wh.read("landed").count() == 7


@pytest.mark.parametrize("values, expected", [([1, 1], [2]), ([1, None], []), ([], [1, 2, None])])
def test_not_in_with_nulls(spark, values, expected):
    left = spark.createDataFrame([(1,), (2,), (None,)], "a bigint")
    right = spark.createDataFrame([(v,) for v in values], "b bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = null_aware_not_in(left, "a", right, "b")
        assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.a for r in out.collect()), key=str) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
