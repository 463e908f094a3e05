"""Export seeds and schema policies on small made-up export files."""

import datetime as dt
import os
import tempfile

import pytest

from tidemark.operators.evolution import SchemaChangeError, evolve_columns, plan_batches

BOM = "﻿"
# Made-up export files for the tests.
FILES = {
    "exports/2024/01/orders_20240101_0000000.csv": [
        BOM + "id,user_id,order_date,status,amount_cents",
        "1,10,2024-01-01,placed,100",
        "2,11,02/01/2024, shipped ,n/a",
        "",
    ],
    "exports/2024/01/orders_20240102_0000001.tsv": [
        "id\tuser_id\torder_date\tstatus\tamount_cents",
        "3\t12\t2024-01-02\t\t-5",
    ],
    "exports/2024/02/orders_20240201_0000002.csv": [
        "id;user_id;order_date;status;amount_cents",
        "4;13;2024-02-01;placed;7",
    ],
    "exports/2024/03/orders_20240301_0000003.psv": [
        "id|user_id|order_date|status|amount_cents|channel|coupon_code",
        "5|14|2024-03-01|completed|9|web|0007",
        "6|15|2024-03-02|placed|10|app|",
    ],
    "exports/2024/04/orders_20240401_0000004.csv": [
        "id,user_id,order_date,status,amount_cents",
    ],
    "exports/2024/05/orders_20240501_0000005.csv": [
        BOM + "id,user_id,order_date,status,amount_cents,channel,gift_wrap,note",
        '7,16,2024-05-01,placed,11,web,TRUE,"ring twice, then ""wait"""',
        "8,17,2024-05-02,placed,12,store,0,café",
        "9,18,2024-05-03,placed,13,store,,",
    ],
}


@pytest.fixture(scope="module")
def export_folder(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    folder = tempfile.mkdtemp(prefix="exports-")
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    df.write.parquet(os.path.join(folder, "export_lines.parquet"))
    return folder


def _rows(df):
    return {(r.file_name.split("_")[-1], r.line_no): r for r in df.collect()}


def test_policy_rules_on_column_lists():
    assert evolve_columns(["a", "b"], ["a", "c"], "sync_all_columns") == ["a", "c"]
    assert evolve_columns(["a", "b"], ["a", "c"], "append_new_columns") == ["a", "b", "c"]
    assert evolve_columns(["a", "b"], ["a", "c"], "ignore") == ["a", "b"]
    with pytest.raises(SchemaChangeError):
        evolve_columns(["a", "b"], ["a", "c"], "fail")
    plan = plan_batches([("f1", ["a", "b"]), ("f2", ["a"]), ("f3", ["a", "b"])], "sync_all_columns")
    assert plan.columns == ["a", "b"] and plan.keep_from == {"a": 0, "b": 2}
