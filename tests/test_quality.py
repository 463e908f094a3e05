"""Data tests, contracts, freshness and layouts."""

import datetime as dt

import pytest
from compare import assert_matches_sql, plan_text, rows_of_spark
from pyspark.sql import functions as F
from tidemark.operators import quality as q
from tidemark.plans import quality_jobs as qj, shop
from tidemark.sinks.layout import Layout, LayoutError, replicated_left_join
from tidemark.sinks.warehouse import Warehouse

CASES = [
    (qj.dq_unique, qj.UNIQUE_EMAIL_SQL),
    (qj.dq_not_null, qj.NOT_NULL_SQL),
    (qj.dq_accepted_values, qj.ACCEPTED_VALUES_SQL),
    (qj.dq_relationships, qj.RELATIONSHIPS_SQL),
    (qj.dq_singular, qj.SINGULAR_SQL),
    (qj.dq_freshness, qj.FRESHNESS_SQL),
    (qj.contract_columns, shop.CUSTOMER_MART_SQL),
    (qj.contract_not_null, qj.CONTRACT_NOT_NULL_SQL),
    (qj.contract_keys, qj.CONTRACT_KEYS_SQL),
    (qj.contract_check_fk, qj.CONTRACT_CHECK_FK_SQL),
    (qj.layout_shard_key, shop.CUSTOMER_MART_SQL),
    (qj.layout_replicated, qj.REPLICATED_SQL),
    (qj.layout_collation, qj.COLLATION_SQL),
    (qj.write_table, qj.WRITE_TABLE_SQL),
    (qj.write_view, qj.WRITE_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_expected_sql(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_on_odd_rows(spark, odd, job, sql):
    from conftest import duck_for
    assert_matches_sql(job(spark, odd), duck_for(odd), sql)


def test_shop_test_counts_match_expected_sql(spark, sf001, duck):
    got = {r.test_name: (r.failures, r.status) for r in qj.shop_build_and_test(spark, sf001).collect()}
    mart = f"({shop.ORDER_MART_SQL})"
    customers = f"({shop.CUSTOMER_MART_SQL})"
    expected_sql = {
        "customers.customer_id.unique":
            f"SELECT count(*) FROM (SELECT customer_id FROM {customers} c GROUP BY 1 HAVING count(*) > 1)",
        "customers.customer_id.not_null": f"SELECT count(*) FROM {customers} c WHERE customer_id IS NULL",
        "orders.order_id.unique": f"SELECT count(*) FROM (SELECT order_id FROM {mart} m GROUP BY 1 HAVING count(*) > 1)",
        "orders.order_id.not_null": f"SELECT count(*) FROM {mart} m WHERE order_id IS NULL",
        "orders.customer_id.not_null": f"SELECT count(*) FROM {mart} m WHERE customer_id IS NULL",
        "orders.customer_id.relationships":
            f"SELECT count(*) FROM {mart} m WHERE customer_id IS NOT NULL AND customer_id NOT IN "
            f"(SELECT customer_id FROM {customers} c)",
        "orders.status.accepted_values":
            f"SELECT count(*) FROM {mart} m WHERE status NOT IN "
            "('placed','shipped','completed','return_pending','returned')",
    }
    for c in qj.AMOUNT_COLUMNS:
        expected_sql[f"orders.{c}.not_null"] = f"SELECT count(*) FROM {mart} m WHERE {c} IS NULL"
    assert set(got) == set(expected_sql)
    for name, sql in expected_sql.items():
        n = duck.execute(sql).fetchone()[0]
        assert got[name] == (n, "pass" if n == 0 else "fail"), name


def test_failing_tests_raise_after_storing_failures(spark, sf001):
    wh = Warehouse(spark)
    with pytest.raises(q.DataTestFailure) as err:
        qj.build_and_test(spark, sf001, fail_on_error=True, warehouse=wh)
    assert "orders.amount.not_null" in err.value.failed
    assert wh.read("dq_orders_amount_not_null").count() > 0


def test_key_violations_can_fail(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "payment_id bigint")
    rows = {(r.kind, r.key_value): r.occurrences for r in q.key_violations(df, "payment_id").collect()}
    assert rows == {("duplicate_key", 1): 2, ("null_key", None): 1}
    with pytest.raises(q.ContractError):
        q.key_violations(df, "payment_id", fail=True)


def test_replicated_with_shard_key_is_refused(spark):
    with pytest.raises(LayoutError):
        Layout(replicated=True, shard_key=["id"]).publish_options()


def test_replicated_join_falls_back_above_the_size_limit(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "event_id bigint, shopper_id bigint")
    dim = spark.createDataFrame([(10, "F")], "shopper_id bigint, gender string")
    small = replicated_left_join(fact, dim, "shopper_id")
    big = replicated_left_join(fact, dim, "shopper_id", limit_bytes=0)
    assert rows_of_spark(small, ["event_id", "gender"]) == rows_of_spark(big, ["event_id", "gender"])
    assert "BroadcastHashJoin" in plan_text(small)
    assert "BroadcastHashJoin" not in plan_text(big)


def test_sorted_layout_orders_rows_within_files(spark, sf001):
    from pyspark.sql import functions as F
    stored = qj.layout_sort_key(spark, sf001)
    rows = stored.select(F.input_file_name().alias("f"), "order_date", "order_id").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append((r.order_date, r.order_id))
    for seq in by_file.values():
        assert seq == sorted(seq, key=lambda t: (t[0] is not None, t))


PAID = "id bigint, part bigint, mail string, amount int"


def test_every_declared_rule_is_enforced_before_readers_see_a_table(spark):
    """Made-up payments; each bad version breaks several rules, and the good one stays readable."""
    contract = q.Contract(not_null=("mail",), primary_key=("id", "part"), unique=(("mail",),), checks={"positive": F.col("amount") > 0})
    wh = Warehouse(spark)
    wh.publish("paid", spark.createDataFrame([(1, 1, "a", 5), (1, 2, "b", None)], PAID), check=contract.check)
    bad = [(1, 1, "a", 5), (1, 1, "a", -5), (None, 1, "c", 0), (2, 1, None, None), (3, 1, None, 1)]
    with pytest.raises(q.ContractError) as refused:
        wh.publish("paid", spark.createDataFrame(bad, PAID), check=contract.check)
    assert refused.value.violations == {"not_null": 2, "primary_key": 3, "unique(mail)": 2, "check(positive)": 2}
    assert wh.read("paid").count() == 2
    assert set(contract.violations(spark.createDataFrame([], PAID)).values()) == {0}


def test_publishing_under_constraints(spark, sf001, duck):
    assert_matches_sql(qj.publish_under_constraints(spark, sf001), duck, qj.PUBLISH_UNDER_CONSTRAINTS_SQL)


def test_sources_without_a_load_time_are_as_old_as_their_newest_file(spark, tmp_path):
    before = dt.datetime.now()
    spark.range(5).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    hour = dt.timedelta(hours=1)
    row = q.freshness(spark, {"t": (table, None)}, dt.datetime(2100, 1, 1), hour, hour).first()
    assert abs((row.max_loaded_at - before).total_seconds()) < 14 * 3600 and row.status == "error"
