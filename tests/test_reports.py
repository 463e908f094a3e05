"""Reports compared with expected SQL, and visits with a plain loop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from compare import assert_matches_sql
from conftest import duck_for

from tidemark.operators.profile import daily_volume, profile_columns, volume_anomalies
from tidemark.operators.ranking import score_by_rank
from tidemark.operators.visits import gap_visits
from tidemark.plans import history_jobs as hj, quality_jobs as qj, report_jobs as rj

CASES = [
    (rj.sales_by_period, rj.SALES_BY_PERIOD_SQL),
    (rj.cohort_retention, rj.COHORT_RETENTION_SQL),
    (rj.shopper_visits, rj.SHOPPER_VISITS_SQL),
    (rj.checkout_funnel, rj.CHECKOUT_FUNNEL_SQL),
    (rj.revenue_month_close, rj.REVENUE_MONTH_CLOSE_SQL),
    (rj.order_last_touch, rj.ORDER_LAST_TOUCH_SQL),
    (rj.customer_value_scores, rj.CUSTOMER_VALUE_SCORES_SQL),
    (hj.order_backlog_daily, hj.ORDER_BACKLOG_DAILY_SQL),
    (hj.scd2_check_invalidate_composite, hj.PROFILE_HISTORY_SQL),
    (qj.dq_volume_anomalies, qj.VOLUME_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), duck_for(folder), sql)


def test_visits_equal_a_plain_loop(spark):
    draws, start = random.Random(4), dt.datetime(1999, 12, 31, 20)
    rows = [(draws.choice([1, 1, 1, 2, None]), start + dt.timedelta(minutes=10 * draws.randrange(120))) for _ in range(90)]
    rows += [(3, None), (4, start), (4, start + dt.timedelta(minutes=30)), (4, start + dt.timedelta(minutes=60, seconds=1))]
    expected = []
    for key in (1, 2, 4):
        visits = []
        for time in sorted(t for k, t in rows if k == key and t):
            if not visits or time - visits[-1][-1] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(time)
        expected += [(key, n, v[0], v[-1], len(v)) for n, v in enumerate(visits, 1)]
    events = spark.createDataFrame(rows, "k int, t timestamp_ntz")
    assert sorted(map(tuple, gap_visits(events, ["k"], "t", dt.timedelta(minutes=30)).collect())) == expected


def test_scores_equal_counting_lower_values(spark):
    draws = random.Random(8)
    values = [draws.choice([None, 0, 0, 0, 7, draws.randrange(-500, 500)]) for _ in range(700)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    known = [v for v in values if v is not None]
    expected = [None if v is None else 1 + 5 * sum(k < v for k in known) // len(known) for v in values]
    scored = score_by_rank(rows, {"score": F.col("v")})
    assert [r.score for r in scored.orderBy("id").collect()] == expected
    assert score_by_rank(rows.where("id < 0"), {"score": F.col("v")}).collect() == []
    assert [r.score for r in score_by_rank(rows.where("id = 1").withColumn("v", F.lit(3)), {"score": F.col("v")}).collect()] == [1]


def test_profile_of_odd_columns(spark):
    rows = spark.createDataFrame([(None, dt.datetime(2024, 1, 2), "b"), (None, None, ""), (None, dt.datetime(2023, 5, 6), "B")],
                                 "`a.b` int, t timestamp_ntz, s string")
    assert [tuple(r) for r in profile_columns(rows).collect()] == [
        ("a.b", 3, 3, 0, None, None),
        ("t", 3, 1, 2, "2023-05-06 00:00:00.000000", "2024-01-02 00:00:00.000000"), ("s", 3, 0, 3, "", "b")]
    assert [tuple(r)[1:] for r in profile_columns(rows.limit(0)).collect()] == [(0, 0, 0, None, None)] * 3


def test_profile_matches_exact_counts(spark, sf001):
    found = {(r.table_name, r.column_name): r for r in qj.source_profile(spark, sf001).collect()}
    con, near = duck_for(sf001), 0
    for (table, column), r in found.items():
        exact = con.execute(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}").fetchone()
        assert (r.n_rows, r.nulls) == exact[:2]
        near += abs(r.distinct_values - exact[2]) <= 0.05 * exact[2]
    assert near >= 0.95 * len(found)


def test_volume_at_the_limit_passes_and_empty_days_count(spark):
    start = dt.datetime(2024, 1, 1)
    counts = [4, 6] * 14 + [8, 0, 5]  # mean 5 and deviation 1 at first, so 8 is exactly three deviations off
    rows = spark.createDataFrame([(start + dt.timedelta(days=d),) for d, n in enumerate(counts) for _ in range(n)] + [(None,)],
                                 "t timestamp_ntz")
    daily = daily_volume(rows, "t").withColumn("source_name", F.lit("feed"))
    found = volume_anomalies(daily).orderBy("day").collect()
    assert [r.n_rows for r in found] == counts
    assert [r.status for r in found] == ["too_early"] * 28 + ["pass", "anomaly", "pass"]
