"""Each job compared with expected SQL run by DuckDB over the same tables."""

import pytest
from compare import assert_matches_sql

from tidemark.plans import function_jobs as fj, relational_jobs as rj

CASES = [
    (fj.fn_dateadd, fj.DATEADD_SQL),
    (fj.fn_datediff, fj.DATEDIFF_SQL),
    (fj.fn_intervals_between, fj.INTERVALS_BETWEEN_SQL),
    (fj.fn_date_trunc, fj.DATE_TRUNC_SQL),
    (fj.fn_last_day, fj.LAST_DAY_SQL),
    (fj.fn_split_part, fj.SPLIT_PART_SQL),
    (fj.fn_string_functions, fj.STRING_FUNCTIONS_SQL),
    (fj.fn_hash, fj.HASH_SQL),
    (fj.fn_surrogate_key, fj.SURROGATE_KEY_SQL),
    (fj.fn_cast, fj.CAST_SQL),
    (rj.filter_predicates, rj.FILTER_PREDICATES_SQL),
    (rj.conditional_values, rj.CONDITIONAL_VALUES_SQL),
    (rj.null_safe_equals, rj.NULL_SAFE_EQUALS_SQL),
    (rj.limit_preview, rj.LIMIT_PREVIEW_SQL),
    (rj.union_all, rj.UNION_ALL_SQL),
    (rj.set_intersect, rj.SET_INTERSECT_SQL),
    (rj.set_except, rj.SET_EXCEPT_SQL),
    (rj.distinct_rows, rj.DISTINCT_ROWS_SQL),
    (rj.join_inner, rj.JOIN_INNER_SQL),
    (rj.join_semi, rj.JOIN_SEMI_SQL),
    (rj.join_anti, rj.JOIN_ANTI_SQL),
    (rj.join_not_in, rj.JOIN_NOT_IN_SQL),
    (rj.agg_bool_or, rj.AGG_BOOL_OR_SQL),
    (rj.agg_listagg, rj.AGG_LISTAGG_SQL),
    (rj.agg_listagg_limit, rj.AGG_LISTAGG_LIMIT_SQL),
    (rj.shopper_daily_activity, rj.SHOPPER_DAILY_ACTIVITY_SQL),
    (rj.payment_reconciliation, rj.PAYMENT_RECONCILIATION_SQL),
    (rj.generate_series, rj.GENERATE_SERIES_SQL),
    (rj.date_spine, rj.DATE_SPINE_SQL),
    (rj.scan_event_time, rj.SCAN_EVENT_TIME_SQL),
    (rj.scan_sample_window, rj.SCAN_SAMPLE_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    from conftest import duck_for
    assert_matches_sql(job(spark, odd), duck_for(odd), sql)
