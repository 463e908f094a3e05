"""Jobs whose result is not fixed, checked by their properties against exact counts."""

import datetime as dt

from tidemark.plans import relational_jobs as rj


def test_any_value_is_a_shopper_of_the_session(spark, sf001, duck):
    got = {r.session_id: (r.n_events, r.some_shopper) for r in rj.agg_any_value(spark, sf001).collect()}
    exact = duck.execute("""
        SELECT session_id, count(DISTINCT event_id), list(DISTINCT shopper_id) FILTER (WHERE shopper_id IS NOT NULL)
        FROM site_events GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for session, n, shoppers in exact:
        n_events, some = got[session]
        assert n_events == n
        assert (some is None) if not shoppers else (some in shoppers)


def test_approximate_visitors_are_within_five_percent(spark, sf001, duck):
    got = {r.day: (r.sessions, r.shoppers) for r in rj.daily_visitors_approx(spark, sf001).collect()}
    exact = duck.execute("""
        SELECT CAST(event_time AS DATE), count(DISTINCT session_id), count(DISTINCT shopper_id)
        FROM site_events WHERE event_time IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    close = sum(1 for d, s, u in exact
                if abs(got[d][0] - s) <= 0.05 * s and abs(got[d][1] - u) <= 0.05 * max(u, 1))
    assert close >= 0.95 * len(exact)
