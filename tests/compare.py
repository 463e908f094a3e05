"""Comparing a Spark result with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "to_pydatetime"):
        return _norm(value.to_pydatetime())
    return value


def rows_of_spark(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(got: Counter, expected: Counter, limit: int = 5) -> None:
    if got == expected:
        return
    extra = list((got - expected).items())[:limit]
    missing = list((expected - got).items())[:limit]
    raise AssertionError(f"rows differ: {sum((got - expected).values())} unexpected, "
                         f"{sum((expected - got).values())} missing\nunexpected: {extra}\nmissing: {missing}")


def assert_matches_sql(df, con, sql: str, columns=None) -> None:
    columns = columns or df.columns
    assert_same_rows(rows_of_spark(df, columns), rows_of_duck(con, sql, columns))


def plan_text(df, mode: str = "simple") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
