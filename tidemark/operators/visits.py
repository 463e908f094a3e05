"""Splitting streams of events into visits by their gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.dates import naive_ts

_ORIGIN = dt.datetime(2000, 1, 1)


def gap_visits(events: DataFrame, key: Sequence[str], time: str, gap: dt.timedelta,
               measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per visit: the events of a key without a pause longer than ``gap``.

    Returns the key, ``visit_no`` (from 1, by time), ``started_at``, ``ended_at``, ``events`` and, for each of
    ``measures``, the number of events for which it is true. Events without a time or with a NULL in the key are left out.

    Events are first split within each hour, so no task sorts all events of a busy
    key. The pieces are then joined where an hour's end cut a visit. A key has only a few pieces for each of its hours.
    """
    key, measures, pause = list(key), measures or {}, F.make_dt_interval(secs=F.lit(gap.total_seconds()))
    known = events.dropna(subset=[*key, time]).select(
        *key, F.col(time).alias("_time"), *[F.when(m, 1).otherwise(0).alias(name) for name, m in measures.items()],
        F.timestamp_diff("HOUR", naive_ts(_ORIGIN), F.col(time)).alias("_hour"))

    def numbered(rows: DataFrame, by: list[str], start: str, end: str, name: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(start)
        new = F.when(F.col(start) <= F.lag(end).over(order) + pause, 0).otherwise(1)
        return rows.withColumn("_new", new).withColumn(name, F.sum("_new").over(order))

    pieces = numbered(known, [*key, "_hour"], "_time", "_time", "_piece").groupBy(*key, "_hour", "_piece").agg(
        F.min("_time").alias("started_at"), F.max("_time").alias("ended_at"), F.count("*").alias("events"),
        *[F.sum(m).alias(m) for m in measures])
    return numbered(pieces, key, "started_at", "ended_at", "visit_no").groupBy(*key, "visit_no").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        *[F.sum(m).alias(m) for m in measures])
