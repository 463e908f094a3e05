"""The cleaned event model shared by event jobs.

``clean_events`` is the per-row model of the event table: one row per
``event_id`` with an event time, the event type trimmed and lower-cased and
the event date derived.  It is row-wise, so it can run over any set of
event-time windows in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.text import clean_token
from tidemark.operators.relational import dedupe_copies
from tidemark.sources.slices import event_time_slice

EVENT_COLUMNS = ["event_id", "event_time", "received_at", "shopper_id", "session_id", "event_type",
                 "page_url", "order_id", "props"]

# Event-time range the shop's event tables cover: the first half of 2024.
EVENT_RANGE = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))


def distinct_events(site_events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Delivered events with repeated deliveries removed (copies share event_id)."""
    cols = columns or site_events.columns
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return dedupe_copies(site_events.select(*cols), ["event_id"])


def clean_events(site_events: DataFrame, start: dt.datetime | None = EVENT_RANGE[0],
                 end: dt.datetime | None = EVENT_RANGE[1]) -> DataFrame:
    """Events of ``[start, end)`` on event time: deduplicated, type cleaned, dated."""
    sliced = event_time_slice(site_events, "event_time", start, end)
    return (distinct_events(sliced, EVENT_COLUMNS)
            .withColumn("event_type", clean_token("event_type"))
            .withColumn("event_date", F.to_date("event_time")))
