"""Event-time slices, sample windows and empty inputs.

A slice is the half-open interval ``[start, end)`` on one column.  The
filter compares the column as stored (no cast), so Parquet min/max
statistics prune row groups and, on a date-partitioned table, a matching
filter on the partition column prunes whole folders.  Either bound may be
omitted; NULL times never qualify.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.dates import naive_ts


def window_condition(column: str, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= naive_ts(start))
    if end is not None:
        cond = cond & (F.col(column) < naive_ts(end))
    return cond


def event_time_slice(df: DataFrame, column: str, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> DataFrame:
    """Rows with ``start <= column < end``; a missing bound is open."""
    if start is not None and end is not None and end < start:
        raise ValueError("slice end precedes its start")
    return df.where(window_condition(column, start, end))


def sample_inputs(inputs: Mapping[str, DataFrame], event_time_columns: Mapping[str, str],
                  start: dt.datetime, end: dt.datetime) -> dict[str, DataFrame]:
    """Cut every input that has an event-time column to the sample window.

    Inputs without an event time pass through whole, as in a sample-mode
    build of a model.
    """
    out = {}
    for name, df in inputs.items():
        column = event_time_columns.get(name)
        out[name] = event_time_slice(df, column, start, end) if column else df
    return out


def empty_inputs(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each input replaced by zero rows of its own schema.

    Catalyst folds the empty relations through the model, so a model built
    on them plans fully and returns its schema without reading data.
    """
    return {name: df.limit(0) for name, df in inputs.items()}
