"""Incremental load strategies as pure DataFrame functions.

``T`` is the stored target and ``B`` the new batch.

* append: every row of ``B`` is added.
* delete+insert: rows of ``T`` whose key occurs in ``B`` are deleted, then
  all of ``B`` is inserted (copies included).  Keys compare with plain
  equality, so a key with a NULL part never matches and such rows pile up.
  Optional predicates on the stored row narrow the delete only.
* microbatch: rows of ``T`` in the event-time window (and meeting optional
  predicates) are deleted, then ``B`` is inserted.  Rows with a NULL event
  time survive.

``fold_delete_insert`` applies a whole ordered sequence of batches in one
plan and gives exactly the table that applying them one after another
would give: a stored row survives unless a later batch carries its key and
the predicates hold for it.  That turns a backlog of loads into one
shuffle on the key instead of one full rewrite per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.dates import naive_ts


class IncrementalConfigError(ValueError):
    """The load is misconfigured (for example a key names no column)."""


def check_key(df: DataFrame, key: Sequence[str]) -> list[str]:
    """The key as a list, after checking that it names real columns."""
    key = [key] if isinstance(key, str) else list(key)
    if not key:
        raise IncrementalConfigError("the unique key is empty")
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise IncrementalConfigError(f"unique key column(s) {missing} not in the batch columns {df.columns}")
    return key


def append(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """``T`` plus every row of ``B``."""
    return batch if target is None else target.unionByName(batch)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fold_delete_insert(target: DataFrame | None, batches: DataFrame, key: Sequence[str], order_column: str,
                       predicates: Column | None = None) -> DataFrame:
    """Apply the batches of ``batches`` (grouped by ``order_column``) in increasing order.

    Same result as calling :func:`delete_insert` once per batch value.  Rows
    whose key has a NULL part are never deleted.  ``predicates`` (a Column
    over the stored row) must hold for a row to be deleted; unknown counts as
    false, so such rows survive beside their replacements.

    Only the batches are aggregated by key (their latest batch per key).  The
    stored table meets that key set in a left join, so it is scanned but not
    shuffled when the key set is small enough for adaptive execution to
    broadcast it after measuring it.
    """
    key = check_key(batches, key)
    if target is not None:
        check_key(target, key)
    columns = (target if target is not None else batches).columns
    pred = F.coalesce(predicates, F.lit(False)) if predicates is not None else F.lit(True)
    keyed = batches.where(_all_not_null(key))
    latest = keyed.groupBy(*key).agg(F.max(order_column).alias("_tidemark_last"))
    # Batch rows survive when theirs is the key's latest batch, or when the
    # predicates spare them from the later batches' deletes.
    from_batches = (keyed.join(latest, key)
                    .where((F.col(order_column) == F.col("_tidemark_last")) | ~pred)
                    .select(*columns))
    loose = batches.where(~_all_not_null(key)).select(*columns)
    out = from_batches.unionByName(loose)
    if target is not None:
        hits = latest.select(*key, F.lit(True).alias("_tidemark_hit"))
        kept = (target.join(hits, key, "left")
                .where(F.col("_tidemark_hit").isNull() | ~pred).select(*columns))
        out = kept.unionByName(out)
    return out


def delete_insert(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                  predicates: Column | None = None) -> DataFrame:
    """One delete+insert run of ``B`` into ``T``."""
    marker = "_tidemark_single"
    folded = fold_delete_insert(target.withColumn(marker, F.lit(0)) if target is not None else None,
                                batch.withColumn(marker, F.lit(1)), key, marker, predicates)
    return folded.drop(marker)


def replace_window(target: DataFrame | None, batch: DataFrame, column: str, start: dt.datetime | None,
                   end: dt.datetime | None, predicates: Column | None = None) -> DataFrame:
    """One microbatch run: delete ``T``'s rows of ``[start, end)``, insert ``B``.

    With no bound and no predicate nothing is deleted (a plain append).
    """
    if target is None:
        return batch
    cond = None
    if start is not None:
        cond = F.col(column) >= naive_ts(start)
    if end is not None:
        upper = F.col(column) < naive_ts(end)
        cond = upper if cond is None else cond & upper
    if predicates is not None:
        cond = predicates if cond is None else cond & predicates
    kept = target if cond is None else target.where(~F.coalesce(cond, F.lit(False)))
    return kept.unionByName(batch)


def new_rows_since(source: DataFrame, existing: DataFrame | None, column: str,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """The rows a model selects on an incremental run.

    On the first run (no stored table) every row before ``as_of``; later, the
    rows whose ``column`` exceeds the newest stored value.
    """
    rows = source if as_of is None else source.where(F.col(column) < naive_ts(as_of))
    if existing is None:
        return rows
    newest = existing.agg(F.max(column)).first()[0]
    return rows if newest is None else rows.where(F.col(column) > naive_ts(newest))


def incremental_load(target: DataFrame | None, batch: DataFrame, unique_key: Sequence[str] | str | None = None,
                     predicates: Column | None = None) -> DataFrame:
    """The default strategy: delete+insert with a unique key, append without.

    The key is validated against the batch before anything is computed.
    """
    if unique_key:
        key = check_key(batch, unique_key)
        return delete_insert(target, batch, key, predicates)
    return append(target, batch)


def keep_latest_batch(target: DataFrame | None, batch: DataFrame, key: Sequence[str], order_column: str) -> DataFrame:
    """Per key, every row of its highest ``order_column`` across stored and new rows.

    For loads that arrive in increasing order this is delete+insert by key,
    and a load split over several batches keeps all of its rows, because
    rows of the same load never delete each other.  Rows with a NULL key part
    are always kept.  As in :func:`fold_delete_insert`, only the batch is
    aggregated; the stored table meets the batch's key set in a left join.
    """
    key = check_key(batch, key)
    keyed = batch.where(_all_not_null(key))
    loose = batch.where(~_all_not_null(key))
    latest = keyed.groupBy(*key).agg(F.max(order_column).alias("_tidemark_b"))
    if target is None:
        newest = keyed.join(latest, key).where(F.col(order_column) == F.col("_tidemark_b"))
        return newest.select(*batch.columns).unionByName(loose)
    stored = target.join(latest, key, "left")
    kept = stored.where(F.col("_tidemark_b").isNull() | (F.col(order_column) >= F.col("_tidemark_b")))
    stored_top = (kept.where(F.col("_tidemark_b").isNotNull()).groupBy(*key)
                  .agg(F.max(order_column).alias("_tidemark_t")))
    newest = (keyed.join(latest, key).where(F.col(order_column) == F.col("_tidemark_b"))
              .join(stored_top, key, "left")
              .where(F.col("_tidemark_t").isNull() | (F.col("_tidemark_b") >= F.col("_tidemark_t"))))
    columns = target.columns
    return kept.select(*columns).unionByName(newest.select(*columns)).unionByName(loose.select(*columns))
