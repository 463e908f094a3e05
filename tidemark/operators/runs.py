"""Running incremental loads against stored tables, with restartable progress.

A *run* applies pending batches to a published table.  Keyed loads publish
a full new version per commit together with the last applied batch value,
in one catalog operation, so a run that stops — even in the
middle of a write — leaves the previous version readable and its progress
record consistent; the next run resumes at the first unapplied batch.
Several pending batches may be applied in one commit (a catch-up) with the
exact result of applying them one at a time.  Append loads store each
batch as its own partition and never rewrite stored batches.

Event-time tables are partitioned by window; a run replaces exactly its
windows' partitions, so rerunning a window is idempotent and a window whose
batch is empty ends up empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.dates import naive_ts
from tidemark.operators.evolution import align
from tidemark.operators.incremental import check_key, fold_delete_insert, new_rows_since
from tidemark.sinks.warehouse import Warehouse

if TYPE_CHECKING:
    from tidemark.operators.history import SnapshotSpec


class LateBatchError(ValueError):
    """A batch arrived after later ones were applied, so it can no longer take its turn."""


def _in_ranges(text: str) -> set[int]:
    """The numbers that text like ``2-90,92`` lists."""
    out: set[int] = set()
    for part in filter(None, text.split(",")):
        first, _, last = part.partition("-")
        out.update(range(int(first), int(last or first) + 1))
    return out


def _as_ranges(numbers: set[int]) -> str:
    """Numbers as text like ``2-90,92``."""
    starts = sorted(n for n in numbers if n - 1 not in numbers)
    ends = sorted(n for n in numbers if n + 1 not in numbers)
    return ",".join(str(a) if a == b else f"{a}-{b}" for a, b in zip(starts, ends, strict=True))


@dataclass
class BatchLoad:
    """Loads batches, identified by ``order_column``, into a published table.

    ``strategy`` is 'delete+insert' (needs ``key``) or 'append'.  Without an
    explicit strategy it is delete+insert when a key is given and append
    otherwise.
    """

    warehouse: Warehouse
    table: str
    key: Sequence[str] | None = None
    order_column: str = "load_id"
    predicates: Column | None = None
    strategy: str | None = None

    PROGRESS = "applied_through"
    APPLIED = "applied_batches"

    def __post_init__(self):
        if self.strategy is None:
            self.strategy = "delete+insert" if self.key else "append"
        if self.strategy not in ("delete+insert", "append"):
            raise ValueError(f"unknown strategy {self.strategy!r}")
        if self.strategy == "delete+insert" and not self.key:
            raise ValueError("delete+insert needs a unique key")

    def applied_through(self):
        value = self.warehouse.properties(self.table).get(self.PROGRESS)
        return None if value in (None, "") else int(value)

    def pending(self, batches: DataFrame, stop_after=None) -> list:
        """Batch values not applied yet, in order (one value per batch, a small list)."""
        done = self.applied_through()
        values = [r[0] for r in batches.select(self.order_column).distinct().collect()]
        if None in values:
            raise ValueError(f"rows without {self.order_column} belong to no batch")
        applied = self.warehouse.properties(self.table).get(self.APPLIED)
        if done is not None and applied:
            known = _in_ranges(applied)
            late = sorted(v for v in values if v <= done and v not in known)
            if late:
                raise LateBatchError(f"batches {late[:10]} arrived after {done} was applied to {self.table}")
        return sorted(v for v in values if (done is None or v > done) and (stop_after is None or v <= stop_after))

    def _progress(self, chunk: list) -> dict:
        """The table properties that record ``chunk`` as applied."""
        applied = self.warehouse.properties(self.table).get(self.APPLIED, "")
        return {self.PROGRESS: chunk[-1], self.APPLIED: _as_ranges({*_in_ranges(applied), *chunk})}

    def run(self, batches: DataFrame, stop_after=None, batches_per_commit: int | None = None,
            check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Apply every pending batch (up to ``stop_after``) and return the table."""
        if self.key:
            check_key(batches, self.key)
        todo = self.pending(batches, stop_after)
        step = batches_per_commit or max(len(todo), 1)
        for i in range(0, len(todo), step):
            chunk = todo[i:i + step]
            rows = batches.where(F.col(self.order_column).between(chunk[0], chunk[-1]))
            if self.strategy == "append":
                self._append(rows, chunk, check)
                continue
            target = self.warehouse.read(self.table) if self.warehouse.exists(self.table) else None
            result = fold_delete_insert(target, rows, self.key, self.order_column, self.predicates)
            self.warehouse.publish(self.table, result, properties=self._progress(chunk), check=check)
        return self.read(batches.columns)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The stored table, in the batches' column order."""
        stored = self.warehouse.read(self.table)
        return stored.select(*columns) if columns else stored

    def _append(self, rows: DataFrame, chunk: list, check) -> None:
        """Append batches as their own partitions.

        Each batch value is a partition of the target, written by dynamic
        overwrite, so nothing already stored is rewritten and re-applying a
        batch after a crash replaces it instead of doubling it; the progress
        record follows the write.
        """
        wh = self.warehouse
        if not wh.exists(self.table):
            wh.create_partitioned(self.table, rows.schema, [self.order_column])
        wh.replace_partitions(self.table, rows, self.order_column, chunk)
        if check is not None:
            check(wh.read(self.table).where(F.col(self.order_column).isin(*chunk)))
        wh.set_properties(self.table, self._progress(chunk))


@dataclass
class BucketLoad:
    """Keyed loads that rewrite only the part of the table their keys fall into.

    ``key`` lists columns or SQL expressions over them. A hash of them
    deals the rows to ``buckets`` parts. A commit reads and writes the parts that its keys fall
    into, and the new version of the table shares all others with the one before. Rows with a NULL key part match
    nothing; each commit adds them as a part of their own, which is never rewritten.

    The table's columns may change with the loads, by the policy ``schema_changes``.
    """

    warehouse: Warehouse
    table: str
    key: Sequence[str]
    order_column: str
    buckets: int = 32
    schema_changes: str = "append_new_columns"

    BUCKET = "_bucket"
    PROGRESS = "applied_through"

    def _placed(self, rows: DataFrame, loose: str) -> DataFrame:
        """``rows`` with their key parts and bucket."""
        parts = {name: F.expr(k) for name, k in zip(self._names(), self.key, strict=True)}
        known = F.forall(F.array(*[F.col(n).isNotNull() for n in parts]), lambda here: here)
        bucket = F.when(known, F.pmod(F.xxhash64(*parts), F.lit(self.buckets)).cast("string")).otherwise(loose)
        return rows.withColumns(parts).withColumn(self.BUCKET, bucket)

    def _names(self) -> list[str]:
        return [f"_key_{i}" for i in range(len(self.key))]

    def run(self, loads: DataFrame) -> DataFrame:
        """Apply, in one commit, all loads after the last applied one, each by delete+insert in increasing order."""
        wh = self.warehouse
        done = wh.properties(self.table).get(self.PROGRESS)
        if done is not None:
            loads = loads.where(F.col(self.order_column) > F.lit(done).cast(loads.schema[self.order_column].dataType))
        touched, last = self._placed(loads, "").agg(F.collect_set(self.BUCKET), F.max(self.order_column)).first()
        stored = None
        if done is not None:
            if last is None:
                return wh.read(self.table)
            stored = (wh.read(wh.physical_table(self.table)).where(F.col(self.BUCKET).isin(touched))
                      .select(*wh.read(self.table).columns))
        stored, rows = align(stored, loads, self.schema_changes)
        target = None if stored is None else self._placed(stored, "")
        merged = fold_delete_insert(target, self._placed(rows, f"loose {last}"), self._names(), self.order_column)
        merged = merged.drop(*self._names())
        parts = {b: f for b, f in wh.parts(self.table, self.BUCKET).items() if b not in touched}
        parts |= wh.write_parts(self.table, merged, self.BUCKET)
        return wh.publish_parts(self.table, merged.schema, self.BUCKET, parts, {} if last is None else {self.PROGRESS: last})


def _next_start(start: dt.datetime, grain: str) -> dt.datetime:
    if grain == "month":
        return (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return start + dt.timedelta(**{f"{grain}s": 1})


def window_starts(first: dt.datetime, end: dt.datetime, grain: str) -> list[dt.datetime]:
    """The starts of all hours, days or months from ``first`` until before ``end``."""
    starts = []
    while first < end:
        starts.append(first)
        first = _next_start(first, grain)
    return starts


@dataclass
class WindowLoad:
    """Rebuilds event-time windows of a table that is stored by date.

    ``model`` maps the source rows of some windows to the table's rows; it
    must be row-wise in the event time so that one job can serve many
    windows.  Windows are hours, days or months (``grain``).

    A run replaces the rows of its windows. With ``replaces``, a condition on
    the table's rows, it replaces only those that meet it. All other rows of the dates it touches are carried over.
    ``stored_time`` is the table's time column, by default ``event_time``.
    """

    warehouse: Warehouse
    table: str
    model: Callable[[DataFrame], DataFrame]
    event_time: str
    partition_column: str
    grain: str = "day"
    replaces: str | None = None
    stored_time: str | None = None

    def _within(self, column: str, starts: Sequence[dt.datetime]) -> Column:
        """Whether a time lies in the windows; adjoining ones are one range."""
        ranges: list[list[dt.datetime]] = []
        for start in starts:
            if ranges and ranges[-1][1] == start:
                ranges[-1][1] = _next_start(start, self.grain)
            else:
                ranges.append([start, _next_start(start, self.grain)])
        inside = F.lit(False)
        for start, end in ranges:
            inside = inside | ((F.col(column) >= naive_ts(start)) & (F.col(column) < naive_ts(end)))
        return inside

    def run(self, source: DataFrame, windows: Sequence[dt.date],
            received_before: Column | dt.datetime | None = None, received_column: str | None = None) -> None:
        """One run: replace the windows that start at the listed times with the model's rows.

        ``received_before`` limits the source to rows that had arrived by the
        run (a timestamp, or a Column computed per row for catch-up runs).
        """
        if not windows:
            return
        starts = sorted({w if isinstance(w, dt.datetime) else dt.datetime.combine(w, dt.time()) for w in windows})
        days = sorted({d.date() for s in starts for d in window_starts(s, _next_start(s, self.grain), "day")})
        rows = source.where(self._within(self.event_time, starts))
        if received_before is not None:
            bound = received_before if isinstance(received_before, Column) else naive_ts(received_before)
            rows = rows.where(F.col(received_column) < bound)
        out = self.model(rows).where(F.col(self.partition_column).isin(*days))
        wh = self.warehouse
        wh.create_partitioned(self.table, out.schema, [self.partition_column])
        if self.replaces is not None or self.grain == "hour":
            chosen = F.coalesce(F.expr(self.replaces or "true"), F.lit(False))
            stored = wh.read(self.table).where(F.col(self.partition_column).isin(*days))
            old = chosen & F.coalesce(self._within(self.stored_time or self.event_time, starts), F.lit(False))
            out = stored.where(~old).unionByName(out.where(chosen))
        wh.replace_partitions(self.table, out, self.partition_column, days)


@dataclass
class NewRowsLoad:
    """Copies rows newer than the stored high-water mark, one partition per run.

    Each run stores its rows as the partition of its run time, and the
    high-water mark is taken from earlier runs only.  Rerunning a run — for
    example after a crash during its commit — therefore replaces its own
    partition with the same rows instead of skipping or doubling them.
    """

    warehouse: Warehouse
    table: str
    column: str

    RUN_COLUMN = "_run_at"

    def run(self, source: DataFrame, as_of: dt.datetime) -> DataFrame:
        wh = self.warehouse
        run_value = as_of.strftime("%Y-%m-%d %H:%M:%S")
        earlier = None
        if wh.exists(self.table):
            earlier = wh.read(self.table).where(F.col(self.RUN_COLUMN) < F.lit(run_value))
        rows = new_rows_since(source, earlier, self.column, as_of).withColumn(self.RUN_COLUMN, F.lit(run_value))
        if not wh.exists(self.table):
            wh.create_partitioned(self.table, rows.schema, [self.RUN_COLUMN])
        wh.replace_partitions(self.table, rows, self.RUN_COLUMN, [run_value])
        return self.read(source.columns)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        stored = self.warehouse.read(self.table)
        return stored.select(*(columns or [c for c in stored.columns if c != self.RUN_COLUMN]))


@dataclass
class SnapshotLoad:
    """The nightly snapshot job over a stored history table.

    Each run reads the stored history, refuses a target that lacks the
    history columns (before writing anything), applies one snapshot of the
    source and publishes the new version together with the run time.  A run
    at or before the recorded run time is skipped, so a rerun changes
    nothing.  A backlog of runs from an empty table is built in one plan
    with :func:`tidemark.operators.history.replay` instead.

    The history is stored bucketed by the key, so each night's one full outer
    join reads and writes it bucket by bucket and only the source is
    shuffled.  A column that the source gains is added to the history; one that it loses stays.
    """

    warehouse: Warehouse
    table: str
    spec: "SnapshotSpec"
    buckets: int | None = None

    LAST_RUN = "last_run"

    def last_run(self) -> dt.datetime | None:
        value = self.warehouse.properties(self.table).get(self.LAST_RUN)
        return dt.datetime.fromisoformat(value) if value else None

    def run(self, source: DataFrame, as_of: dt.datetime) -> DataFrame:
        from tidemark.operators.history import check_history_columns, snapshot
        wh = self.warehouse
        done = self.last_run()
        if done is not None and as_of <= done:
            return wh.read(self.table)
        history = wh.read(self.table) if wh.exists(self.table) else None
        if history is not None:
            check_history_columns(history, self.spec)
        result = snapshot(history, source, self.spec, as_of)
        return self.store(result, as_of, clustered=history is not None)

    def store(self, history: DataFrame, as_of: dt.datetime, clustered: bool = False) -> DataFrame:
        """Publish a history as the state after the run at ``as_of``; ``clustered`` says that its rows lie by bucket."""
        return self.warehouse.publish(self.table, history, bucket_by=list(self.spec.key), buckets=self.buckets,
                                      clustered=clustered, properties={self.LAST_RUN: as_of.isoformat(sep=" ")})

    def catch_up(self, observations: DataFrame, columns: Sequence[str], as_of: dt.datetime) -> DataFrame:
        """Apply the runs after the last one, up to ``as_of``, in one plan.

        ``observations`` is what those runs saw (see :func:`tidemark.operators.history.daily_observations`)
        and ``columns`` are the source's columns.
        """
        from tidemark.operators.history import extend_history
        done, stored = self.last_run(), self.warehouse.read(self.table)
        if done >= as_of:
            return stored
        seen = observations.where((F.col("_run_at") > naive_ts(done)) & (F.col("_run_at") <= naive_ts(as_of)))
        return self.store(extend_history(stored, seen, self.spec, columns), as_of)
