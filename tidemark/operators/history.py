"""Type-2 history (snapshots) of a keyed source.

A history row is a version of one key: the source columns plus a version
id, an update stamp and the interval ``[valid_from, valid_to)``; an open
version has ``valid_to`` NULL (or the configured sentinel).  Two ways to
build history:

* :func:`snapshot` runs once against the current source (the nightly job):
  one full outer join of the history with the source, in which only *open* versions
  meet their key, yields all rows of the new history.  :func:`snapshot_changes` lists just
  the versions that a run closes and opens.
* :func:`replay` builds the history that a series of runs would leave, in
  one plan, from *observations*: at most one row per key and run holding
  the source state seen by that run (present with its values, or absent).
  Consecutive runs that see the same state need no observation.  Because a
  key has at most one observation per run, no key can grow beyond the
  number of runs, however hot it is in the raw feed.

Strategies: ``timestamp`` (a version opens when the source's updated-at
moves past the open version's start) and ``check`` (a version opens when a
checked column differs, NULL equal to NULL, stamped with the run time).
Hard deletes: ``ignore`` (absent keys stay open), ``invalidate`` (the open
version closes at the run time) or ``new_record`` (it closes and a
tombstone version with the last known values opens; a returning key closes
its tombstone at ``greatest(updated_at, tombstone start)`` and reopens).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.dates import naive_ts
from tidemark.functions.hashing import HASH_TIME_FORMAT


class SnapshotError(ValueError):
    """The source or the stored history cannot be snapshotted."""


@dataclass(frozen=True)
class HistoryNames:
    """Names of the history columns."""

    scd_id: str = "scd_id"
    updated_at: str = "row_updated_at"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_deleted: str = "is_deleted"

    def all(self, with_deleted: bool) -> list[str]:
        cols = [self.scd_id, self.updated_at, self.valid_from, self.valid_to]
        return cols + ([self.is_deleted] if with_deleted else [])


@dataclass(frozen=True)
class SnapshotSpec:
    key: tuple[str, ...]
    strategy: str = "timestamp"
    updated_at: str = "updated_at"
    check_cols: tuple[str, ...] | None = None
    hard_deletes: str = "ignore"
    names: HistoryNames = field(default_factory=HistoryNames)
    valid_to_current: dt.datetime | None = None

    def __post_init__(self):
        if self.strategy not in ("timestamp", "check"):
            raise SnapshotError(f"unknown strategy {self.strategy!r}")
        if self.hard_deletes not in ("ignore", "invalidate", "new_record"):
            raise SnapshotError(f"unknown hard delete mode {self.hard_deletes!r}")
        if not self.key:
            raise SnapshotError("a snapshot needs a unique key")

    @property
    def tombstones(self) -> bool:
        return self.hard_deletes == "new_record"

    def checked(self, columns: Sequence[str]) -> list[str]:
        return list(self.check_cols) if self.check_cols else list(columns)


# -- shared pieces -------------------------------------------------------------
def version_id(parts: Sequence[Column], start: Column) -> Column:
    """MD5 of the parts and the version start joined by '|' (times with six decimals)."""
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    texts.append(F.coalesce(F.date_format(start, HASH_TIME_FORMAT), F.lit("")))
    return F.md5(F.concat_ws("|", *texts))


def is_open(spec: SnapshotSpec) -> Column:
    valid_to = F.col(spec.names.valid_to)
    if spec.valid_to_current is None:
        return valid_to.isNull()
    return valid_to.isNull() | (valid_to == naive_ts(spec.valid_to_current))


def _open_end(spec: SnapshotSpec, value: Column) -> Column:
    if spec.valid_to_current is None:
        return value
    return F.coalesce(value, naive_ts(spec.valid_to_current))


def _none_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_null_keys(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows whose key has no NULL part (the others are rejected)."""
    return source.where(_none_null(key))


def validate_source(source: DataFrame, key: Sequence[str]) -> None:
    """Refuse a source with a NULL key part or a repeated key (one small aggregate)."""
    bad = (source.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
           .where(~_none_null(key) | (F.col("n") > 1)).limit(1).collect())
    if bad:
        raise SnapshotError(f"snapshot source has a NULL or repeated key: {bad[0].asDict()}")


def check_history_columns(history: DataFrame, spec: SnapshotSpec) -> None:
    """Refuse a stored history that lacks any history column."""
    needed = spec.names.all(spec.tombstones)
    missing = [c for c in needed if c not in history.columns]
    if missing:
        raise SnapshotError(f"stored history lacks the history columns {missing}")


# -- single runs ---------------------------------------------------------------
def initial_snapshot(source: DataFrame, spec: SnapshotSpec, as_of: dt.datetime) -> DataFrame:
    """First run: every source row opens one version."""
    n = spec.names
    start = F.col(spec.updated_at) if spec.strategy == "timestamp" else naive_ts(as_of)
    out = source.select(
        *source.columns,
        version_id([F.col(k) for k in spec.key], start).alias(n.scd_id),
        start.alias(n.updated_at), start.alias(n.valid_from),
        _open_end(spec, F.lit(None).cast("timestamp_ntz")).alias(n.valid_to))
    if spec.tombstones:
        out = out.withColumn(n.is_deleted, F.lit(False))
    return out


@dataclass(frozen=True)
class _Matched:
    """Versions (columns ``o__...``) beside the source rows (``s__...``) of their key, and what becomes of each.

    Only open versions meet a source row.  ``opens``: the source row starts a version at ``start``;
    ``closes``: the open version ends there; ``leaves``: it ends as its key is gone; ``tombstone``: a tombstone follows it.
    """

    rows: DataFrame
    opens: Column
    closes: Column
    leaves: Column
    tombstone: Column
    was_tombstone: Column
    start: Column

    def old(self, column: str) -> Column:
        return F.col(f"o__{column}") if f"o__{column}" in self.rows.columns else F.lit(None)

    def new(self, column: str) -> Column:
        return F.col(f"s__{column}") if f"s__{column}" in self.rows.columns else F.lit(None)

    def tombstone_id(self, spec: SnapshotSpec, now: Column) -> Column:
        return F.md5(F.concat_ws("|", self.old(spec.names.scd_id), F.date_format(now, HASH_TIME_FORMAT)))


def _matched(history: DataFrame, source: DataFrame, spec: SnapshotSpec, now: Column) -> _Matched:
    check_history_columns(history, spec)
    n = spec.names
    o = history.select(*[F.col(c).alias(f"o__{c}") for c in history.columns], is_open(spec).alias("o__open"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns])
    cond = F.col("o__open")
    for k in spec.key:
        cond = cond & (F.col(f"s__{k}") == F.col(f"o__{k}"))
    rows = o.join(s, cond, "full_outer")
    here, known = F.col(f"s__{spec.key[0]}").isNotNull(), F.coalesce("o__open", F.lit(False))
    dead = F.coalesce(F.col(f"o__{n.is_deleted}"), F.lit(False)) if spec.tombstones else F.lit(False)
    live = known & ~dead
    if spec.strategy == "timestamp":
        at = F.col(f"s__{spec.updated_at}")
        changed = at > F.col(f"o__{n.valid_from}")
    else:
        at, changed = now, F.lit(False)
        for c in spec.checked(source.columns):
            old = F.col(f"o__{c}") if c in history.columns else F.lit(None)
            changed = changed | ~F.col(f"s__{c}").eqNullSafe(old)
    ends = here & known & ((live & changed) | dead)
    leaves = ~here & live & F.lit(spec.hard_deletes != "ignore")
    return _Matched(rows, ends | (here & ~known), ends, leaves, leaves & F.lit(spec.tombstones), dead,
                    F.when(dead, F.greatest(at, F.col(f"o__{n.valid_from}"))).otherwise(at))


def snapshot_changes(history: DataFrame, source: DataFrame, spec: SnapshotSpec, as_of: dt.datetime) -> DataFrame:
    """The change set of one run.

    Rows: ``update`` (close an open version because the key changed or
    returned), ``delete`` (close it because the key left the source) and
    ``insert`` (a new version, live or tombstone).  Each carries the key,
    the version id, ``valid_from``/``valid_to``, the deleted flag and, for
    inserts, the version's source columns.
    """
    check_history_columns(history, spec)
    n, now, key = spec.names, naive_ts(as_of), list(spec.key)
    m = _matched(history.where(is_open(spec)), source, spec, now)
    rest = [c for c in source.columns if c not in key]
    old, new = (F.struct(*[side(c).alias(c) for c in rest]) for side in (m.old, m.new))

    def change(kind: str, version: Column, start: Column, end: Column, deleted: Column, values: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), version.alias("scd_id"), start.alias("valid_from"),
                        end.alias("valid_to"), deleted.alias("is_deleted"), values.alias("v"))

    never, no = F.lit(None).cast("timestamp_ntz"), F.lit(False)
    rows = F.array(
        F.when(m.opens, change("insert", version_id([m.new(k) for k in key], m.start), m.start, never, no, new)),
        F.when(m.closes, change("update", m.old(n.scd_id), m.old(n.valid_from), m.start, m.was_tombstone, old)),
        F.when(m.leaves, change("delete", m.old(n.scd_id), m.old(n.valid_from), now, no, old)),
        F.when(m.tombstone, change("insert", m.tombstone_id(spec, now), now, never, F.lit(True), old)))
    exploded = m.rows.select(*[F.coalesce(m.new(k), m.old(k)).alias(k) for k in key],
                             F.explode(F.array_compact(rows)).alias("c"))
    return exploded.select("c.change_type", *key, "c.scd_id", "c.valid_from", "c.valid_to", "c.is_deleted",
                           *[F.col(f"c.v.{c}").alias(c) for c in rest])


def merged_history(history: DataFrame, source: DataFrame, spec: SnapshotSpec, as_of: dt.datetime) -> DataFrame:
    """The whole history after one run, from one join.

    Columns that the source gained follow the history columns' order last and are NULL in
    older versions. Columns that it lost stay, and are NULL in versions that open now.
    """
    n, now = spec.names, naive_ts(as_of)
    m = _matched(history, source, spec, now)
    types = {f.name: f.dataType for f in [*source.schema, *history.schema]}
    own = n.all(spec.tombstones)
    values = [c for c in dict.fromkeys([*history.columns, *source.columns]) if c not in own]

    def version(side: Callable[[str], Column], number: Column, stamp: Column, start: Column, end: Column, deleted: Column) -> Column:
        kept = {**{c: side(c) for c in values}, n.scd_id: number, n.updated_at: stamp, n.valid_from: start, n.valid_to: end}
        if spec.tombstones:
            kept[n.is_deleted] = deleted
        return F.struct(*[kept[c].cast(types[c]).alias(c) for c in [*values, *own]])

    end = F.when(m.closes, m.start).when(m.leaves, now).otherwise(m.old(n.valid_to))
    never = _open_end(spec, F.lit(None).cast("timestamp_ntz"))
    rows = F.array(
        F.when(m.old(n.scd_id).isNotNull(), version(m.old, m.old(n.scd_id), m.old(n.updated_at), m.old(n.valid_from), end,
                                                    m.old(n.is_deleted))),
        F.when(m.opens, version(m.new, version_id([m.new(k) for k in spec.key], m.start), m.start, m.start, never, F.lit(False))),
        F.when(m.tombstone, version(m.old, m.tombstone_id(spec, now), now, now, never, F.lit(True))))
    order = [c for c in history.columns if c in own or c in values] + [c for c in values if c not in history.columns]
    keyed = m.rows.select(*[F.coalesce(m.old(k), m.new(k)).alias(k) for k in spec.key], F.array_compact(rows).alias("_rows"))
    return keyed.select(*spec.key, F.explode("_rows").alias("_row")).select(
        *[F.col(c) if c in spec.key else F.col(f"_row.{c}").alias(c) for c in order])


def snapshot(history: DataFrame | None, source: DataFrame, spec: SnapshotSpec, as_of: dt.datetime,
             validate: bool = True) -> DataFrame:
    """One snapshot run; the first run (no history) opens every source row."""
    if validate:
        validate_source(source, spec.key)
    if history is None:
        return initial_snapshot(source, spec, as_of)
    return merged_history(history, source, spec, as_of)


# -- replay of many runs -----------------------------------------------------------
def daily_observations(feed: DataFrame, key: Sequence[str], time_column: str, order_by: Sequence[str],
                       present: Column, first_run: dt.datetime, last_run: dt.datetime,
                       columns: Sequence[str]) -> DataFrame:
    """Observations of daily runs at midnight from a change feed.

    A run at midnight ``R`` sees, per key, the latest change (by
    ``order_by``) with ``time_column < R``.  Each change is first seen by the
    run at the midnight after it (runs before ``first_run`` fold into it);
    per key and run only the latest change matters.  The result has the key,
    ``_run_at``, ``_present`` and ``columns``.
    """
    run_at = F.greatest(F.date_add(F.to_date(F.col(time_column)), 1).cast("timestamp_ntz"),
                        naive_ts(first_run))
    rest = [c for c in columns if c not in key]
    staged = (feed.select(*key, *[c for c in set(rest) | set(order_by) if c not in key],
                          present.alias("_present"), run_at.alias("_run_at"))
              .where(F.col("_run_at") <= naive_ts(last_run)))
    latest = staged.groupBy(*key, "_run_at").agg(
        F.max_by(F.struct("_present", *rest), F.struct(*order_by)).alias("_s"))
    return latest.select(*key, "_run_at", F.col("_s._present").alias("_present"),
                         *[F.col(f"_s.{c}").alias(c) for c in rest])


def replay(observations: DataFrame, spec: SnapshotSpec, columns: Sequence[str]) -> DataFrame:
    """The history left by the observed runs, built with window functions.

    ``columns`` are the source columns a version copies (key included).  A
    key's observations are split into segments at its absences; within a
    segment the strategy decides which observations open versions, and a
    segment that ends in an absence closes (and, with tombstones, leaves a
    tombstone until the next segment starts).  Every step is a window over
    the key, so the plan shuffles the observations once.
    """
    n = spec.names
    key = list(spec.key)
    values = [c for c in columns if c not in key]
    obs = observations if spec.hard_deletes != "ignore" else observations.where(F.col("_present"))
    by_key = Window.partitionBy(*key).orderBy("_run_at")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    absent = ~F.col("_present")
    obs = obs.withColumn("_seg", F.coalesce(F.sum(F.when(absent, 1).otherwise(0)).over(before), F.lit(0)))
    whole_seg = Window.partitionBy(*key, "_seg")
    # The absence that ends a segment carries that segment's number.
    obs = (obs.withColumn("_end_at", F.max(F.when(absent, F.col("_run_at"))).over(whole_seg))
           .withColumn("_seg_live", F.max(F.col("_present").cast("int")).over(whole_seg) == 1))
    if spec.tombstones:
        tomb_at = F.when(absent & F.col("_seg_live"), F.col("_run_at"))
        obs = obs.withColumn("_prior_tomb", F.last(tomb_at, ignorenulls=True).over(before))
    else:
        obs = obs.withColumn("_prior_tomb", F.lit(None).cast("timestamp_ntz"))

    rows = obs.where(F.col("_present"))
    in_seg = Window.partitionBy(*key, "_seg").orderBy("_run_at")
    rows = rows.withColumn("_pos", F.row_number().over(in_seg))
    first = F.col("_pos") == 1
    if spec.strategy == "timestamp":
        u = F.col(spec.updated_at)
        t_first = F.when(F.col("_prior_tomb").isNotNull(), F.greatest(u, F.col("_prior_tomb"))).otherwise(u)
        rows = rows.withColumn("_eff", F.when(first, t_first).otherwise(u))
        # The open version's start is the largest start so far; a version
        # whose start is NULL never compares greater, so nothing follows it.
        prev_max = F.max("_eff").over(in_seg.rowsBetween(Window.unboundedPreceding, -1))
        stuck = F.first("_eff").over(in_seg).isNull()
        rows = rows.withColumn("_opens", first | (~stuck & (u > prev_max))).withColumn("_vf", F.col("_eff"))
    else:
        same = F.lit(True)
        for c in spec.checked(values):
            same = same & F.col(c).eqNullSafe(F.lag(c).over(in_seg))
        run = F.col("_run_at")
        vf = F.when(first & F.col("_prior_tomb").isNotNull(), F.greatest(run, F.col("_prior_tomb"))).otherwise(run)
        rows = rows.withColumn("_opens", first | ~same).withColumn("_vf", vf)

    versions = rows.where(F.col("_opens"))
    next_vf = F.lead("_vf").over(in_seg)
    versions = (versions.withColumn("_is_last", next_vf.isNull())
                .withColumn("_vt", F.coalesce(next_vf, F.col("_end_at")))
                .withColumn("_id", version_id([F.col(k) for k in key], F.col("_vf"))))
    ordered = list(columns)
    live = versions.select(
        *ordered, F.col("_id").alias(n.scd_id), F.col("_vf").alias(n.updated_at),
        F.col("_vf").alias(n.valid_from), _open_end(spec, F.col("_vt")).alias(n.valid_to),
        *([F.lit(False).alias(n.is_deleted)] if spec.tombstones else []))
    if not spec.tombstones:
        return live

    # Runs are strictly ordered across segments, so the version after a
    # segment's last one is the first version of the next segment with rows.
    # Each version yields itself and, when it ends its segment in a deletion,
    # its tombstone: one pass, no union of two recomputed branches.
    versions = versions.withColumn("_next_start", F.lead("_vf").over(by_key))
    vals = [F.col(c).alias(c) for c in ordered]
    live_row = F.struct(*vals, F.col("_id").alias("_sid"), F.col("_vf").alias("_from"),
                        _open_end(spec, F.col("_vt")).alias("_to"), F.lit(False).alias("_del"))
    tomb_row = F.struct(*vals,
                        F.md5(F.concat_ws("|", F.col("_id"), F.date_format("_end_at", HASH_TIME_FORMAT))).alias("_sid"),
                        F.col("_end_at").alias("_from"), _open_end(spec, F.col("_next_start")).alias("_to"),
                        F.lit(True).alias("_del"))
    both = F.array(live_row, F.when(F.col("_is_last") & F.col("_end_at").isNotNull(), tomb_row))
    out = versions.select(F.explode(F.filter(both, lambda r: r.isNotNull())).alias("_r"))
    return out.select(*[F.col(f"_r.{c}").alias(c) for c in ordered],
                      F.col("_r._sid").alias(n.scd_id), F.col("_r._from").alias(n.updated_at),
                      F.col("_r._from").alias(n.valid_from), F.col("_r._to").alias(n.valid_to),
                      F.col("_r._del").alias(n.is_deleted))


def extend_history(history: DataFrame, observations: DataFrame, spec: SnapshotSpec, columns: Sequence[str]) -> DataFrame:
    """The history after more runs, in one plan, from what these saw of the source (see :func:`daily_observations`).

    Open versions take part as if an earlier run had seen them.  ``columns`` are the
    source's columns; the history's further ones stay, and are NULL in new versions.
    Histories with tombstones are not supported.
    """
    if spec.tombstones:
        raise SnapshotError("a history with tombstones is extended run by run")
    n, rest = spec.names, [c for c in history.columns if c not in columns and c not in spec.names.all(False)]
    seen = observations.select("*", *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in rest])
    open_rows = history.where(is_open(spec))
    first = F.col(n.valid_from) if spec.strategy == "check" else naive_ts(dt.datetime(1000, 1, 1))
    before = open_rows.select(*[F.col(c) for c in [*columns, *rest]], F.lit(True).alias("_present"), first.alias("_run_at"))
    if spec.strategy == "check":
        spec = replace(spec, check_cols=tuple(c for c in spec.checked(columns) if c not in spec.key))
    extended = replay(seen.unionByName(before), spec, [*columns, *rest])
    return history.where(~is_open(spec)).unionByName(extended)


def as_of_join(facts: DataFrame, history: DataFrame, key: Sequence[str], fact_time: str,
               spec: SnapshotSpec, columns: Sequence[str]) -> DataFrame:
    """Each fact with the history version valid at its time (left join).

    Versions are matched on the key and ``valid_from <= time < valid_to``
    (an open end counts as unbounded).  The join is an equi-join on the key
    with the interval as a residual condition; a key has few versions, so a
    hot key's facts are split by adaptive skew handling rather than
    multiplied.  Facts with a NULL key or time skip the join.
    """
    n = spec.names
    key = list(key)
    versions = history.select(*[F.col(k).alias(f"_v_{k}") for k in key],
                              F.col(n.valid_from).alias("_v_from"), F.col(n.valid_to).alias("_v_to"),
                              *[F.col(c).alias(c) for c in columns])
    if spec.valid_to_current is not None:
        versions = versions.withColumn("_v_to", F.when(F.col("_v_to") != naive_ts(spec.valid_to_current),
                                                       F.col("_v_to")))
    ready = facts.where(_none_null([*key, fact_time]))
    cond = F.lit(True)
    for k in key:
        cond = cond & (F.col(k) == F.col(f"_v_{k}"))
    cond = cond & (F.col("_v_from") <= F.col(fact_time)) & (
        F.col("_v_to").isNull() | (F.col(fact_time) < F.col("_v_to")))
    joined = ready.join(versions, cond, "left").drop(*[f"_v_{k}" for k in key], "_v_from", "_v_to")
    rest = facts.where(~_none_null([*key, fact_time])).select(
        *facts.columns, *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in columns])
    return joined.unionByName(rest)


def keyed_observations(observations: DataFrame, entity_key: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Observations of an entity feed restated for a history key that includes other columns.

    With a key such as ``(shopper_id, gender)`` a key also becomes absent
    when its entity moves to another key value, not only when the entity is
    deleted.  Each observation is kept for its own key (when no key part is
    NULL; such source rows are rejected), and an absence of the entity's
    previous key is added whenever the entity is absent or has changed key.
    Absences of a key that is already absent change nothing, so the result
    feeds :func:`replay` in every delete mode.
    """
    entity_key, key = list(entity_key), list(key)
    extra = [k for k in key if k not in entity_key]
    by_entity = Window.partitionBy(*entity_key).orderBy("_run_at").rowsBetween(Window.unboundedPreceding, -1)
    this_key = F.struct(*[F.col(k) for k in extra])
    usable = F.col("_present") & _none_null(extra)
    prev_key = F.last(F.when(usable, this_key), ignorenulls=True).over(by_entity)
    obs = observations.withColumn("_prev_key", prev_key)
    moved = F.col("_prev_key").isNotNull() & (~usable | ~(this_key == F.col("_prev_key")))
    others = [c for c in observations.columns if c not in (*key, "_run_at", "_present")]
    kept = obs.where(usable).select(*observations.columns)
    left = obs.where(moved).select(
        *[F.col(k) for k in entity_key], *[F.col("_prev_key")[k].alias(k) for k in extra], "_run_at",
        F.lit(False).alias("_present"), *[F.lit(None).cast(observations.schema[c].dataType).alias(c) for c in others])
    return kept.unionByName(left.select(*observations.columns))
