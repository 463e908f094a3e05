"""History jobs over the shopper change feed and the order loads; each takes ``(spark, folder)``.

The shopper snapshots run at every midnight from 2024-01-02 to 2024-07-01.
The source seen by a run at ``R`` is, per shopper, the latest change (by
``changed_at``, then ``change_id``) committed before ``R``; a shopper whose
latest change is a delete is absent.  The jobs build the history left by
all those runs in one plan (:func:`tidemark.operators.history.replay`) and
store it; :func:`shopper_source_at` gives a single run's source for the
nightly job (:func:`tidemark.operators.history.snapshot`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.dates import naive_ts
from tidemark.functions.text import clean_token
from tidemark.operators.history import (HistoryNames, SnapshotError, SnapshotSpec, check_history_columns,
                                        daily_observations, initial_snapshot, keyed_observations, replay,
                                        snapshot_changes,
                                        validate_source)
from tidemark.operators.runs import SnapshotLoad
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import ShopSources, read_table

SHOPPER_COLUMNS = ["shopper_id", "first_name", "last_name", "email", "gender", "ip_address", "updated_at"]
FIRST_RUN = dt.datetime(2024, 1, 2)
LAST_RUN = dt.datetime(2024, 7, 1)
OPEN_END = dt.datetime(2099, 12, 31)
HISTORY_TABLE = "shopper_history"


def shopper_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed as delivered.

    Repeated deliveries are exact copies (same ``change_id``), and every use
    picks the latest change per key with ``max_by`` over ``(changed_at,
    change_id)``, where copies tie and are interchangeable; so no separate
    deduplication shuffle is needed.
    """
    return ShopSources(spark, folder).shopper_changes


def shopper_source_at(changes: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The shopper source as a run at ``run_at`` sees it (deleted shoppers absent)."""
    before = changes.where(F.col("changed_at") < naive_ts(run_at))
    latest = before.groupBy("shopper_id").agg(
        F.max_by(F.struct("op", *SHOPPER_COLUMNS[1:]), F.struct("changed_at", "change_id")).alias("_s"))
    return (latest.where(F.col("_s.op") != "delete")
            .select("shopper_id", *[F.col(f"_s.{c}").alias(c) for c in SHOPPER_COLUMNS[1:]]))


def shopper_observations(changes: DataFrame, key=("shopper_id",), first_run: dt.datetime = FIRST_RUN,
                         last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """What each daily run sees of each shopper that changed since the previous run."""
    return daily_observations(changes, list(key), "changed_at", ["changed_at", "change_id"],
                              F.col("op") != "delete", first_run, last_run, SHOPPER_COLUMNS)


def shopper_history(spark: SparkSession, folder: str, spec: SnapshotSpec, last_run: dt.datetime = LAST_RUN,
                    observations: DataFrame | None = None) -> DataFrame:
    obs = observations if observations is not None else shopper_observations(
        shopper_changes(spark, folder), last_run=last_run)
    return replay(obs, spec, SHOPPER_COLUMNS)


def _store(spark: SparkSession, history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    wh = Warehouse(spark)
    stored = wh.publish(HISTORY_TABLE, history)
    check_history_columns(stored, spec)
    return stored


TIMESTAMP = SnapshotSpec(key=("shopper_id",))


def scd2_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history, timestamp strategy; deleted shoppers stay open."""
    return _store(spark, shopper_history(spark, folder, TIMESTAMP), TIMESTAMP)


def scd2_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The first snapshot at 2024-04-01: one open version per present shopper."""
    run_at = dt.datetime(2024, 4, 1)
    source = shopper_source_at(shopper_changes(spark, folder), run_at)
    validate_source(source, TIMESTAMP.key)
    return _store(spark, initial_snapshot(source, TIMESTAMP, run_at), TIMESTAMP)


CHECK_ALL = SnapshotSpec(key=("shopper_id",), strategy="check")


def scd2_check_all(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history where a change in any column opens a version at the run time."""
    return _store(spark, shopper_history(spark, folder, CHECK_ALL), CHECK_ALL)


INVALIDATE = SnapshotSpec(key=("shopper_id",), hard_deletes="invalidate")


def scd2_invalidate_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history that closes a deleted shopper's open version at the run time."""
    return _store(spark, shopper_history(spark, folder, INVALIDATE), INVALIDATE)


TOMBSTONES = SnapshotSpec(key=("shopper_id",), hard_deletes="new_record")


def scd2_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history with a tombstone version per deletion; returning shoppers reopen."""
    return _store(spark, shopper_history(spark, folder, TOMBSTONES), TOMBSTONES)


def scd2_revive(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of shoppers who were deleted and came back (a closed tombstone)."""
    history = scd2_tombstones(spark, folder)
    revived = history.where(F.col("is_deleted") & F.col("valid_to").isNotNull()).select("shopper_id")
    return history.join(revived.distinct(), "shopper_id", "left_semi")


SENTINEL = SnapshotSpec(key=("shopper_id",), valid_to_current=OPEN_END)


def scd2_valid_to_current(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history whose open versions end at 2099-12-31 instead of NULL."""
    return _store(spark, shopper_history(spark, folder, SENTINEL), SENTINEL)


COMPOSITE = SnapshotSpec(key=("shopper_id", "gender"))


def scd2_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history keyed on (shopper_id, gender); sources with a NULL part are rejected."""
    obs = keyed_observations(shopper_observations(shopper_changes(spark, folder)), ["shopper_id"], COMPOSITE.key)
    return _store(spark, replay(obs, COMPOSITE, SHOPPER_COLUMNS), COMPOSITE)


META = SnapshotSpec(key=("shopper_id",), names=HistoryNames(
    scd_id="version_id", updated_at="version_updated_at", valid_from="effective_from", valid_to="effective_to"))


def scd2_meta_names(spark: SparkSession, folder: str, existing: DataFrame | None = None) -> DataFrame:
    """Shopper history with renamed history columns; a target lacking them is refused."""
    if existing is not None:
        check_history_columns(existing, META)
    return _store(spark, shopper_history(spark, folder, META), META)


SOURCE_CHANGED_AT = dt.datetime(2024, 4, 1)


def history_across_a_change(spark: SparkSession, folder: str, before: list[str], after: list[str],
                            changed_at: dt.datetime = SOURCE_CHANGED_AT) -> DataFrame:
    """Shopper history whose source has the columns ``before`` until the run at ``changed_at`` sees ``after``.

    The runs before that are built in one plan and stored. The first run after
    the change is a nightly one on the stored table, and the remaining runs are caught up on what it left.
    """
    changes = shopper_changes(spark, folder)
    load = SnapshotLoad(Warehouse(spark), HISTORY_TABLE, TIMESTAMP)
    earlier = changed_at - dt.timedelta(days=1)
    load.store(replay(shopper_observations(changes, last_run=earlier), TIMESTAMP, before), earlier)
    load.run(shopper_source_at(changes, changed_at).select(*after), changed_at)
    lost = [c for c in before if c not in after]
    stored = load.catch_up(shopper_observations(changes).drop(*lost), after, LAST_RUN)
    return stored.select(*SHOPPER_COLUMNS, *TIMESTAMP.names.all(False))


WITHOUT_ADDRESS = [c for c in SHOPPER_COLUMNS if c != "ip_address"]


def scd2_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history whose source gains ip_address from the 2024-04-01 run on."""
    return history_across_a_change(spark, folder, WITHOUT_ADDRESS, SHOPPER_COLUMNS)


def scd2_removed_column(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper history whose source loses ip_address from the 2024-04-01 run on; stored values stay."""
    return history_across_a_change(spark, folder, SHOPPER_COLUMNS, WITHOUT_ADDRESS)


CHANGE_SET_RUN = dt.datetime(2024, 4, 1)


def scd2_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """The change set of the 2024-04-01 run against the history after 2024-03-31."""
    changes = shopper_changes(spark, folder)
    history = shopper_history(spark, folder, TIMESTAMP, last_run=CHANGE_SET_RUN - dt.timedelta(days=1),
                              observations=shopper_observations(changes,
                                                                last_run=CHANGE_SET_RUN - dt.timedelta(days=1)))
    source = shopper_source_at(changes, CHANGE_SET_RUN)
    cs = snapshot_changes(history, source, TIMESTAMP, CHANGE_SET_RUN)
    return cs.select("change_type", "shopper_id", "scd_id", "valid_from", "valid_to")


# -- order status history ----------------------------------------------------------
ORDER_FIRST_RUN = dt.datetime(2024, 1, 2)
ORDER_LAST_RUN = dt.datetime(2024, 7, 2)
ORDER_CHECK = SnapshotSpec(key=("order_id",), strategy="check", check_cols=("status",), hard_deletes="invalidate")


def order_observations(order_loads: DataFrame, first_run: dt.datetime = ORDER_FIRST_RUN,
                       last_run: dt.datetime = ORDER_LAST_RUN) -> DataFrame:
    """What each daily run sees of each order: the row of its highest visible load."""
    cols = ["order_id", "load_id", "shopper_id", "order_date", "status"]
    seen = daily_observations(order_loads, ["order_id"], "loaded_at", ["load_id"], F.lit(True),
                              first_run, last_run, cols)
    so_far = Window.partitionBy("order_id").orderBy("_run_at").rowsBetween(Window.unboundedPreceding, 0)
    state = F.max(F.struct("load_id", "shopper_id", "order_date", "status")).over(so_far)
    return seen.select("order_id", "_run_at", "_present",
                       state["shopper_id"].alias("customer_id"), state["order_date"].alias("order_date"),
                       state["status"].alias("status"))


def orders_snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Order status history by the check strategy over daily runs, closing hard deletes."""
    obs = order_observations(ShopSources(spark, folder).order_loads)
    history = replay(obs, ORDER_CHECK, ["order_id", "customer_id", "order_date", "status"])
    return _store(spark, history, ORDER_CHECK)


__all__ = ["SnapshotError"]


# Expected-result SQL (DuckDB): the source of every daily run, built by joining each run with the
# whole change feed, and versions derived from that full grid of (key, run) states.
_SHOPPER_STATES = """
WITH runs AS (SELECT r FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-02', INTERVAL 1 DAY) t(r)),
ch AS (SELECT DISTINCT * FROM shopper_changes),
state AS (
  SELECT runs.r AS run_at, ch.* FROM runs JOIN ch ON ch.changed_at < runs.r
  QUALIFY row_number() OVER (PARTITION BY runs.r, ch.shopper_id ORDER BY ch.changed_at DESC, ch.change_id DESC) = 1),
present AS (SELECT * FROM state WHERE op <> 'delete')
"""

_TS_VERSIONS = _SHOPPER_STATES + """,
marked AS (SELECT *, max(updated_at) OVER (PARTITION BY {key} ORDER BY run_at
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
                  lag(run_at) OVER (PARTITION BY {key} ORDER BY run_at) AS prev_run,
                  first_value(updated_at) OVER (PARTITION BY {key} ORDER BY run_at) AS first_updated
           FROM present {where}),
versions AS (SELECT * FROM marked
             WHERE prev_run IS NULL OR (first_updated IS NOT NULL AND updated_at > prev_max))
"""

SCD2_TIMESTAMP_SQL = _TS_VERSIONS.format(key="shopper_id", where="") + """
SELECT shopper_id, first_name, last_name, email, gender, ip_address, updated_at,
       md5(CAST(shopper_id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '')) AS scd_id,
       updated_at AS row_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS valid_to
FROM versions
"""

SCD2_VALID_TO_CURRENT_SQL = f"""
SELECT * REPLACE (coalesce(valid_to, TIMESTAMP '2099-12-31 00:00:00') AS valid_to) FROM ({SCD2_TIMESTAMP_SQL}) t
"""

SCD2_META_NAMES_SQL = f"""
SELECT shopper_id, first_name, last_name, email, gender, ip_address, updated_at, scd_id AS version_id,
       row_updated_at AS version_updated_at, valid_from AS effective_from, valid_to AS effective_to
FROM ({SCD2_TIMESTAMP_SQL}) t
"""

SCD2_NEW_COLUMNS_SQL = _TS_VERSIONS.format(key="shopper_id", where="") + """
SELECT shopper_id, first_name, last_name, email, gender,
       CASE WHEN run_at >= TIMESTAMP '2024-04-01' THEN ip_address END AS ip_address, updated_at,
       md5(CAST(shopper_id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '')) AS scd_id,
       updated_at AS row_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS valid_to
FROM versions
"""

SCD2_REMOVED_COLUMN_SQL = SCD2_NEW_COLUMNS_SQL.replace("WHEN run_at >= ", "WHEN run_at < ")

SCD2_COMPOSITE_KEY_SQL = _TS_VERSIONS.format(key="shopper_id, gender", where="WHERE gender IS NOT NULL") + """
SELECT shopper_id, first_name, last_name, email, gender, ip_address, updated_at,
       md5(CAST(shopper_id AS VARCHAR) || '|' || gender || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), ''))
         AS scd_id,
       updated_at AS row_updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY shopper_id, gender ORDER BY run_at) AS valid_to
FROM versions
"""

SCD2_CHECK_ALL_SQL = _SHOPPER_STATES + """,
marked AS (SELECT *, lag(struct_pack(first_name, last_name, email, gender, ip_address, updated_at))
                       OVER (PARTITION BY shopper_id ORDER BY run_at) AS prev,
                  lag(run_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS prev_run
           FROM present),
versions AS (SELECT * FROM marked
             WHERE prev_run IS NULL
                OR struct_pack(first_name, last_name, email, gender, ip_address, updated_at) IS DISTINCT FROM prev)
SELECT shopper_id, first_name, last_name, email, gender, ip_address, updated_at,
       md5(CAST(shopper_id AS VARCHAR) || '|' || strftime(run_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       run_at AS row_updated_at, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS valid_to
FROM versions
"""

SCD2_INITIAL_SQL = """
SELECT shopper_id, first_name, last_name, email, gender, ip_address, updated_at,
       md5(CAST(shopper_id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '')) AS scd_id,
       updated_at AS row_updated_at, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM (SELECT * FROM (SELECT DISTINCT * FROM shopper_changes) WHERE changed_at < TIMESTAMP '2024-04-01'
      QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE op <> 'delete'
"""

ORDERS_SNAPSHOT_CHECK_SQL = """
WITH runs AS (SELECT r FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-03', INTERVAL 1 DAY) t(r)),
l AS (SELECT DISTINCT order_id, load_id, shopper_id, order_date, status, loaded_at FROM order_loads),
state AS (
  SELECT runs.r AS run_at, l.order_id, l.shopper_id AS customer_id, l.order_date, l.status
  FROM runs JOIN l ON l.loaded_at < runs.r
  QUALIFY row_number() OVER (PARTITION BY runs.r, l.order_id ORDER BY l.load_id DESC) = 1),
marked AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY run_at) AS prev_status,
                  lag(run_at) OVER (PARTITION BY order_id ORDER BY run_at) AS prev_run FROM state),
versions AS (SELECT * FROM marked WHERE prev_run IS NULL OR prev_status IS DISTINCT FROM status)
SELECT order_id, customer_id, order_date, status,
       md5(CAST(order_id AS VARCHAR) || '|' || strftime(run_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       run_at AS row_updated_at, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY order_id ORDER BY run_at) AS valid_to
FROM versions
"""


def events_shopper_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper event tagged with the shopper version valid at its event time.

    The point-in-time read of the type-2 history: events deduplicated by
    ``event_id`` are joined to the shopper history (timestamp strategy, all
    daily runs) on the shopper and the version interval.  Events before the
    shopper's first version, or of unknown shoppers, get NULL.
    """
    from tidemark.operators.history import as_of_join
    from tidemark.plans.events import distinct_events
    events = distinct_events(ShopSources(spark, folder).site_events.where("shopper_id IS NOT NULL"),
                             ["shopper_id", "event_time"])
    history = shopper_history(spark, folder, TIMESTAMP)
    tagged = as_of_join(events, history, ["shopper_id"], "event_time", TIMESTAMP, ["scd_id", "email"])
    return tagged.select("event_id", "shopper_id", "event_time", "scd_id", "email")


EVENTS_SHOPPER_VERSION_SQL = f"""
WITH h AS ({SCD2_TIMESTAMP_SQL}),
e AS (SELECT DISTINCT ON (event_id) event_id, shopper_id, event_time FROM site_events WHERE shopper_id IS NOT NULL)
SELECT e.event_id, e.shopper_id, e.event_time, h.scd_id, h.email
FROM e LEFT JOIN h ON h.shopper_id = e.shopper_id AND e.event_time IS NOT NULL
  AND h.valid_from <= e.event_time AND (h.valid_to IS NULL OR e.event_time < h.valid_to)
"""

SCD2_CHANGE_SET_SQL = """
WITH runs AS (SELECT r FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(r)),
ch AS (SELECT DISTINCT * FROM shopper_changes),
state AS (
  SELECT runs.r AS run_at, ch.* FROM runs JOIN ch ON ch.changed_at < runs.r
  QUALIFY row_number() OVER (PARTITION BY runs.r, ch.shopper_id ORDER BY ch.changed_at DESC, ch.change_id DESC) = 1),
present AS (SELECT * FROM state WHERE op <> 'delete'),
marked AS (SELECT *, max(updated_at) OVER (PARTITION BY shopper_id ORDER BY run_at
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
                  lag(run_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS prev_run,
                  first_value(updated_at) OVER (PARTITION BY shopper_id ORDER BY run_at) AS first_updated
           FROM present),
versions AS (SELECT * FROM marked WHERE prev_run IS NULL OR (first_updated IS NOT NULL AND updated_at > prev_max)),
open_rows AS (SELECT shopper_id, updated_at AS valid_from,
                     md5(CAST(shopper_id AS VARCHAR) || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), ''))
                       AS scd_id
              FROM versions QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY run_at DESC) = 1),
src AS (SELECT * FROM ch WHERE changed_at < TIMESTAMP '2024-04-01'
        QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, change_id DESC) = 1),
present_src AS (SELECT * FROM src WHERE op <> 'delete')
SELECT 'insert' AS change_type, s.shopper_id,
       md5(CAST(s.shopper_id AS VARCHAR) || '|' || coalesce(strftime(s.updated_at, '%Y-%m-%d %H:%M:%S.%f'), ''))
         AS scd_id,
       s.updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM present_src s LEFT JOIN open_rows o USING (shopper_id)
WHERE o.shopper_id IS NULL OR s.updated_at > o.valid_from
UNION ALL
SELECT 'update', o.shopper_id, o.scd_id, o.valid_from, s.updated_at
FROM present_src s JOIN open_rows o USING (shopper_id)
WHERE s.updated_at > o.valid_from
"""


def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long each order stayed in each status, from its status history.

    One row per version of the order status history (check strategy over
    the daily runs): when the order entered the status, when it left it
    (NULL while current) and the whole hours in between.
    """
    obs = order_observations(ShopSources(spark, folder).order_loads)
    history = replay(obs, ORDER_CHECK, ["order_id", "customer_id", "order_date", "status"])
    return history.select(
        "order_id", "status", F.col("valid_from").alias("entered_at"), F.col("valid_to").alias("left_at"),
        F.timestamp_diff("HOUR", F.col("valid_from"), F.col("valid_to")).alias("hours_in_status"))


ORDER_STATUS_DURATIONS_SQL = f"""
SELECT order_id, status, valid_from AS entered_at, valid_to AS left_at,
       date_sub('hour', valid_from, valid_to) AS hours_in_status
FROM ({ORDERS_SNAPSHOT_CHECK_SQL}) h
"""


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders stood in each status at every midnight, from the order status history.

    Versions become one entry and one exit each, summed by day and status; the running totals then need few rows.
    """
    moves = F.array(F.struct(F.to_date("valid_from").alias("day"), F.lit(1).alias("change")),
                    F.struct(F.to_date("valid_to").alias("day"), F.lit(-1).alias("change")))
    changes = (orders_snapshot_check(spark, folder).select(clean_token("status").alias("status"), F.inline(moves))
               .where("day is not null").groupBy("day", "status").agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("status").orderBy("day")
    last = F.lit(ORDER_LAST_RUN.date())
    standing = changes.select("status", "day", F.sum("change").over(by_day).alias("orders"),
                              F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"))
    return (standing.where("orders > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "orders"))


ORDER_BACKLOG_DAILY_SQL = f"""
WITH runs AS (SELECT r FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-03', INTERVAL 1 DAY) t(r)),
h AS ({ORDERS_SNAPSHOT_CHECK_SQL})
SELECT CAST(r AS DATE) AS day, lower(trim(status)) AS status, count(*) AS orders
FROM runs JOIN h ON h.valid_from <= r AND (h.valid_to IS NULL OR h.valid_to > r)
GROUP BY 1, 2
"""

PROFILE_COLUMNS = ["shopper_id", "gender", "nickname", "town"]
PROFILE_CHECK = SnapshotSpec(key=("shopper_id", "gender"), strategy="check", check_cols=("nickname", "town"),
                             hard_deletes="invalidate")


def scd2_check_invalidate_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Profile history by shopper and gender. A pair's version closes when the shopper is deleted or has another gender."""
    seen = daily_observations(read_table(spark, folder, "profile_changes"), ["shopper_id"], "changed_at",
                              ["changed_at", "change_id"], F.col("op") != "delete", FIRST_RUN, LAST_RUN, PROFILE_COLUMNS)
    pairs = keyed_observations(seen, ["shopper_id"], PROFILE_CHECK.key)
    return _store(spark, replay(pairs, PROFILE_CHECK, PROFILE_COLUMNS), PROFILE_CHECK)


PROFILE_HISTORY_SQL = """
WITH runs AS (SELECT r FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-07-02', INTERVAL 1 DAY) t(r)),
state AS (
  SELECT runs.r, c.* FROM runs JOIN (SELECT DISTINCT * FROM profile_changes) c ON c.changed_at < runs.r
  QUALIFY row_number() OVER (PARTITION BY runs.r, shopper_id ORDER BY changed_at DESC, change_id DESC) = 1),
present AS (SELECT * FROM state WHERE op <> 'delete' AND gender IS NOT NULL AND shopper_id IS NOT NULL),
marked AS (SELECT *, lag(r) OVER w AS before, lag(nickname) OVER w AS old_name, lag(town) OVER w AS old_town,
                  lead(r) OVER w AS after FROM present WINDOW w AS (PARTITION BY shopper_id, gender ORDER BY r)),
parts AS (SELECT *, before IS NULL OR before < r - INTERVAL 1 DAY OR nickname IS DISTINCT FROM old_name
                    OR town IS DISTINCT FROM old_town AS opens FROM marked),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shopper_id, gender ORDER BY r) AS version FROM parts),
versions AS (SELECT shopper_id, gender, any_value(nickname) AS nickname, any_value(town) AS town, min(r) AS valid_from,
                    max(r) + INTERVAL 1 DAY AS ends FROM numbered GROUP BY shopper_id, gender, version)
SELECT shopper_id, gender, nickname, town, valid_from AS row_updated_at, valid_from,
       md5(shopper_id || '|' || gender || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       CASE WHEN ends <= TIMESTAMP '2024-07-01' THEN ends END AS valid_to
FROM versions
"""
