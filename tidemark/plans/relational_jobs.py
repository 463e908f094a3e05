"""Relational jobs over the shop tables; each takes ``(spark, folder)``.

Filters, branches, set operations, joins and aggregates as the shop's
models use them.  Plan notes:

* Set operations (``intersect``/``subtract``) deduplicate each side with a
  partial aggregate before the shuffle.
* Joins to small sides (ids of paid orders, purchase events) are semi/anti
  joins; adaptive execution broadcasts them when their measured size is
  below the threshold and falls back to a shuffle join otherwise.
* Per-shopper aggregates pre-aggregate map-side, so the guest account's
  large share of events never sits in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.text import clean_token
from tidemark.operators.relational import (first_k_per_group, listagg, null_aware_not_in)
from tidemark.plans import shop
from tidemark.plans.events import EVENT_RANGE, clean_events, distinct_events
from tidemark.sources.series import date_spine as calendar, generate_series as series
from tidemark.sources.slices import empty_inputs, event_time_slice, sample_inputs
from tidemark.sources.tables import ShopSources

ORDER_COLUMNS = ["order_id", "load_id", "shopper_id", "order_date", "status", "updated_at", "loaded_at"]


def _src(spark: SparkSession, folder: str) -> ShopSources:
    return ShopSources(spark, folder)


# -- filters and branches ---------------------------------------------------
def filter_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions from February with no shopper or returned, or late non-placed ones."""
    loads = _src(spark, folder).order_loads
    february = F.col("order_date").between(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    cond = ((february & (F.col("shopper_id").isNull() | (F.col("status") == "returned")))
            | ((F.col("load_id") > 180) & ~(F.col("status") == "placed")))
    return loads.where(cond)


def conditional_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned status, amount bucket and paid amount per order of the order mart."""
    src = _src(spark, folder)
    mart = shop.order_mart(shop.stg_orders(src.order_loads), shop.stg_payments(src.order_payments))
    cleaned = clean_token("status")
    status_clean = (F.when(F.col("status").isNull(), F.lit("unknown"))
                    .when(cleaned.isin(*shop.ORDER_STATUSES), cleaned)
                    .otherwise(F.lit("other")))
    amount = F.col("amount")
    bucket = (F.when(amount.isNull(), F.lit("none")).when(amount < 0, F.lit("refund"))
              .when(amount < 20, F.lit("small")).when(amount < 100, F.lit("medium")).otherwise(F.lit("large")))
    return mart.select("order_id", status_clean.alias("status_clean"), bucket.alias("amount_bucket"),
                       F.coalesce(amount, F.lit(0)).cast(shop.MONEY).alias("paid"))


def null_safe_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's two latest versions and whether status stayed the same (NULL equals NULL).

    Two partial aggregates instead of a per-order sort: the latest version,
    then the latest version below it.
    """
    versions = _src(spark, folder).order_loads.select("order_id", "load_id", "status") \
        .dropDuplicates(["order_id", "load_id"])
    last = versions.groupBy("order_id").agg(F.max("load_id").alias("_last_load"),
                                            F.max_by("status", "load_id").alias("status_last"))
    prev = (versions.join(last, "order_id").where(F.col("load_id") < F.col("_last_load"))
            .groupBy("order_id", "status_last")
            .agg(F.max_by("status", "load_id").alias("status_prev")))
    return prev.select("order_id", "status_prev", "status_last",
                       F.col("status_prev").eqNullSafe(F.col("status_last")).alias("same_status"))


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 customers by lifetime value (ties by smaller id), ranked."""
    src = _src(spark, folder)
    models = shop.build_marts(src.shoppers, src.order_loads, src.order_payments)
    top = (models["customers"].where(F.col("customer_lifetime_value").isNotNull())
           .orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc()).limit(100))
    rank = F.row_number().over(Window.orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "customer_lifetime_value")


# -- set operations ---------------------------------------------------------
def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper reference from orders and events, repeats and NULLs kept."""
    src = _src(spark, folder)
    return (src.order_loads.select("shopper_id", F.lit("order").alias("source"))
            .unionByName(src.site_events.select("shopper_id", F.lit("event").alias("source"))))


def set_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shoppers with both an order and a site event (NULL counts once)."""
    src = _src(spark, folder)
    return (src.order_loads.select("shopper_id").distinct()
            .intersect(src.site_events.select("shopper_id").distinct()))


def set_except(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shoppers of the master who never produced a site event."""
    src = _src(spark, folder)
    return src.shoppers.select("shopper_id").subtract(src.site_events.select("shopper_id").distinct())


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The event feed without exact repeated deliveries."""
    return _src(spark, folder).site_events.distinct()


# -- joins -------------------------------------------------------------------
def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Events matched to their current order, on or after the order date."""
    src = _src(spark, folder)
    events = distinct_events(src.site_events.where(F.col("order_id").isNotNull()), ["event_time", "order_id"])
    orders = shop.stg_orders(src.order_loads).select("order_id", "order_date", "status")
    joined = events.join(orders, "order_id").where(F.to_date("event_time") >= F.col("order_date"))
    return joined.select("event_id", "order_id", "event_time", "order_date", "status")


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with at least one payment, each once."""
    src = _src(spark, folder)
    paid = src.order_payments.select("order_id").where(F.col("order_id").isNotNull())
    return shop.stg_orders(src.order_loads).join(paid, "order_id", "left_semi")


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose order is not a current order (NULL order ids included)."""
    src = _src(spark, folder)
    orders = shop.stg_orders(src.order_loads).select("order_id")
    return shop.stg_payments(src.order_payments).join(orders, "order_id", "left_anti") \
        .select("payment_id", "order_id", "payment_method", "amount")


def join_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders NOT IN the paid order ids, with SQL's NULL semantics."""
    src = _src(spark, folder)
    return null_aware_not_in(shop.stg_orders(src.order_loads), "order_id",
                             shop.stg_payments(src.order_payments), "order_id")


# -- aggregates --------------------------------------------------------------
def agg_bool_or(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, whether any current order was returned."""
    orders = shop.stg_orders(_src(spark, folder).order_loads).where(F.col("customer_id").isNotNull())
    returned = F.coalesce(F.col("status") == "returned", F.lit(False))
    return orders.groupBy("customer_id").agg(F.bool_or(returned).alias("any_returned"))


def agg_any_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, its number of events and any one of its shoppers."""
    events = distinct_events(_src(spark, folder).site_events, ["session_id", "shopper_id"])
    return events.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_events"),
                                            F.any_value("shopper_id", True).alias("some_shopper"))


def agg_listagg(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its payment methods in payment order, joined by ', '."""
    payments = shop.stg_payments(_src(spark, folder).order_payments).where(F.col("order_id").isNotNull())
    return payments.groupBy("order_id").agg(listagg("payment_method", ", ", "payment_id").alias("methods"))


def agg_listagg_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper, the first three event types of their history, joined by '|'.

    Only the first three events per shopper are gathered (exactly, through a
    salted first-k), so the guest account's long history is never
    collected into one task.
    """
    events = distinct_events(_src(spark, folder).site_events.where("shopper_id IS NOT NULL AND event_time IS NOT NULL"),
                             ["shopper_id", "event_time", "event_type"])
    first = first_k_per_group(events, ["shopper_id"], ["event_time", "event_id"], 3)
    order = F.struct("event_time", "event_id")
    return first.groupBy("shopper_id").agg(listagg("event_type", "|", order, limit=3).alias("first_types"))


def daily_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sessions and shoppers per event day (HyperLogLog++, 1% error).

    The sketches merge map-side, so each day costs a few kilobytes of
    shuffle whatever its traffic.
    """
    events = _src(spark, folder).site_events.where(F.col("event_time").isNotNull())
    return (events.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("session_id", 0.01).alias("sessions"),
                 F.approx_count_distinct("shopper_id", 0.01).alias("shoppers")))


def shopper_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper and day: events by type and orders placed.

    Events and orders are projected to one shape, unioned and summed in a
    single aggregate, so there is one shuffle and it is pre-aggregated.
    """
    src = _src(spark, folder)
    events = clean_events(src.site_events).where(F.col("shopper_id").isNotNull())
    kinds = {"page_views": "page_view", "searches": "search", "cart_adds": "add_to_cart", "purchases": "purchase"}
    event_rows = events.select(
        "shopper_id", F.col("event_date").alias("day"),
        *[F.when(F.col("event_type") == v, 1).otherwise(0).alias(k) for k, v in kinds.items()],
        F.lit(0).alias("orders_placed"))
    orders = shop.stg_orders(src.order_loads).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    order_rows = orders.select(F.col("customer_id").alias("shopper_id"), F.col("order_date").alias("day"),
                               *[F.lit(0).alias(k) for k in kinds], F.lit(1).alias("orders_placed"))
    both = event_rows.unionByName(order_rows)
    return both.groupBy("shopper_id", "day").agg(
        *[F.sum(k).cast("bigint").alias(k) for k in [*kinds, "orders_placed"]])


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per current order: purchase event seen, amount paid, and the match state."""
    src = _src(spark, folder)
    orders = shop.stg_orders(src.order_loads).select("order_id")
    purchased = (src.site_events.where(clean_token("event_type") == "purchase")
                 .where(F.col("order_id").isNotNull()).select("order_id").distinct()
                 .withColumn("has_purchase_event", F.lit(True)))
    paid = (shop.stg_payments(src.order_payments).where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum("amount").cast(shop.MONEY).alias("paid"),
                                     F.lit(True).alias("_has_payment")))
    joined = orders.join(purchased, "order_id", "left").join(paid, "order_id", "left")
    event = F.coalesce(F.col("has_purchase_event"), F.lit(False))
    payment = F.coalesce(F.col("_has_payment"), F.lit(False))
    state = (F.when(event & payment, "ok").when(event, "unpaid").when(payment, "no_event").otherwise("neither"))
    return joined.select("order_id", event.alias("has_purchase_event"), "paid", state.alias("state"))


# -- series and scans ----------------------------------------------------------
def generate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load numbers 1..max(load_id) with each load's row count, zero-filled."""
    loads = _src(spark, folder).order_loads
    numbers = series(spark, loads.agg(F.max("load_id")).first()[0] or 0, "load_id")
    counts = loads.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return numbers.join(counts, "load_id", "left").select(
        "load_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the event span with its distinct events, zero-filled."""
    events = distinct_events(event_time_slice(_src(spark, folder).site_events, "event_time", *EVENT_RANGE), ["event_time"])
    counts = events.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n_events"))
    days = calendar(spark, EVENT_RANGE[0].date(), EVENT_RANGE[1].date())
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


SCAN_WINDOW = (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8))
SAMPLE_WINDOW = (dt.datetime(2024, 6, 28), dt.datetime(2024, 7, 1))


def scan_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the first week of March on event time, copies included."""
    return event_time_slice(_src(spark, folder).site_events, "event_time", *SCAN_WINDOW)


def event_day_model(site_events: DataFrame, order_loads: DataFrame) -> DataFrame:
    """Per event date and cleaned type: distinct events and that date's order rows."""
    events = distinct_events(site_events, ["event_time", "event_type"])
    per_type = (events.groupBy(F.to_date("event_time").alias("event_date"),
                               clean_token("event_type").alias("event_type"))
                .agg(F.count(F.lit(1)).alias("n_events")))
    per_date = order_loads.groupBy(F.to_date("updated_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_order_rows"))
    return per_type.join(per_date, "event_date", "left").select(
        "event_date", "event_type", "n_events",
        F.coalesce("n_order_rows", F.lit(0)).cast("bigint").alias("n_order_rows"))


def scan_sample_window(spark: SparkSession, folder: str) -> DataFrame:
    """The event-day model in sample mode: inputs cut to the last three days first."""
    src = _src(spark, folder)
    inputs = sample_inputs({"site_events": src.site_events, "order_loads": src.order_loads},
                           {"site_events": "event_time", "order_loads": "updated_at"}, *SAMPLE_WINDOW)
    return event_day_model(inputs["site_events"], inputs["order_loads"])


def scan_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The customer mart on zero-row inputs: full schema, no rows."""
    src = _src(spark, folder)
    inputs = empty_inputs({"shoppers": src.shoppers, "order_loads": src.order_loads,
                           "order_payments": src.order_payments})
    return shop.build_marts(**inputs)["customers"]


# Expected-result SQL (DuckDB) for the jobs above, written independently of them.
_CURRENT = """(SELECT order_id, shopper_id AS customer_id, order_date, status, updated_at
   FROM (SELECT DISTINCT * FROM order_loads)
   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1)"""
_PAYMENTS = """(SELECT payment_id, order_id, payment_method, CAST(amount AS DECIMAL(18,2)) / 100 AS amount
   FROM (SELECT DISTINCT * FROM order_payments))"""
_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM site_events)"

FILTER_PREDICATES_SQL = """
SELECT * FROM order_loads
WHERE (order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND (shopper_id IS NULL OR status = 'returned'))
   OR (load_id > 180 AND NOT status = 'placed')
"""

CONDITIONAL_VALUES_SQL = f"""
WITH t AS (SELECT order_id, sum(amount) AS amount FROM {_PAYMENTS} p WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id,
  CASE WHEN o.status IS NULL THEN 'unknown'
       WHEN lower(trim(o.status)) IN ('placed','shipped','completed','return_pending','returned') THEN lower(trim(o.status))
       ELSE 'other' END AS status_clean,
  CASE WHEN t.amount IS NULL THEN 'none' WHEN t.amount < 0 THEN 'refund' WHEN t.amount < 20 THEN 'small'
       WHEN t.amount < 100 THEN 'medium' ELSE 'large' END AS amount_bucket,
  CAST(coalesce(t.amount, 0) AS DECIMAL(38,2)) AS paid
FROM {_CURRENT} o LEFT JOIN t USING (order_id)
"""

NULL_SAFE_EQUALS_SQL = """
WITH v AS (SELECT DISTINCT order_id, load_id, status FROM order_loads),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) AS rn FROM v)
SELECT a.order_id, b.status AS status_prev, a.status AS status_last,
       a.status IS NOT DISTINCT FROM b.status AS same_status
FROM r a JOIN r b ON a.order_id = b.order_id AND a.rn = 1 AND b.rn = 2
"""

UNION_ALL_SQL = """
SELECT shopper_id, 'order' AS source FROM order_loads
UNION ALL SELECT shopper_id, 'event' FROM site_events
"""

SET_INTERSECT_SQL = "SELECT shopper_id FROM order_loads INTERSECT SELECT shopper_id FROM site_events"
SET_EXCEPT_SQL = "SELECT shopper_id FROM shoppers EXCEPT SELECT shopper_id FROM site_events"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM site_events"

JOIN_INNER_SQL = f"""
SELECT e.event_id, e.order_id, e.event_time, o.order_date, o.status
FROM {_EVENTS} e JOIN {_CURRENT} o ON e.order_id = o.order_id
WHERE CAST(e.event_time AS DATE) >= o.order_date
"""

JOIN_SEMI_SQL = f"""
SELECT order_id, customer_id, order_date, status FROM {_CURRENT} o
WHERE EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)
"""

JOIN_ANTI_SQL = f"""
SELECT * FROM {_PAYMENTS} p WHERE NOT EXISTS (SELECT 1 FROM {_CURRENT} o WHERE o.order_id = p.order_id)
"""

JOIN_NOT_IN_SQL = f"""
SELECT order_id, customer_id, order_date, status FROM {_CURRENT} o
WHERE order_id NOT IN (SELECT order_id FROM {_PAYMENTS} p)
"""

AGG_BOOL_OR_SQL = f"""
SELECT customer_id, bool_or(coalesce(status = 'returned', false)) AS any_returned
FROM {_CURRENT} o WHERE customer_id IS NOT NULL GROUP BY 1
"""

AGG_LISTAGG_SQL = f"""
SELECT order_id, string_agg(payment_method, ', ' ORDER BY payment_id) AS methods
FROM {_PAYMENTS} p WHERE order_id IS NOT NULL GROUP BY 1
"""

AGG_LISTAGG_LIMIT_SQL = f"""
SELECT shopper_id,
  array_to_string(list_slice(string_split(string_agg(event_type, '|' ORDER BY event_time, event_id), '|'), 1, 3), '|')
    AS first_types
FROM {_EVENTS} e WHERE shopper_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
"""

SHOPPER_DAILY_ACTIVITY_SQL = f"""
WITH e AS (SELECT shopper_id, CAST(event_time AS DATE) AS day, lower(trim(event_type)) AS t FROM {_EVENTS} x
           WHERE event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-07-01'
             AND shopper_id IS NOT NULL),
ec AS (SELECT shopper_id, day, count(*) FILTER (WHERE t = 'page_view') AS page_views,
         count(*) FILTER (WHERE t = 'search') AS searches, count(*) FILTER (WHERE t = 'add_to_cart') AS cart_adds,
         count(*) FILTER (WHERE t = 'purchase') AS purchases FROM e GROUP BY 1, 2),
oc AS (SELECT customer_id AS shopper_id, order_date AS day, count(*) AS orders_placed FROM {_CURRENT} o
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT shopper_id, day, coalesce(page_views, 0) AS page_views, coalesce(searches, 0) AS searches,
       coalesce(cart_adds, 0) AS cart_adds, coalesce(purchases, 0) AS purchases,
       coalesce(orders_placed, 0) AS orders_placed
FROM ec FULL JOIN oc USING (shopper_id, day)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH ev AS (SELECT DISTINCT order_id FROM site_events WHERE lower(trim(event_type)) = 'purchase'),
pa AS (SELECT order_id, sum(amount) AS paid FROM {_PAYMENTS} p WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, ev.order_id IS NOT NULL AS has_purchase_event, CAST(pa.paid AS DECIMAL(38,2)) AS paid,
  CASE WHEN ev.order_id IS NOT NULL AND pa.order_id IS NOT NULL THEN 'ok'
       WHEN ev.order_id IS NOT NULL THEN 'unpaid' WHEN pa.order_id IS NOT NULL THEN 'no_event'
       ELSE 'neither' END AS state
FROM {_CURRENT} o LEFT JOIN ev USING (order_id) LEFT JOIN pa USING (order_id)
"""

GENERATE_SERIES_SQL = """
SELECT s.load_id, count(l.load_id) AS n_rows
FROM (SELECT unnest(range(1, (SELECT max(load_id) FROM order_loads) + 1)) AS load_id) s
LEFT JOIN order_loads l USING (load_id) GROUP BY 1
"""

DATE_SPINE_SQL = f"""
SELECT CAST(d AS DATE) AS day, count(DISTINCT e.event_id) AS n_events
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
LEFT JOIN site_events e ON CAST(e.event_time AS DATE) = CAST(d AS DATE)
GROUP BY 1
"""

SCAN_EVENT_TIME_SQL = """
SELECT * FROM site_events
WHERE event_time >= TIMESTAMP '2024-03-01' AND event_time < TIMESTAMP '2024-03-08'
"""

SCAN_SAMPLE_WINDOW_SQL = f"""
WITH e AS (SELECT CAST(event_time AS DATE) AS event_date, lower(trim(event_type)) AS event_type,
                  count(DISTINCT event_id) AS n_events
           FROM site_events WHERE event_time >= TIMESTAMP '2024-06-28' AND event_time < TIMESTAMP '2024-07-01'
           GROUP BY 1, 2),
o AS (SELECT CAST(updated_at AS DATE) AS event_date, count(*) AS n_order_rows FROM order_loads
      WHERE updated_at >= TIMESTAMP '2024-06-28' AND updated_at < TIMESTAMP '2024-07-01' GROUP BY 1)
SELECT e.event_date, e.event_type, e.n_events, coalesce(o.n_order_rows, 0) AS n_order_rows
FROM e LEFT JOIN o USING (event_date)
"""

LIMIT_PREVIEW_SQL_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_lifetime_value
FROM ({mart}) m WHERE customer_lifetime_value IS NOT NULL
ORDER BY customer_lifetime_value DESC, customer_id LIMIT 100
"""
LIMIT_PREVIEW_SQL = LIMIT_PREVIEW_SQL_TEMPLATE.format(mart=shop.CUSTOMER_MART_SQL)
