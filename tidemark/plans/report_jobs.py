"""Reports on sales, customers and site visits; each takes ``(spark, folder)``.

All of them reduce orders or events to small aggregates first, so that the
calendar, cohort and funnel logic works on few rows per customer or session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.text import clean_token
from tidemark.operators.ranking import score_by_rank
from tidemark.operators.relational import dedupe_copies
from tidemark.operators.visits import gap_visits
from tidemark.plans import shop
from tidemark.plans.events import distinct_events
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.tables import ShopSources

VISIT_GAP = dt.timedelta(minutes=30)
GRAINS = {"month": "1 month", "quarter": "3 months", "year": "1 year"}
FUNNEL = {"page_view": "sessions", "add_to_cart": "carts", "checkout": "checkouts", "purchase": "purchases"}


def _dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    source = ShopSources(spark, folder)
    mart = shop.order_mart(shop.stg_orders(source.order_loads), shop.stg_payments(source.order_payments))
    return mart.where(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by month, quarter and year, with zeros for periods without orders."""
    months = _dated_orders(spark, folder).groupBy("month").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    parts = None
    for grain, step in GRAINS.items():
        found = months.select(F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start"), "orders", "revenue")
        calendar = F.sequence(F.trunc("first", grain), F.trunc("last", grain), F.expr(f"interval {step}"))
        empty = span.select(F.lit(grain).alias("grain"), F.explode(calendar).alias("period_start"),
                            F.lit(0).alias("orders"), F.lit(0).cast(shop.MONEY).alias("revenue"))
        part = found.unionByName(empty)
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("grain", "period_start").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(shop.MONEY).alias("revenue"))


SALES_BY_PERIOD_SQL = f"""
WITH paid AS ({shop.ORDER_MART_SQL}),
dated AS (SELECT order_date, amount FROM paid WHERE order_date IS NOT NULL),
periods AS (
  SELECT 'month' AS grain, unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS p FROM dated
  UNION ALL
  SELECT 'quarter', unnest(generate_series(date_trunc('quarter', min(order_date)), max(order_date), INTERVAL 3 MONTH)) FROM dated
  UNION ALL
  SELECT 'year', unnest(generate_series(date_trunc('year', min(order_date)), max(order_date), INTERVAL 1 YEAR)) FROM dated)
SELECT grain, CAST(p AS DATE) AS period_start, count(order_date) AS orders, coalesce(sum(amount), 0) AS revenue
FROM periods LEFT JOIN dated ON date_trunc(grain, order_date) = p
GROUP BY ALL
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they pay.

    A customer has one row per month before the first month is looked up, so the guest account costs no more than any other.
    """
    monthly = (_dated_orders(spark, folder).where(F.col("customer_id").isNotNull()).groupBy("customer_id", "month")
               .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "months_since")
               .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders"),
                    F.coalesce(F.sum("revenue"), F.lit(0)).cast(shop.MONEY).alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue")


COHORT_RETENTION_SQL = f"""
WITH paid AS ({shop.ORDER_MART_SQL}),
dated AS (SELECT customer_id, order_date, amount, min(order_date) OVER (PARTITION BY customer_id) AS first_date
          FROM paid WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
sizes AS (SELECT date_trunc('month', first_date) AS c, count(DISTINCT customer_id) AS n FROM dated GROUP BY 1)
SELECT CAST(c AS DATE) AS cohort_month, date_diff('month', first_date, order_date) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(n) AS retention,
       count(*) AS orders, coalesce(sum(amount), 0) AS revenue
FROM dated JOIN sizes ON c = date_trunc('month', first_date)
GROUP BY 1, 2
"""


def shopper_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's visits: events without a pause of more than 30 minutes."""
    events = distinct_events(ShopSources(spark, folder).site_events.where("shopper_id is not null and event_time is not null"),
                             ["shopper_id", "event_time", "event_type"])
    return gap_visits(events, ["shopper_id"], "event_time", VISIT_GAP, {"purchases": clean_token("event_type") == "purchase"})


SHOPPER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, shopper_id, event_time, event_type FROM site_events
           WHERE shopper_id IS NOT NULL AND event_time IS NOT NULL),
gaps AS (SELECT *, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS pause FROM e
         WINDOW w AS (PARTITION BY shopper_id ORDER BY event_time, event_id)),
visits AS (SELECT *, 1 + count(*) FILTER (pause) OVER (PARTITION BY shopper_id ORDER BY event_time, event_id) AS visit_no FROM gaps)
SELECT shopper_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (lower(trim(event_type)) = 'purchase') AS purchases
FROM visits GROUP BY shopper_id, visit_no
"""


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """By day of a session's first page view: how many sessions reach the cart, the checkout and a purchase, in this order.

    A stage is reached by the earliest event of its type after the stage before. Each is a
    partial aggregate over the events of one type, so no session is gathered or sorted.
    """
    events = distinct_events(ShopSources(spark, folder).site_events.where("event_time is not null"),
                             ["session_id", "event_time", "event_type"]).select(
        "session_id", clean_token("event_type").alias("stage"), F.struct("event_time", "event_id").alias("moment"))
    reached = None
    for stage, name in FUNNEL.items():
        own = events.where(F.col("stage") == stage)
        if reached is None:
            reached = own.groupBy("session_id").agg(F.min("moment").alias(name))
        else:
            later = (own.join(reached.select("session_id", F.col(before).alias("_before")), "session_id")
                     .where("moment > _before").groupBy("session_id").agg(F.min("moment").alias(name)))
            reached = reached.join(later, "session_id", "left")
        before = name
    return (reached.groupBy(F.to_date("sessions.event_time").alias("day"))
            .agg(*[F.count(name).alias(name) for name in FUNNEL.values()])
            .withColumn("conversion", F.col("purchases") / F.col("sessions")))


CHECKOUT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, lower(trim(event_type)) AS stage, (event_time, event_id) AS moment,
                  event_time FROM site_events WHERE event_time IS NOT NULL),
a AS (SELECT session_id, min(moment) AS m, min(event_time) AS t FROM e WHERE stage = 'page_view' GROUP BY 1),
b AS (SELECT session_id, min(moment) AS m FROM e JOIN a USING (session_id) WHERE stage = 'add_to_cart' AND moment > m GROUP BY 1),
c AS (SELECT session_id, min(moment) AS m FROM e JOIN b USING (session_id) WHERE stage = 'checkout' AND moment > m GROUP BY 1),
d AS (SELECT session_id, min(moment) AS m FROM e JOIN c USING (session_id) WHERE stage = 'purchase' AND moment > m GROUP BY 1)
SELECT CAST(t AS DATE) AS day, count(*) AS sessions, count(b.m) AS carts, count(c.m) AS checkouts, count(d.m) AS purchases,
       count(d.m) / count(*) AS conversion
FROM a LEFT JOIN b USING (session_id) LEFT JOIN c USING (session_id) LEFT JOIN d USING (session_id)
GROUP BY 1
"""


FIRST_CLOSING, LAST_CLOSING = dt.date(2024, 2, 1), dt.date(2024, 8, 1)


def _closing_after(time: str):
    """The first month-end closing that knows a row of this time."""
    return F.greatest(F.add_months(F.trunc(time, "month"), 1), F.lit(FIRST_CLOSING)).alias("closing")


def revenue_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every order month as known at each month-end closing, with the change since the closing before.

    Loads and payments are reduced to one row per order and closing. An order has at most as many rows as there are closings.
    """
    source = ShopSources(spark, folder)
    loads = source.order_loads.select("order_id", _closing_after("loaded_at"), F.struct("load_id", "order_date").alias("version"),
                                      F.lit(None).cast(shop.MONEY).alias("paid"))
    payments = dedupe_copies(source.order_payments, ["payment_id"]).where("order_id is not null").select(
        "order_id", _closing_after("created_at"), F.lit(None).cast(loads.schema["version"].dataType).alias("version"),
        shop.cents_to_dollars(F.col("amount")).cast(shop.MONEY).alias("paid"))
    news = (loads.unionByName(payments).where(F.col("closing") <= F.lit(LAST_CLOSING)).groupBy("order_id", "closing")
            .agg(F.max("version").alias("version"), F.sum("paid").alias("paid")))
    by_closing = Window.partitionBy("order_id").orderBy("closing")
    so_far = by_closing.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("closing").over(by_closing), -1), F.lit(LAST_CLOSING))
    month = F.expr("interval 1 month")
    known = (news.select("closing", until.alias("until"), F.max("version").over(so_far)["order_date"].alias("order_date"),
                         F.sum("paid").over(so_far).alias("paid"))
             .where("order_date is not null")
             .select(F.explode(F.sequence("closing", "until", month)).alias("closing"),
                     F.trunc("order_date", "month").alias("order_month"), "paid"))
    figures = known.groupBy("order_month", "closing").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("paid"), F.lit(0)).cast(shop.MONEY).alias("revenue"))
    months = figures.groupBy("order_month").agg(
        F.min("closing").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("closing", F.struct("orders", "revenue")))).alias("at"))
    closings = months.select("order_month", "at", F.explode(F.sequence("first", F.lit(LAST_CLOSING), month)).alias("closing"))

    def figure(name: str, closing):
        return F.coalesce(F.try_element_at("at", closing)[name], F.lit(0))

    before = F.add_months("closing", -1)
    closed = closings.select(
        "closing", "order_month", figure("orders", F.col("closing")).alias("orders"),
        figure("revenue", F.col("closing")).cast(shop.MONEY).alias("revenue"),
        (figure("orders", F.col("closing")) - figure("orders", before)).alias("orders_change"),
        (figure("revenue", F.col("closing")) - figure("revenue", before)).cast(shop.MONEY).alias("revenue_change"))
    return Warehouse(spark).publish("revenue_closings", closed)


REVENUE_MONTH_CLOSE_SQL = """
WITH closings AS (SELECT CAST(r AS DATE) AS closing FROM range(DATE '2024-02-01', DATE '2024-08-02', INTERVAL 1 MONTH) t(r)),
o AS (SELECT closing, order_id, order_date FROM closings JOIN (SELECT DISTINCT * FROM order_loads) l ON l.loaded_at < closing
      QUALIFY row_number() OVER (PARTITION BY closing, order_id ORDER BY load_id DESC) = 1),
p AS (SELECT closing, order_id, sum(amount) AS cents FROM closings JOIN (SELECT DISTINCT * FROM order_payments) p
      ON p.created_at < closing GROUP BY 1, 2),
f AS (SELECT closing, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
             CAST(coalesce(sum(cents), 0) AS DECIMAL(38,2)) / 100 AS revenue
      FROM o LEFT JOIN p USING (closing, order_id) WHERE order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT c.closing, m.order_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
      FROM (SELECT order_month, min(closing) AS first FROM f GROUP BY 1) m JOIN closings c ON c.closing >= m.first
      LEFT JOIN f ON f.closing = c.closing AND f.order_month = m.order_month)
SELECT *, orders - lag(orders, 1, 0) OVER w AS orders_change, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
FROM g WINDOW w AS (PARTITION BY order_month ORDER BY closing)
"""


def order_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchased order with the last marketing source seen in its session, and the amount paid.

    One running pass over a session's purchases and marked page views finds the touch, however many there are. An
    event without a session is a session of its own.
    """
    source = ShopSources(spark, folder)
    events = distinct_events(source.site_events.where("event_time is not null"),
                             ["event_time", "session_id", "event_type", "page_url", "order_id"])
    marked = F.regexp_extract("page_url", "utm_source=([^&]*)", 1)
    steps = events.select(
        "event_id", "event_time", "session_id", F.when(F.col("session_id").isNull(), F.col("event_id")).alias("lone"),
        F.when(clean_token("event_type") == "purchase", F.col("order_id")).alias("order_id"),
        F.when(~marked.isin("", "direct"), F.struct(marked.alias("source"), "event_time")).alias("touch"),
    ).where("order_id is not null or touch is not null")
    so_far = (Window.partitionBy("session_id", "lone").orderBy("event_time", "event_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    purchases = (steps.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).where("order_id is not null")
                 .groupBy("order_id").agg(F.min(F.struct("event_time", "event_id", "touch")).alias("first")))
    paid = shop.order_payment_totals(shop.stg_payments(source.order_payments)).select("order_id", F.col("amount").alias("paid"))
    return purchases.join(paid, "order_id", "left").select(
        "order_id", F.col("first.event_id").alias("purchase_event_id"), F.col("first.event_time").alias("purchase_time"),
        F.coalesce("first.touch.source", F.lit("direct")).alias("source"),
        F.col("first.touch.event_time").alias("touch_time"), "paid")


ORDER_LAST_TOUCH_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) *, split_part(split_part(page_url || 'utm_source=', 'utm_source=', 2), '&', 1) AS src
           FROM site_events WHERE event_time IS NOT NULL),
b AS (SELECT * FROM e WHERE lower(trim(event_type)) = 'purchase' AND order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1),
t AS (SELECT b.order_id, e.src, e.event_time FROM b JOIN e ON e.session_id = b.session_id
        AND (e.event_time, e.event_id) <= (b.event_time, b.event_id) AND e.src NOT IN ('', 'direct')
      QUALIFY row_number() OVER (PARTITION BY b.order_id ORDER BY e.event_time DESC, e.event_id DESC) = 1),
p AS (SELECT order_id, sum(amount) AS paid FROM ({shop.PAYMENTS_SQL}) GROUP BY 1)
SELECT b.order_id, b.event_id AS purchase_event_id, b.event_time AS purchase_time, coalesce(t.src, 'direct') AS source,
       t.event_time AS touch_time, p.paid
FROM b LEFT JOIN t ON t.order_id = b.order_id LEFT JOIN p ON p.order_id = b.order_id
"""


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    bought = (_dated_orders(spark, folder).where("customer_id is not null").groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order"), F.count("*").alias("orders"),
                   F.coalesce(F.sum("amount"), F.lit(0)).cast(shop.MONEY).alias("revenue")))
    return score_by_rank(Warehouse(spark).publish("customer_value", bought), {
        "recency_score": F.unix_date("last_order"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")})


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
           FROM ({shop.ORDER_MART_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM c
"""
