"""Jobs that apply the Column helpers to shop tables; each takes ``(spark, folder)``.

All of them are projections (plus a deduplication or an aggregate where the
job says so), so they run as one scan inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions import casts, dates, hashing, text
from tidemark.plans import shop
from tidemark.plans.events import distinct_events
from tidemark.sources.tables import ShopSources


def fn_dateadd(spark: SparkSession, folder: str) -> DataFrame:
    """Promised delivery (+5 days), review date (+1 month) and expiry (+1 year +3 hours)."""
    orders = shop.current_order_rows(ShopSources(spark, folder).order_loads, ["order_date", "updated_at"])
    return orders.select(
        "order_id",
        dates.dateadd("day", 5, "updated_at").alias("due_at"),
        dates.add_months_to_date(1, "order_date").alias("review_on"),
        dates.dateadd("hour", 3, dates.dateadd("year", 1, "updated_at")).alias("expires_at"))


def fn_datediff(spark: SparkSession, folder: str) -> DataFrame:
    """Whole seconds, minutes, hours, days and weeks from event time to arrival."""
    events = distinct_events(ShopSources(spark, folder).site_events.where("event_time IS NOT NULL"),
                             ["event_time", "received_at"])
    return events.select("event_id", *[
        dates.datediff(unit, "event_time", "received_at").alias(f"lag_{unit}s")
        for unit in ("second", "minute", "hour", "day", "week")])


def fn_intervals_between(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days and months from a shopper's sign-up to their first current order."""
    src = ShopSources(spark, folder)
    first = (shop.stg_orders(src.order_loads).where(F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_order")))
    joined = src.shoppers.select("shopper_id", "signup_date").join(
        first, F.col("shopper_id") == F.col("customer_id"))
    return joined.select(
        "shopper_id",
        dates.intervals_between("day", "signup_date", "first_order").alias("days"),
        dates.intervals_between("month", "signup_date", "first_order").alias("months"))


def fn_date_trunc(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per day and per month of event time (one scan, one aggregate)."""
    events = distinct_events(ShopSources(spark, folder).site_events.where("event_time IS NOT NULL"), ["event_time"])
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), dates.date_trunc_naive("day", "event_time").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), dates.date_trunc_naive("month", "event_time").alias("period_start")))
    return (events.select(F.explode(grains).alias("g"))
            .groupBy(F.col("g.grain").alias("grain"), F.col("g.period_start").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("n_events")))


def fn_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Month, quarter and year end of each current order's date."""
    orders = shop.stg_orders(ShopSources(spark, folder).order_loads).where(F.col("order_date").isNotNull())
    return orders.select("order_id", *[dates.last_day_of(p, "order_date").alias(f"{p}_end")
                                       for p in ("month", "quarter", "year")])


CONTACT_WIDTHS = {"first_name": 20, "last_name": 20, "email": 40}


def partner_contact_export(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper master cut to a partner's text columns; ``shortened`` marks rows that lost text."""
    shoppers = ShopSources(spark, folder).shoppers
    longer = [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in CONTACT_WIDTHS.items()]
    return shoppers.select("shopper_id", *[casts.safe_cast(c, f"character varying({n})").alias(c) for c, n in CONTACT_WIDTHS.items()],
                           (longer[0] | longer[1] | longer[2]).alias("shortened"))


def fn_current_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order stamped with the run's local and UTC wall time."""
    orders = shop.stg_orders(ShopSources(spark, folder).order_loads)
    return orders.select("order_id", dates.local_now().alias("loaded_local"),
                         dates.utc_now().alias("loaded_utc"))


def fn_split_part(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail user and domain, page host and query string, split on literal text."""
    src = ShopSources(spark, folder)
    null = F.lit(None).cast("string")
    shoppers = src.shoppers.select(
        F.lit("shopper").alias("source"), F.col("shopper_id").alias("id"),
        text.split_part("email", "@", 1).alias("email_user"), text.split_part("email", "@", 2).alias("email_domain"),
        null.alias("url_host"), null.alias("url_query"))
    events = distinct_events(src.site_events, ["page_url"]).select(
        F.lit("event").alias("source"), F.col("event_id").alias("id"), null.alias("email_user"),
        null.alias("email_domain"), text.split_part("page_url", "/", 3).alias("url_host"),
        text.split_part("page_url", "?", 2).alias("url_query"))
    return shoppers.unionByName(events)


def fn_string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Name concatenation, length, '@' position, masking and address tail."""
    shoppers = ShopSources(spark, folder).shoppers
    return shoppers.select(
        "shopper_id",
        text.concat_strict("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.length("last_name").alias("name_length"),
        text.position("@", "email").alias("at_pos"),
        text.replace("email", "@", " at ").alias("masked_email"),
        text.right("ip_address", 3).alias("ip_tail"))


def fn_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper e-mails pseudonymised by their MD5 hex."""
    shoppers = ShopSources(spark, folder).shoppers
    return shoppers.select("shopper_id", hashing.md5_hex("email").alias("email_hash"))


def fn_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """A key per order version: MD5 of order id, load id and status."""
    loads = ShopSources(spark, folder).order_loads.select("order_id", "load_id", "status")
    versions = loads.dropDuplicates(["order_id", "load_id"])
    return versions.select("order_id", "load_id",
                           hashing.surrogate_key(F.col("order_id"), F.col("load_id"), F.col("status")).alias("row_key"))


CART_EVENT_TYPES = ("add_to_cart", "remove_from_cart", "checkout")


def fn_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cart events' JSON props parsed; sku, quantity and price read out.

    Rows whose props are not valid JSON are left out (a strict cast of them
    would fail the job); fields that are absent come out NULL.
    """
    carts = ShopSources(spark, folder).site_events.where(F.col("event_type").isin(*CART_EVENT_TYPES))
    parsed = (distinct_events(carts, ["props"])
              .select("event_id", casts.parse_json_or_null("props").alias("v"))
              .where(F.col("v").isNotNull()))
    return parsed.select(
        "event_id",
        F.try_variant_get("v", "$.sku", "string").alias("sku"),
        F.try_variant_get("v", "$.qty", "int").alias("qty"),
        F.try_variant_get("v", "$.price_cents", "bigint").alias("price_cents"))


# Expected-result SQL (DuckDB) for the jobs above.
EVENTS_SQL = "(SELECT DISTINCT ON (event_id) * FROM site_events)"

DATEADD_SQL = """
SELECT order_id, updated_at + INTERVAL 5 DAY AS due_at,
       CAST(order_date + INTERVAL 1 MONTH AS DATE) AS review_on,
       updated_at + INTERVAL 1 YEAR + INTERVAL 3 HOUR AS expires_at
FROM (SELECT DISTINCT * FROM order_loads)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1
"""

DATE_TRUNC_SQL = f"""
SELECT 'day' AS grain, date_trunc('day', event_time)::TIMESTAMP AS period_start, count(*) AS n_events
FROM {EVENTS_SQL} e WHERE event_time IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', event_time)::TIMESTAMP, count(*)
FROM {EVENTS_SQL} e WHERE event_time IS NOT NULL GROUP BY 2
"""

LAST_DAY_SQL = """
SELECT order_id, last_day(order_date) AS month_end,
       CAST(date_trunc('quarter', order_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       CAST(make_date(year(order_date), 12, 31) AS DATE) AS year_end
FROM (SELECT * FROM (SELECT DISTINCT * FROM order_loads)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1)
WHERE order_date IS NOT NULL
"""

SPLIT_PART_SQL = f"""
SELECT 'shopper' AS source, shopper_id AS id,
       list_extract(string_split(email, '@'), 1) AS email_user,
       list_extract(string_split(email, '@'), 2) AS email_domain,
       NULL::VARCHAR AS url_host, NULL::VARCHAR AS url_query
FROM shoppers
UNION ALL
SELECT 'event', event_id, NULL, NULL,
       list_extract(string_split(page_url, '/'), 3), list_extract(string_split(page_url, '?'), 2)
FROM {EVENTS_SQL} e
"""

STRING_FUNCTIONS_SQL = """
SELECT shopper_id, first_name || ' ' || last_name AS full_name, length(last_name) AS name_length,
       position('@' IN email) AS at_pos, replace(email, '@', ' at ') AS masked_email,
       right(ip_address, 3) AS ip_tail
FROM shoppers
"""

HASH_SQL = "SELECT shopper_id, md5(email) AS email_hash FROM shoppers"

SURROGATE_KEY_SQL = """
SELECT DISTINCT order_id, load_id,
       md5(coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(load_id AS VARCHAR), '') || '|'
           || coalesce(status, '')) AS row_key
FROM order_loads
"""

CAST_SQL = f"""
SELECT event_id, props->>'sku' AS sku, TRY_CAST(props->>'qty' AS INTEGER) AS qty,
       TRY_CAST(props->>'price_cents' AS BIGINT) AS price_cents
FROM {EVENTS_SQL} e
WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'checkout') AND json_valid(props)
"""

DATEDIFF_SQL = f"""
SELECT event_id,
  date_sub('second', event_time, received_at) AS lag_seconds,
  date_sub('minute', event_time, received_at) AS lag_minutes,
  date_sub('hour', event_time, received_at) AS lag_hours,
  date_sub('day', event_time, received_at) AS lag_days,
  date_sub('week', event_time, received_at) AS lag_weeks
FROM {EVENTS_SQL} e WHERE event_time IS NOT NULL
"""

INTERVALS_BETWEEN_SQL = """
WITH o AS (SELECT order_id, shopper_id AS customer_id, order_date
           FROM (SELECT DISTINCT * FROM order_loads)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1),
f AS (SELECT customer_id, min(order_date) AS first_order FROM o WHERE order_date IS NOT NULL GROUP BY 1)
SELECT s.shopper_id, date_sub('day', s.signup_date, f.first_order) AS days,
       date_sub('month', s.signup_date, f.first_order) AS months
FROM shoppers s JOIN f ON f.customer_id = s.shopper_id
"""

PARTNER_CONTACT_SQL = """
SELECT shopper_id, left(first_name, 20) AS first_name, left(last_name, 20) AS last_name, left(email, 40) AS email,
       coalesce(length(first_name) > 20, false) OR coalesce(length(last_name) > 20, false)
         OR coalesce(length(email) > 40, false) AS shortened
FROM shoppers
"""
