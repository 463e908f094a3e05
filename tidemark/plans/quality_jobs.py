"""Data tests, contracts, freshness, layouts and publishing jobs; each takes ``(spark, folder)``."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tidemark.operators import quality as q
from tidemark.operators.profile import daily_volume, profile_columns, volume_anomalies
from tidemark.plans import shop
from tidemark.plans.events import distinct_events
from tidemark.plans.shop_build import ShopBuild
from tidemark.sinks.layout import Layout, replicated_left_join
from tidemark.sinks.warehouse import PublishError, Warehouse
from tidemark.sources.tables import ShopSources, read_table


def _staged(spark: SparkSession, folder: str):
    src = ShopSources(spark, folder)
    return src, shop.stg_orders(src.order_loads), shop.stg_payments(src.order_payments)


# -- single data tests ---------------------------------------------------------------
def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper e-mails used by more than one shopper."""
    return q.unique_failures(ShopSources(spark, folder).shoppers, "email")


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders without a customer."""
    _, orders, _ = _staged(spark, folder)
    return q.not_null_failures(orders, "customer_id")


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order statuses outside the accepted list, with counts."""
    _, orders, _ = _staged(spark, folder)
    return q.accepted_values_failures(orders, "status", shop.ORDER_STATUSES)


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose customer id matches no shopper."""
    src, orders, _ = _staged(spark, folder)
    return q.relationship_failures(orders, "customer_id", src.shoppers, "shopper_id").select("order_id",
                                                                                            "customer_id")


def dq_singular(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments net to a negative amount."""
    _, orders, payments = _staged(spark, folder)
    return shop.order_mart(orders, payments).where(F.col("amount") < 0).select("order_id", "amount")


# -- the shop build with its declared tests ------------------------------------------------
AMOUNT_COLUMNS = ["amount", *[f"{m}_amount" for m in shop.PAYMENT_METHODS]]


def shop_tests(customers: DataFrame, orders: DataFrame) -> list[q.DataTest]:
    """The shop's declared tests over the stored marts."""
    tests = [
        q.DataTest("customers.customer_id.unique", q.unique_failures(customers, "customer_id")),
        q.DataTest("customers.customer_id.not_null", q.not_null_failures(customers, "customer_id")),
        q.DataTest("orders.order_id.unique", q.unique_failures(orders, "order_id")),
        q.DataTest("orders.order_id.not_null", q.not_null_failures(orders, "order_id")),
        q.DataTest("orders.customer_id.not_null", q.not_null_failures(orders, "customer_id")),
        q.DataTest("orders.customer_id.relationships",
                   q.relationship_failures(orders, "customer_id", customers, "customer_id")),
        q.DataTest("orders.status.accepted_values", q.accepted_values_rows(orders, "status", shop.ORDER_STATUSES)),
    ]
    tests += [q.DataTest(f"orders.{c}.not_null", q.not_null_failures(orders, c)) for c in AMOUNT_COLUMNS]
    return tests


def build_and_test(spark: SparkSession, folder: str, fail_on_error: bool = False,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Staging views, both marts as tables, then every declared test with stored failures."""
    build = ShopBuild(spark, folder, warehouse or Warehouse(spark))
    build.publish_staging()
    customers = build.publish_customer_mart()
    orders = build.publish_order_mart()
    return q.run_tests(spark, shop_tests(customers, orders), build.warehouse, fail_on_error=fail_on_error)


def shop_build_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """The whole shop build and its test report (failures reported, not raised)."""
    return build_and_test(spark, folder)


def dq_store_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The shop tests with each test's failing rows stored as a table; one count per test."""
    return build_and_test(spark, folder).select("test_name", "failures")


FRESHNESS_AS_OF = dt.datetime(2024, 7, 1, 6, 0, 0)
LOAD_TIME_COLUMNS = {"site_events": "received_at", "order_loads": "loaded_at", "shopper_changes": "changed_at",
                     "order_payments": "created_at"}


def dq_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each source's newest load: warn after 10 hours, error after a day."""
    src = ShopSources(spark, folder)
    sources = {name: (getattr(src, name), col) for name, col in LOAD_TIME_COLUMNS.items()}
    return q.freshness(spark, sources, FRESHNESS_AS_OF, dt.timedelta(hours=10), dt.timedelta(days=1))


def dq_freshness_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the sources without a load time, by their files, as of now: warn after 10 hours, error after a day."""
    sources = {name: (read_table(spark, folder, name), None) for name in ("shoppers", "export_lines")}
    now = spark.range(1).select(F.localtimestamp()).first()[0]
    return q.freshness(spark, sources, now, dt.timedelta(hours=10), dt.timedelta(days=1))


def dq_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a source delivered far more or far fewer rows than in the four weeks before."""
    src = ShopSources(spark, folder)
    daily = [daily_volume(getattr(src, name), column).select(F.lit(name).alias("source_name"), "day", "n_rows")
             for name, column in LOAD_TIME_COLUMNS.items()]
    return volume_anomalies(reduce(DataFrame.unionByName, daily))


PROFILED_TABLES = ("shoppers", "shopper_changes", "profile_changes", "order_loads", "order_payments", "site_events",
                   "export_lines")


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the source tables with its missing values, distinct values and range."""
    profiles = [profile_columns(read_table(spark, folder, name)).select(F.lit(name).alias("table_name"), "*")
                for name in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, profiles)


# -- contracts ----------------------------------------------------------------------
MONEY = DecimalType(38, 2)
CUSTOMER_CONTRACT = q.Contract(StructType([
    StructField("customer_id", LongType()), StructField("first_name", StringType()),
    StructField("last_name", StringType()), StructField("first_order", DateType()),
    StructField("most_recent_order", DateType()), StructField("number_of_orders", LongType()),
    StructField("customer_lifetime_value", MONEY)]))


def publish_with_contract(wh: Warehouse, name: str, df: DataFrame, contract: q.Contract, **layout) -> DataFrame:
    """Compare names and types, reorder to the contract, check constraints, then publish."""
    shaped = contract.enforce_columns(df)
    return wh.publish(name, shaped, check=contract.check, **layout)


def contract_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The customer mart published under its column contract."""
    build = ShopBuild(spark, folder)
    return publish_with_contract(build.warehouse, "customers", build.customer_mart(), CUSTOMER_CONTRACT)


ORDER_NOT_NULL = ("order_id", "customer_id", "order_date")
ORDER_CONTRACT_COLUMNS = ["order_id", "customer_id", "order_date", "status", "amount"]


def contract_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the order mart that break its not-null contract; the publish is refused when any exist."""
    build = ShopBuild(spark, folder)
    mart = build.order_mart().select(*ORDER_CONTRACT_COLUMNS)
    contract = q.Contract(StructType([StructField(f.name, f.dataType) for f in mart.schema]),
                          not_null=ORDER_NOT_NULL)
    try:
        publish_with_contract(build.warehouse, "orders", mart, contract)
        return mart.limit(0)
    except q.ContractError:
        return q.not_null_failures(mart, list(ORDER_NOT_NULL))


def contract_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations of the payment feed as delivered (reported, not raised)."""
    return q.key_violations(ShopSources(spark, folder).order_payments, "payment_id", fail=False)


def contract_check_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments breaking the positive-amount check or the order foreign key."""
    _, orders, payments = _staged(spark, folder)
    check = q.check_rule_failures(payments, "amount_positive", F.col("amount") > 0)
    fk = q.foreign_key_failures(payments, "order_fk", "order_id", orders, "order_id")
    cols = ["rule", "payment_id", "order_id", "amount"]
    return check.select(*cols).unionByName(fk.select(*cols))


def shop_contracts(src: ShopSources) -> dict[str, tuple[DataFrame, q.Contract]]:
    """Staged tables of the shop with the keys and checks declared on them."""
    order_key = ("order_id", "load_id")
    return {
        "order_feed": (src.order_loads, q.Contract(primary_key=order_key)),
        "order_versions": (src.order_loads.distinct(), q.Contract(
            primary_key=order_key, checks={"updated before loading": F.col("updated_at") <= F.col("loaded_at")})),
        "payments": (shop.stg_payments(src.order_payments), q.Contract(
            primary_key=("payment_id",), checks={"positive amount": F.col("amount") > 0})),
        "contacts": (src.shoppers, q.Contract(primary_key=("shopper_id",), unique=(("email",),))),
    }


def publish_where_rules_hold(wh: Warehouse, tables: dict[str, tuple[DataFrame, q.Contract]]) -> DataFrame:
    """Publish each table unless its contract is broken, and report the violations of every rule.

    The rules are checked on the staged version, before readers see it. A refused table keeps its previous version.
    """
    report = []
    for name, (df, contract) in tables.items():
        try:
            wh.publish(name, df, check=contract.check)
            found, published = dict.fromkeys(contract.rules(), 0), True
        except q.ContractError as refused:
            found, published = refused.violations, False
        report += [(name, rule.split("(")[0], n, published) for rule, n in found.items()]
    return wh.spark.createDataFrame(report, "table_name string, rule string, violations bigint, published boolean")


def publish_under_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's staged tables published where their declared keys and checks hold."""
    return publish_where_rules_hold(Warehouse(spark), shop_contracts(ShopSources(spark, folder)))


# -- layouts and publishing -------------------------------------------------------------
def layout_shard_key(spark: SparkSession, folder: str) -> DataFrame:
    """The customer mart stored bucketed by customer_id (the unique key by default)."""
    build = ShopBuild(spark, folder)
    layout = Layout(unique_key=["customer_id"], buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return build.publish_customer_mart(**layout.publish_options())


def layout_sort_key(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart stored in order_date, order_id order inside each file."""
    build = ShopBuild(spark, folder)
    stored = build.publish_order_mart(**Layout(sort_key=["order_date", "order_id"]).publish_options())
    return stored.select("order_id", "order_date", "amount")


def layout_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Events joined to the shopper dimension copied to every worker."""
    src = ShopSources(spark, folder)
    events = distinct_events(src.site_events, ["shopper_id"])
    dim = src.shoppers.select("shopper_id", "gender")
    joined = replicated_left_join(events, dim, "shopper_id", layout=Layout(replicated=True))
    return joined.select("event_id", "shopper_id", "gender")


def layout_collation(spark: SparkSession, folder: str) -> DataFrame:
    """Payment methods grouped case-insensitively (trailing spaces still count)."""
    _, _, payments = _staged(spark, folder)
    grouped = (payments.where(F.col("payment_method").isNotNull())
               .groupBy(F.collate("payment_method", "UTF8_LCASE").alias("_m"))
               .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").cast(shop.MONEY).alias("total")))
    return grouped.select(F.lower(F.col("_m").cast("string")).alias("method"), "n_payments", "total")


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart stored as a table and read back."""
    return ShopBuild(spark, folder).publish_order_mart().select("order_id", "amount")


STG_ORDERS_SCHEMA = StructType([StructField("order_id", LongType()), StructField("customer_id", LongType()),
                                StructField("order_date", DateType()), StructField("status", StringType())])


def write_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders published as a view over the loads table (no data copied)."""
    build = ShopBuild(spark, folder)
    build.register_sources(("order_loads",))
    return build.warehouse.publish_view("current_orders", shop.STG_ORDERS_VIEW_SQL, expected=STG_ORDERS_SCHEMA,
                                        order_loads="order_loads")


__all__ = ["PublishError"]

# Expected-result SQL (DuckDB).
_CURRENT = """(SELECT order_id, shopper_id AS customer_id, order_date, status
   FROM (SELECT DISTINCT * FROM order_loads)
   QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1)"""
_PAYMENTS = """(SELECT payment_id, order_id, payment_method, CAST(amount AS DECIMAL(18,2)) / 100 AS amount
   FROM (SELECT DISTINCT * FROM order_payments))"""

UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS n_records FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
NOT_NULL_SQL = f"SELECT * FROM {_CURRENT} o WHERE customer_id IS NULL"
ACCEPTED_VALUES_SQL = f"""
SELECT status, count(*) AS n_records FROM {_CURRENT} o
WHERE status IS NOT NULL AND status NOT IN ('placed','shipped','completed','return_pending','returned')
GROUP BY 1
"""
RELATIONSHIPS_SQL = f"""
SELECT order_id, customer_id FROM {_CURRENT} o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT shopper_id FROM shoppers)
"""
SINGULAR_SQL = f"""
SELECT order_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM {_PAYMENTS} p
WHERE order_id IN (SELECT order_id FROM {_CURRENT} o) GROUP BY 1 HAVING sum(amount) < 0
"""
FRESHNESS_SQL = """
WITH m AS (
  SELECT 'site_events' AS source_name, max(received_at) AS max_loaded_at FROM site_events
  UNION ALL SELECT 'order_loads', max(loaded_at) FROM order_loads
  UNION ALL SELECT 'shopper_changes', max(changed_at) FROM shopper_changes
  UNION ALL SELECT 'order_payments', max(created_at) FROM order_payments)
SELECT source_name, max_loaded_at,
       date_sub('second', max_loaded_at, TIMESTAMP '2024-07-01 06:00:00') AS age_seconds,
       CASE WHEN date_sub('second', max_loaded_at, TIMESTAMP '2024-07-01 06:00:00') > 86400 THEN 'error'
            WHEN date_sub('second', max_loaded_at, TIMESTAMP '2024-07-01 06:00:00') > 36000 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""
CONTRACT_NOT_NULL_SQL = f"""
WITH t AS (SELECT order_id, sum(amount) AS amount FROM {_PAYMENTS} p WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, o.status, CAST(t.amount AS DECIMAL(38,2)) AS amount
FROM {_CURRENT} o LEFT JOIN t USING (order_id)
WHERE o.order_id IS NULL OR o.customer_id IS NULL OR o.order_date IS NULL
"""
CONTRACT_KEYS_SQL = """
SELECT CASE WHEN payment_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS kind,
       payment_id AS key_value, count(*) AS occurrences
FROM order_payments GROUP BY payment_id HAVING payment_id IS NULL OR count(*) > 1
"""
CONTRACT_CHECK_FK_SQL = f"""
SELECT 'amount_positive' AS rule, payment_id, order_id, amount FROM {_PAYMENTS} p WHERE amount <= 0
UNION ALL
SELECT 'order_fk', payment_id, order_id, amount FROM {_PAYMENTS} p
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM {_CURRENT} o)
"""
REPLICATED_SQL = """
SELECT e.event_id, e.shopper_id, s.gender
FROM (SELECT DISTINCT ON (event_id) event_id, shopper_id FROM site_events) e
LEFT JOIN shoppers s ON s.shopper_id = e.shopper_id
"""
COLLATION_SQL = f"""
SELECT lower(payment_method) AS method, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM {_PAYMENTS} p WHERE payment_method IS NOT NULL GROUP BY 1
"""
WRITE_TABLE_SQL = f"""
SELECT o.order_id, CAST(t.amount AS DECIMAL(38,2)) AS amount FROM {_CURRENT} o
LEFT JOIN (SELECT order_id, sum(amount) AS amount FROM {_PAYMENTS} p GROUP BY 1) t USING (order_id)
"""
WRITE_VIEW_SQL = f"SELECT * FROM {_CURRENT} o"
PUBLISH_UNDER_CONSTRAINTS_SQL = f"""
WITH feed AS (SELECT count(*) OVER (PARTITION BY order_id, load_id) AS n, * FROM order_loads),
versions AS (SELECT count(*) OVER (PARTITION BY order_id, load_id) AS n, * FROM (SELECT DISTINCT * FROM order_loads)),
paid AS (SELECT count(*) OVER (PARTITION BY payment_id) AS n, * FROM {_PAYMENTS} p),
people AS (SELECT count(*) OVER (PARTITION BY shopper_id) AS n, count(*) OVER (PARTITION BY email) AS same, * FROM shoppers),
found AS (
  SELECT 'order_feed' AS table_name, 'primary_key' AS rule,
         count(*) FILTER (n > 1 OR order_id IS NULL OR load_id IS NULL) AS violations FROM feed
  UNION ALL SELECT 'order_versions', 'primary_key', count(*) FILTER (n > 1 OR order_id IS NULL OR load_id IS NULL) FROM versions
  UNION ALL SELECT 'order_versions', 'check', count(*) FILTER (updated_at > loaded_at) FROM versions
  UNION ALL SELECT 'payments', 'primary_key', count(*) FILTER (n > 1 OR payment_id IS NULL) FROM paid
  UNION ALL SELECT 'payments', 'check', count(*) FILTER (amount <= 0) FROM paid
  UNION ALL SELECT 'contacts', 'primary_key', count(*) FILTER (n > 1 OR shopper_id IS NULL) FROM people
  UNION ALL SELECT 'contacts', 'unique', count(*) FILTER (same > 1 AND email IS NOT NULL) FROM people)
SELECT *, max(violations) OVER (PARTITION BY table_name) = 0 AS published FROM found
"""
VOLUME_ANOMALIES_SQL = """
WITH loads AS (
  SELECT 'site_events' AS source_name, CAST(received_at AS DATE) AS day FROM site_events
  UNION ALL SELECT 'order_loads', CAST(loaded_at AS DATE) FROM order_loads
  UNION ALL SELECT 'shopper_changes', CAST(changed_at AS DATE) FROM shopper_changes
  UNION ALL SELECT 'order_payments', CAST(created_at AS DATE) FROM order_payments),
days AS (SELECT source_name, CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM loads GROUP BY 1),
counts AS (SELECT source_name, day, count(l.day) AS n_rows
           FROM (SELECT source_name, day, day AS d FROM days) d LEFT JOIN loads l USING (source_name, day) GROUP BY 1, 2),
w AS (SELECT a.source_name, a.day, a.n_rows, count(b.day) AS n, sum(b.n_rows) AS s, sum(b.n_rows * b.n_rows) AS q,
             avg(b.n_rows) AS e, stddev_pop(b.n_rows) AS sd
      FROM counts a LEFT JOIN counts b ON b.source_name = a.source_name AND b.day < a.day AND b.day >= a.day - 28
      GROUP BY 1, 2, 3)
SELECT source_name, day, n_rows, CASE WHEN n = 28 THEN e END AS expected, CASE WHEN n = 28 THEN sd END AS spread,
       CASE WHEN n < 28 THEN 'too_early' WHEN (28 * n_rows - s) * (28 * n_rows - s) > 9 * (28 * q - s * s) THEN 'anomaly'
            ELSE 'pass' END AS status
FROM w
"""
