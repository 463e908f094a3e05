"""The shop models: staging views and the customer and order marts.

Staging models clean and rename the raw extracts; the marts aggregate them.
Each model is a pure function of DataFrames, so models compose lazily (an
"ephemeral" model is simply a function call) and Catalyst plans the whole
build at once, pruning columns down to the Parquet scans.

Plan notes for large inputs:

* Current orders pick, per ``order_id``, the row of the highest ``load_id``
  with ``max_by`` — a partial aggregate, so copies and older versions that
  share a partition are dropped before the shuffle.
* Payments are summed per order before they meet the orders, so the join
  sees one row per order on each side.  The join then reuses the
  ``order_id`` partitioning of the current orders.
* The customer mart aggregates per customer once (dates, counts and value
  together); the guest account's many orders are pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.relational import dedupe_copies, latest_per_key

ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
MONEY = "decimal(38,2)"


def current_order_rows(order_loads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For each order the row of its highest load, with the chosen columns.

    Later loads win even when they carry an older version (a late delivery),
    because loads are applied in ``load_id`` order.
    """
    columns = columns or [c for c in order_loads.columns if c not in ("order_id", "load_id")]
    keep = ["order_id", "load_id"] + [c for c in columns if c not in ("order_id", "load_id")]
    return latest_per_key(order_loads.select(*keep), ["order_id"], ["load_id"])


def stg_customers(shoppers: DataFrame) -> DataFrame:
    """Customers: the shopper master renamed to the shop's columns."""
    return shoppers.select(F.col("shopper_id").alias("customer_id"), "first_name", "last_name")


def stg_orders(order_loads: DataFrame) -> DataFrame:
    """Orders: the current version of each order, status as delivered."""
    current = current_order_rows(order_loads, ["shopper_id", "order_date", "status"])
    return current.select("order_id", F.col("shopper_id").alias("customer_id"), "order_date", "status")


def cents_to_dollars(cents) -> F.Column:
    """Exact conversion of integer cents to a two-place decimal."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def stg_payments(order_payments: DataFrame) -> DataFrame:
    """Payments: repeated deliveries counted once, cents converted to dollars."""
    payments = dedupe_copies(order_payments, ["payment_id"])
    return payments.select("payment_id", "order_id", "payment_method",
                           cents_to_dollars(F.col("amount")).alias("amount"))


def order_payment_totals(payments: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """Per order: paid amount for each listed method and in total.

    Methods match ignoring case and surrounding white space; a method the
    order did not use sums to 0, and NULL amounts are ignored.
    """
    method = F.lower(F.trim(F.col("payment_method")))
    per_method = [F.sum(F.when(method == m, F.col("amount")).otherwise(F.lit(0))).cast(MONEY).alias(f"{m}_amount")
                  for m in methods]
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(*per_method, F.sum("amount").cast(MONEY).alias("amount")))


def order_mart(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current order with its paid amounts (NULL when unpaid)."""
    totals = order_payment_totals(payments)
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "status",
                    *[f"{m}_amount" for m in PAYMENT_METHODS], "amount"))


def customer_mart(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per customer: first and latest order, order count, lifetime value.

    A customer without orders gets NULL (not 0) in all four; one whose orders
    have no payments gets a NULL value.  Orders of unknown customers and
    payments of unknown orders drop out through the joins.
    """
    paid = (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum("amount").alias("order_value")))
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .join(paid, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("most_recent_order"),
                         F.count(F.lit(1)).alias("number_of_orders"),
                         F.sum("order_value").cast(MONEY).alias("customer_lifetime_value")))
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "first_order", "most_recent_order",
                    "number_of_orders", "customer_lifetime_value"))


def build_marts(shoppers: DataFrame, order_loads: DataFrame, order_payments: DataFrame) -> dict[str, DataFrame]:
    """All shop models from the raw extracts, staging inlined."""
    customers = stg_customers(shoppers)
    orders = stg_orders(order_loads)
    payments = stg_payments(order_payments)
    return {
        "stg_customers": customers,
        "stg_orders": orders,
        "stg_payments": payments,
        "customers": customer_mart(customers, orders, payments),
        "orders": order_mart(orders, payments),
    }


# Spark SQL text of the staging models, for publishing them as catalog views
# that always read the current source tables.  ``{name}`` marks a source.
STG_CUSTOMERS_VIEW_SQL = "SELECT shopper_id AS customer_id, first_name, last_name FROM {shoppers}"
STG_ORDERS_VIEW_SQL = """
SELECT order_id, r.shopper_id AS customer_id, r.order_date, r.status
FROM (SELECT order_id, max_by(struct(shopper_id, order_date, status), load_id) AS r
      FROM {order_loads} GROUP BY order_id)
"""
STG_PAYMENTS_VIEW_SQL = """
SELECT payment_id, order_id, payment_method,
       CAST(CAST(amount AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT payment_id, order_id, payment_method, amount FROM {order_payments})
"""


# Expected-result SQL (DuckDB) for tests: what each model returns, written
# independently of the DataFrame code above.
CURRENT_ORDERS_SQL = """
SELECT order_id, shopper_id AS customer_id, order_date, status
FROM (SELECT DISTINCT * FROM order_loads)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id DESC) = 1
"""

PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_method, CAST(amount AS DECIMAL(18,2)) / 100 AS amount
FROM (SELECT DISTINCT * FROM order_payments)
"""

CUSTOMERS_SQL = "SELECT shopper_id AS customer_id, first_name, last_name FROM shoppers"

CUSTOMER_MART_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), p AS ({PAYMENTS_SQL}),
co AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
              count(*) AS number_of_orders FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
cp AS (SELECT o.customer_id, sum(p.amount) AS v FROM p JOIN o USING (order_id)
       WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT s.shopper_id AS customer_id, s.first_name, s.last_name, co.first_order, co.most_recent_order,
       co.number_of_orders, CAST(cp.v AS DECIMAL(38,2)) AS customer_lifetime_value
FROM shoppers s LEFT JOIN co ON co.customer_id = s.shopper_id LEFT JOIN cp ON cp.customer_id = s.shopper_id
"""

ORDER_MART_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), p AS ({PAYMENTS_SQL}),
t AS (SELECT order_id,
        sum(CASE WHEN lower(trim(payment_method)) = 'credit_card' THEN amount ELSE 0 END) AS credit_card_amount,
        sum(CASE WHEN lower(trim(payment_method)) = 'coupon' THEN amount ELSE 0 END) AS coupon_amount,
        sum(CASE WHEN lower(trim(payment_method)) = 'bank_transfer' THEN amount ELSE 0 END) AS bank_transfer_amount,
        sum(CASE WHEN lower(trim(payment_method)) = 'gift_card' THEN amount ELSE 0 END) AS gift_card_amount,
        sum(amount) AS amount
      FROM p WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CAST(t.credit_card_amount AS DECIMAL(38,2)) AS credit_card_amount,
       CAST(t.coupon_amount AS DECIMAL(38,2)) AS coupon_amount,
       CAST(t.bank_transfer_amount AS DECIMAL(38,2)) AS bank_transfer_amount,
       CAST(t.gift_card_amount AS DECIMAL(38,2)) AS gift_card_amount,
       CAST(t.amount AS DECIMAL(38,2)) AS amount
FROM o LEFT JOIN t USING (order_id)
"""
