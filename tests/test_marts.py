from tidemark.plans import shop


def test_customer_without_orders_gets_nulls(spark):
    import datetime as dt
    # made-up shoppers, loads and payments for the test
    shoppers = spark.createDataFrame([(1, "a", "b"), (2, "c", "d"), (3, "e", "f")],
                                     "shopper_id bigint, first_name string, last_name string")
    loads = spark.createDataFrame(
        [(10, 2, 1, dt.date(2024, 1, 1), "placed"), (10, 3, 1, dt.date(2024, 1, 1), "shipped"),
         (11, 2, 2, None, "placed"), (12, 2, None, dt.date(2024, 1, 2), "placed")],
        "order_id bigint, load_id bigint, shopper_id bigint, order_date date, status string")
    payments = spark.createDataFrame([(1, 10, "coupon", 150), (1, 10, "coupon", 150), (2, 12, "gift_card", 99)],
                                     "payment_id bigint, order_id bigint, payment_method string, amount bigint")
    m = shop.build_marts(shoppers, loads, payments)
    rows = {r.customer_id: r for r in m["customers"].collect()}
    assert rows[1].number_of_orders == 1 and float(rows[1].customer_lifetime_value) == 1.5
    assert rows[2].number_of_orders == 1 and rows[2].first_order is None and rows[2].customer_lifetime_value is None
    assert rows[3].number_of_orders is None and rows[3].customer_lifetime_value is None
    orders = {r.order_id: r for r in m["orders"].collect()}
    assert orders[10].status == "shipped" and float(orders[10].coupon_amount) == 1.5
    assert orders[11].amount is None and orders[11].credit_card_amount is None
