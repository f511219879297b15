"""Results worked out by hand on small shops made up for these tests."""

from __future__ import annotations

from decimal import Decimal as D

from fixture_shop import build, ts
from shoplake import schema as S
from shoplake.operators.quality import violations
from shoplake.plans.analytics import basket_size_by_month, customer_lifetime_value, repeat_purchase_rate
from shoplake.plans.lookups import order_total_drift


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def faulty_shop(spark):
    """The fixture shop with one fault for every rule."""
    shop = build(spark)
    extra = {
        "customers": ([(5, "x" * 51, "y" * 50), (6, "é" * 50, "y" * 51)], S.CUSTOMERS),
        "products": ([(5, "p" * 101, D("1.00")), (4, "Again", D("1.00"))], S.PRODUCTS),
        "categories": ([(5, "c" * 101)], S.CATEGORIES),
        "product_categories": ([(7, 77, 1), (8, 1, 88)], S.PRODUCT_CATEGORIES),
        "shop_orders": ([(8, 99, ts("2017-02-01 00:00:00"), D("1.00"), None)], S.SHOP_ORDERS),
        "order_items": ([(10, 70, 71, None, D("1.00"), 1), (11, 1, 1, "n" * 101, D("1.00"), 0),
                         (9, 6, 2, "Mouse", D("25.50"), 1)], S.ORDER_ITEMS),
    }
    return shop.replace(**{name: shop.table(name).unionByName(spark.createDataFrame(*made))
                           for name, made in extra.items()})


def test_every_planted_fault_is_found(spark):
    assert rows(violations(faulty_shop(spark))) == [
        ("categories", "name", "max_length", 5),
        ("customers", "first_name", "max_length", 5),
        ("customers", "last_name", "max_length", 6),
        ("order_items", "order_id", "foreign_key", 10),
        ("order_items", "order_item_id", "primary_key", 9),
        ("order_items", "product_id", "foreign_key", 10),
        ("order_items", "product_name", "max_length", 11),
        ("order_items", "product_name", "not_null", 10),
        ("product_categories", "category_id", "foreign_key", 7),
        ("product_categories", "product_id", "foreign_key", 8),
        ("products", "name", "max_length", 5),
        ("products", "product_id", "primary_key", 4),
        ("shop_orders", "customer_id", "foreign_key", 8),
        ("shop_orders", "order_status", "not_null", 8),
        ("shop_orders", "order_status", "status_range", 6),
    ]


def test_customers_who_return(spark):
    # Customer 1 returns after a second, customer 2 after 359 days, customer 3 after 199.
    assert rows(repeat_purchase_rate(build(spark))) == [
        (201612, 1, 1, 1, 1), (201701, 1, 0, 0, 1), (201706, 1, 0, 0, 1)]


def test_basket_sizes(spark):
    assert rows(basket_size_by_month(build(spark, with_copies=True))) == [
        (201612, 1, 2, 2, 2.0), (201701, 2, 3, 5, 1.0), (201712, 1, 1, 1, 1.0), (201801, 2, 3, 3, 1.0)]


def test_customer_value(spark):
    assert rows(customer_lifetime_value(build(spark, with_copies=True))) == [
        (1, ts("2016-12-31 23:59:59"), ts("2017-01-01 00:00:00"), 2, D("1076.50"), D("538.25"), 2),
        (2, ts("2017-01-07 12:00:00"), ts("2018-01-01 00:00:01"), 3, D("1955.50"), D("651.83"), 3),
        (3, ts("2017-06-15 10:00:00"), ts("2017-12-31 08:00:00.250000"), 2, D("99.99"), D("50.00"), 1)]


def test_stored_total_that_differs_from_the_items(spark):
    assert rows(order_total_drift(build(spark, with_copies=True))) == [(3, D("30.00"), D("10.00"), D("20.00"))]
