"""Properties that hold whatever the data: partition counts and integrity after writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.catalog import JOBS
from shoplake.operators.quality import violations
from shoplake.plans import orders
from shoplake.sources.tables import load

import fixture_shop


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _clean_fixture(spark):
    shop = fixture_shop.build(spark)
    # The fixture's only violation is order 6's unknown status; drop it and its item.
    return shop.replace(shop_orders=shop.shop_orders.where(F.col("order_id") != 6),
                        order_items=shop.order_items.where(F.col("order_id") != 6))


def test_clean_shop_has_no_violations(spark):
    assert violations(_clean_fixture(spark)).count() == 0


def test_created_and_generated_orders_keep_the_shop_clean(spark):
    shop = _clean_fixture(spark)
    created = orders.create_orders(shop)
    grown = shop.replace(
        customers=shop.customers.unionByName(created["customers"]),
        shop_orders=shop.shop_orders.unionByName(created["shop_orders"]),
        order_items=shop.order_items.unionByName(created["order_items"]))
    assert violations(grown).count() == 0
    generated = orders.generate_orders(grown)
    grown = grown.replace(
        shop_orders=grown.shop_orders.unionByName(generated["shop_orders"]),
        order_items=grown.order_items.unionByName(generated["order_items"]))
    assert violations(grown).count() == 0


def test_orders_split_into_with_and_without(spark, odd_dir):
    shop = load(spark, odd_dir)
    with_orders = JOBS["customers_with_orders"](spark, odd_dir)
    without = JOBS["customers_without_orders"](spark, odd_dir)
    assert with_orders.join(without, "customer_id", "inner").count() == 0
    assert with_orders.count() + without.count() == shop.customers.count()


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("name", ["basket_totals", "purchases_by_category", "product_sales_by_week",
                                  "category_sales_by_month"])
def test_results_hold_with_shuffle_joins_and_skew_splitting(spark, odd_dir, name):
    expected = _rows(JOBS[name](spark, odd_dir))
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        got = _rows(JOBS[name](spark, odd_dir))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert got == expected
