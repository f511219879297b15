"""Jobs that keep lasting tables, run more than once, and hand-worked reports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from shoplake import schema as S
from shoplake.plans import analytics, categories, incremental, orders, sales
from shoplake.sources.tables import SchemaMismatch, Shop, read_table, table_path


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _table(spark, name, rows):
    return spark.createDataFrame(rows, S.TABLES[name])


def _order(order_id, date, customer=1):
    return (order_id, customer, date, Decimal("0.00"), 1)


def _item(item_id, order_id, product, quantity=1):
    return (item_id, order_id, product, "lamp", Decimal("2.50"), quantity)


def test_orders_of_two_runs_are_both_kept(spark, folder):
    shop = Shop(spark, customers=_table(spark, "customers", [(1, "Ada", "Ray")]),
                products=_table(spark, "products", [(7, "lamp", Decimal("2.50"))]),
                shop_orders=_table(spark, "shop_orders", [_order(5, dt.datetime(2020, 1, 1))]),
                order_items=_table(spark, "order_items", [_item(9, 5, 7)]))
    first = shop.replace(baskets=_table(spark, "baskets", [(1, None, "Bo", "Li", [7, 7])]))
    second = shop.replace(baskets=_table(spark, "baskets", [(2, 1, None, None, [7])]))
    got = [[tuple(r)[:3] for r in orders.append_orders(s, folder).collect()]
           for s in (first, second, first)]
    assert got == [[(1, 2, 6)], [(2, 1, 7)], [(1, 2, 6)]]
    items = spark.read.parquet(table_path(folder, "order_items"))
    assert sorted((r.order_item_id, r.order_id) for r in items.collect()) == [(10, 6), (11, 6), (12, 7)]


def test_category_links_are_added_once(spark, odd_dir, folder):
    counts = []
    for _ in range(2):
        matches = categories.categorize_products_job(spark, odd_dir, folder).count()
        links = spark.read.parquet(folder + "/product_categories")
        counts.append((links.count(), links.select("product_category_id").distinct().count()))
    assert counts == [(matches, matches)] * 2


def test_daily_sales_follow_a_redated_order(spark, folder):
    lines = _table(spark, "order_items", [_item(1, 1, 7, 3), _item(2, 2, 7, 8)])
    for month in (1, 6):
        dated = _table(spark, "shop_orders", [_order(1, dt.datetime(2020, month, 1)),
                                              _order(2, dt.datetime(2020, 3, 1))])
        incremental.merge_new_lines(spark, folder, lines.where("order_id = 1") if month == 6 else lines, dated)
    got = incremental.read_daily(spark, folder)
    assert sorted((r.day_number, r.quantity_sold) for r in got.collect()) == [(2020301, 8), (2020601, 3)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


@pytest.mark.parametrize("bad_first", [True, False])
def test_one_file_without_a_column_is_refused(spark, folder, bad_first):
    good = _table(spark, "products", [(1, "lamp", Decimal("1.00"))])
    parts = [good.drop("price"), good] if bad_first else [good, good.drop("price")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(table_path(folder, "products"))
    with pytest.raises(SchemaMismatch, match="price"):
        read_table(spark, folder, "products")


def test_product_without_recent_sales_is_forecast_at_zero(spark):
    shop = Shop(spark, shop_orders=_table(spark, "shop_orders", [
                    _order(1, dt.datetime(2019, 1, 1)), _order(2, dt.datetime(2020, 1, 1))]),
                order_items=_table(spark, "order_items", [_item(1, 1, 7, 5), _item(2, 2, 8, 12)]))
    got = {}
    for row in analytics.weekly_demand_forecast(shop).collect():
        got.setdefault(row.product_id, []).append(round(row.forecast_units, 3))
    assert got[7] == [0.0] * 4
    assert len(got[8]) == 4 and min(got[8]) > 0


def test_support_of_half_a_percent_is_exact(spark):
    rows = [(o, 1) for o in range(200)] + [(0, 2)]
    shop = Shop(spark, order_items=_table(spark, "order_items", [
        _item(k, o, p) for k, (o, p) in enumerate(rows)]))
    got = {tuple(r.products): r.orders for r in analytics.frequent_product_sets(shop).collect()}
    assert got == {(1,): 200, (2,): 1, (1, 2): 1}


def test_product_pairs(spark):
    rows = [(o, p) for o in range(20) for p in (1, 2, 2)] + [(0, 3)]
    items = _table(spark, "order_items", [_item(k, o, p) for k, (o, p) in enumerate(rows)])
    pairs = lambda df: [tuple(r) for r in
                        analytics.product_pairs_bought_together(Shop(spark, order_items=df)).collect()]
    assert pairs(items) == [(1, 2, 20)]
    assert pairs(items.where("order_id < 10")) == []


def test_month_report_holds_only_orders_inside_the_range(spark):
    shop = Shop(spark, shop_orders=_table(spark, "shop_orders", [
                    _order(1, dt.datetime(2019, 1, 14)), _order(2, dt.datetime(2019, 1, 15))]),
                order_items=_table(spark, "order_items", [_item(1, 1, 7, 5), _item(2, 2, 7, 2)]))
    row, = sales.sales_report_json(shop, "01-15-2019", "01-15-2020", "month").collect()
    assert row.month_number == 201901
    assert [r["quantity_sold"] for r in json.loads(row.document)["results"]] == ["2"]
