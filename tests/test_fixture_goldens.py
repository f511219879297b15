"""Hand-worked results on the edge-case shop, including row order and errors."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from shoplake.plans import categories, orders, sales

import fixture_shop

START, END = "12-31-2016", "01-01-2018"


@pytest.fixture(scope="module")
def shop(spark):
    return fixture_shop.build(spark, with_copies=True)


def rows(df, order=None):
    df = df.orderBy(*order) if order else df
    return [tuple(r) for r in df.collect()]


def test_sales_by_day_in_display_order(shop):
    report = sales.sort_sales(sales.product_sales(shop, START, END, "day"), "day")
    assert rows(report) == [
        (2, "Mouse", 2017101, D("51.00"), 2),
        (3, "Gift Card", 2017107, D("10.00"), 3),
        (1, "Laptop", 2018101, D("1000.00"), 1),
        (1, "Laptop Promo", 2018101, D("900.00"), 1),
        (1, "Laptop", 20161231, D("1000.00"), 1),
        (2, "Mouse", 20161231, D("25.50"), 1),
        (4, "Mini Monitor", 20171231, D("99.99"), 1),
    ]


def test_sales_by_week_splits_at_new_year(shop):
    report = sales.sort_sales(sales.product_sales(shop, START, END, "week"), "week")
    assert rows(report) == [
        (1, "Laptop", 201652, D("1000.00"), 1),
        (2, "Mouse", 201652, D("25.50"), 1),
        (2, "Mouse", 201701, D("51.00"), 2),
        (3, "Gift Card", 201701, D("10.00"), 3),
        (4, "Mini Monitor", 201753, D("99.99"), 1),
        (1, "Laptop", 201800, D("1000.00"), 1),
        (1, "Laptop Promo", 201800, D("900.00"), 1),
    ]


def test_sales_by_month(shop):
    report = sales.sort_sales(sales.product_sales(shop, START, END, "month"), "month")
    assert rows(report) == [
        (1, "Laptop", 201612, D("1000.00"), 1),
        (2, "Mouse", 201612, D("25.50"), 1),
        (2, "Mouse", 201701, D("51.00"), 2),
        (3, "Gift Card", 201701, D("10.00"), 3),
        (4, "Mini Monitor", 201712, D("99.99"), 1),
        (1, "Laptop", 201801, D("1000.00"), 1),
        (1, "Laptop Promo", 201801, D("900.00"), 1),
    ]


def test_period_reports_add_up_to_totals(shop):
    totals = {r[0]: (r[1], r[2]) for r in rows(sales.product_totals(shop, START, END))}
    for interval in ("day", "week", "month"):
        summed = (sales.product_sales(shop, START, END, interval).groupBy("product_id")
                  .agg(F.sum("product_sales_revenue"), F.sum("quantity_sold")))
        assert {r[0]: (r[1], r[2]) for r in rows(summed)} == totals


def test_sorted_positions_follow_display_order(shop):
    placed = rows(sales.sorted_sales(shop, START, END, "week"), ["position"])
    assert [r[0] for r in placed] == list(range(1, 8))
    assert [(r[1], r[2], r[3]) for r in placed][:3] == [
        (1, "Laptop", 201652), (2, "Mouse", 201652), (2, "Mouse", 201701)]


def test_report_rejects_bad_parameters(shop):
    with pytest.raises(ValueError, match="interval not found"):
        sales.product_sales(shop, START, END, "year")
    with pytest.raises(ValueError):
        sales.product_sales(shop, "2016-12-31", END, "day")
    assert sales.product_sales(shop, "01-02-2018", "01-01-2018", "day").count() == 0


def test_weekly_documents(shop):
    docs = dict(rows(sales.sales_report_json(shop, START, END, "week")))
    doc = json.loads(docs[201800])
    assert doc["parameters"] == {"interval": "week", "startdate": "2016-12-31T00:00:00",
                                 "enddate": "2018-01-01T00:00:00"}
    assert doc["results"] == [
        {"product_id": 1, "productName": "Laptop", "week_number": 201800,
         "product_sales_revenue": "1000.00", "quantity_sold": "1"},
        {"product_id": 1, "productName": "Laptop Promo", "week_number": 201800,
         "product_sales_revenue": "900.00", "quantity_sold": "1"}]
    assert "," + '"' in docs[201800] and ": " not in docs[201800]


def test_purchases_by_category(shop):
    expected = [
        (1, "Ada", 1, "Computers", 1), (1, "Ada", 2, "Accessories", 3), (1, "Ada", 4, "Laptops", 1),
        (2, "Ada", 1, "Computers", 2), (2, "Ada", 2, "Accessories", 1), (2, "Ada", 4, "Laptops", 2),
        (3, None, 2, "Accessories", 2), (3, None, 3, "Monitors", 1),
    ]
    inner = categories.purchases_by_category(shop)
    outer = categories.purchases_by_category(shop, keep_uncategorized=True)
    key = ["customer_id", "category_id"]
    assert rows(inner, key) == expected
    assert sorted(rows(outer), key=str) == sorted(expected + [(2, "Ada", None, None, 3)], key=str)
    assert rows(categories.reconcile_category_reports(shop)) == [
        ("right_only", 2, "Ada", None, None, 3)]


def test_order_creation(shop):
    parts = orders.create_orders(shop, now=dt.datetime(2026, 11, 1))
    result = rows(parts["result"], ["basket_id"])
    now = dt.datetime(2026, 11, 1)
    assert result == [
        (1, 1, 8, now, D("1051.00"), 1, 3),
        (2, 5, 9, now, D("10.00"), 1, 1),
        (3, 4, 10, now, D("0.00"), 1, 0),
    ]
    assert rows(parts["customers"]) == [(5, "Ada", "Lane")]
    assert rows(parts["order_items"], ["order_item_id"]) == [
        (10, 8, 2, "Mouse", D("25.50"), 1), (11, 8, 2, "Mouse", D("25.50"), 1),
        (12, 8, 1, "Laptop", D("1000.00"), 1), (13, 9, 3, "Gift Card", D("10.00"), 1)]


def test_rule_links(shop, spark):
    matches = rows(categories.rule_links(shop), ["product_id", "rule_id", "category_id"])
    # Mini Monitor: rules 2 and 3 by name, rule 4 by price; Mouse and Gift Card by price.
    assert matches == [(2, 4, 2), (3, 4, 2), (4, 2, 3), (4, 3, 2), (4, 4, 2)]
    _, links = categories.categorize_products(shop)
    assert sorted(r[0] for r in rows(links)) == [7, 8, 9, 10, 11]


def test_empty_report_writes_and_reads_back(spark, small_dir):
    df = sales.sales_report_json_job(spark, small_dir, start="01-02-2030", end="01-01-2030")
    assert df.columns == ["week_number", "document"] and df.count() == 0


def test_single_report_document_in_display_order(shop):
    doc = json.loads(rows(sales.sales_report_json(shop, START, END, "week", per_period=False))[0][0])
    keys = [(r["week_number"], r["product_id"], r["productName"]) for r in doc["results"]]
    assert keys == [(201652, 1, "Laptop"), (201652, 2, "Mouse"), (201701, 2, "Mouse"),
                    (201701, 3, "Gift Card"), (201753, 4, "Mini Monitor"), (201800, 1, "Laptop"),
                    (201800, 1, "Laptop Promo")]
