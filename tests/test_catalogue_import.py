"""Importing a supplier's parts, and correcting the dates of listed orders. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from shoplake import schema as S
from shoplake.plans import catalogue
from shoplake.plans.catalogue import catalogue_tables, import_parts
from shoplake.plans.order_changes import redate_orders, redate_orders_job
from shoplake.sources.tables import Shop, load, table_path

PARTS = [
    (1, "ring", "tools", 10.0), (2, "ring", "tools", None), (3, "", "new", 99999999.99), (4, "bolt", "new", 1.005),
    (5, "é" * 100, None, 0.0), (6, "nut", "twice", 2.5), (7, "nut", "Tools", 2.5),
    (8, None, "tools", 1.0), (9, "x" * 101, "tools", 1.0), (10, "a", "y" * 101, 1.0), (11, "a", "other", 1e9),
    (12, "a", "other", float("nan")), (13, "a", "other", float("inf"))]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def shop(spark):
    table = lambda name, *rows: spark.createDataFrame(rows, S.TABLES[name])
    return Shop(spark, products=table("products", (5, "ring", D("1.00"))),
                categories=table("categories", (1, "tools"), (2, "twice"), (3, "twice"), (4, "tools ")),
                product_categories=table("product_categories", (70, 9, 40)),
                order_items=table("order_items", (1, 1, 50, "gone", D("1.00"), 1)))


def _parts(spark, rows=PARTS):
    return spark.createDataFrame(rows, "p_partkey long, p_name string, p_type string, p_retailprice double")


def _counts(spark, folder):
    kept = catalogue_tables(spark, folder)
    return {name: kept.read(name).count() for name in kept.schemas}


def test_parts_become_products_with_links(spark, shop, folder):
    rows = {r.p_partkey: r for r in import_parts(shop, _parts(spark), folder).collect()}
    assert {k: (r.name, r.price, r.category_name, r.links) for k, r in rows.items()} == {
        1: ("ring", D("10.00"), "tools", 1), 2: ("ring", D("0.00"), "tools", 1), 3: ("", D("99999999.99"), "new", 1),
        4: ("bolt", D("1.01"), "new", 1), 5: ("é" * 100, D("0.00"), None, 0), 6: ("nut", D("2.50"), "twice", 2),
        7: ("nut", D("2.50"), "Tools", 1)}
    assert sorted(r.product_id for r in rows.values()) == list(range(51, 58))  # 50 is named by an item line
    kept = catalogue_tables(spark, folder)
    assert sorted((r.category_id, r.name) for r in kept.read("categories").collect()) == [(10, "Tools"), (11, "new")]
    links = kept.read("product_categories").collect()
    assert sorted(r.product_category_id for r in links) == list(range(71, 78))
    assert {r.category_id for r in links if r.product_id == rows[6].product_id} == {2, 3}
    refused = spark.read.parquet(folder + "/quarantine")
    assert {r.p_partkey: r.reason for r in refused.collect()} == {
        8: "no_name", 9: "name_too_long", 10: "type_too_long", **dict.fromkeys((11, 12, 13), "price_out_of_range")}


def test_stored_parts_are_all_imported(spark, odd_dir, folder):
    parts = spark.read.parquet(odd_dir + "/part.parquet")
    got = catalogue.import_catalogue_job(spark, odd_dir, folder)
    accepted = catalogue.judged_parts(parts).where("reason is null")
    assert 0 < accepted.count() == got.count() == got.select("product_id").distinct().count()
    base = load(spark, odd_dir)
    for table in (base.products, base.order_items, base.product_categories):
        assert got.join(table, "product_id", "left_semi").count() == 0


def test_listed_orders_move_from_local_time_to_utc(spark, folder):
    date = lambda *x: dt.datetime(*x)
    rows = [(1, 7, date(2016, 11, 6, 1, 30), D("1.00"), None), (2, 7, date(2017, 3, 12, 2, 30), D("1.00"), 1),
            (10, 7, date(2020, 7, 1, 0, 0, 0, 5), D("1.00"), 9), (20, 7, date(2020, 7, 1), D("1.00"), 1)]
    orders = spark.createDataFrame(rows, S.SHOP_ORDERS)
    ids = spark.createDataFrame([(1,), (2,), (10,), (10,), (99,), (None,)], "id long")
    got = {r.order_id: tuple(r)[1:] for r in redate_orders(orders, ids).collect()}
    moved = [date(2016, 11, 6, 9, 30), date(2017, 3, 12, 10, 30), date(2020, 7, 1, 7, 0, 0, 5), date(2020, 7, 1)]
    assert got == {r[0]: (r[1], new, *r[3:]) for r, new in zip(rows, moved)}
    orders.write.parquet(table_path(folder, "shop_orders"))
    for _ in range(2):
        written = {r.order_id: r.order_date for r in redate_orders_job(spark, folder, folder + "/out", ids).collect()}
        assert list(written[k] for k in (1, 2, 10, 20)) == moved
