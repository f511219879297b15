"""Tables that are changed in parts: what a change touches, stops half way, and reports from totals."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans import incremental, sales
from shoplake.sources.tables import load

SCHEMA = T.StructType().add("id", "long").add("text", "string")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(folder):
    return {file: os.stat(file).st_mtime_ns for file in glob.glob(folder + "/**/*.parquet", recursive=True)}


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id long, text string, part long")


def _content(kept, name="a"):
    return sorted(tuple(r) for r in kept.read(name).select("part", "id", "text").collect())


def test_new_lines_touch_their_id_range_and_months(spark, odd_dir, folder, monkeypatch):
    shop = load(spark, odd_dir)
    monkeypatch.setattr(incremental, "ID_RANGE", 1000)
    incremental.merge_new_lines(spark, folder, shop.order_items, shop.shop_orders)
    before = _files(folder)
    line = shop.order_items.orderBy(F.desc("order_item_id")).limit(1)
    incremental.merge_new_lines(spark, folder, line.withColumn("quantity", F.col("quantity") + 1), shop.shop_orders)
    new = [f for f, time in _files(folder).items() if before.get(f) != time and "/state/" not in f]
    assert len(new) == 2 and len(before) > 20
    units = lambda df: df.agg(F.sum("quantity_sold")).first()[0]
    assert units(incremental.read_daily(spark, folder)) == units(sales.all_time_sales(shop, "day")) + 1


@pytest.mark.parametrize("interval", ["day", "week", "month"])
def test_reports_from_totals_equal_those_from_lines(spark, odd_dir, folder, interval):
    shop = load(spark, odd_dir)
    incremental.merge_new_lines(spark, folder, shop.order_items, shop.shop_orders)
    midnight = (shop.shop_orders.join(shop.order_items.select("order_id"), "order_id")
                .where("order_date = date_trunc('day', order_date)").agg(F.max("order_date")).first()[0])
    for start, end in ((dt.date(2018, 3, 14), midnight), (midnight, midnight), (dt.date(2020, 1, 2), dt.date(2020, 1, 1))):
        expected = sales.product_sales(shop, start, end, interval)
        got = incremental.sales_from_totals(shop, folder, start, end, interval)
        assert got.schema.simpleString() == expected.schema.simpleString()
        rows = sorted(map(str, got.collect()))
        assert rows == sorted(map(str, expected.collect())) and (bool(rows) or start > dt.date(2019, 12, 31))
