"""What keeps the jobs' memory and disk in bounds on large tables."""

from __future__ import annotations

import contextlib
import glob
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.plans import analytics, categories, incremental, lookups
from shoplake.sources.tables import load


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def no_small_tables(spark):
    """Plans as they are for tables too large to broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    yield
    spark.conf.set(limit, before)


def test_more_rows_make_more_partitions_not_larger_ones(spark, small_dir):
    load(spark, small_dir)
    rows = spark.range(8_000_000).select(F.xxhash64("id").alias("key")).distinct()
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_units_meet_the_products_in_one_join(spark, small_dir, no_small_tables):
    for outer in (False, True):
        assert "LeftSemi" not in _plan(categories.purchases_by_category(load(spark, small_dir), outer))


def test_report_from_totals_shuffles_no_lines_to_orders(spark, small_dir, no_small_tables):
    shop, table = load(spark, small_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incremental.merge_new_lines(spark, table, shop.order_items, shop.shop_orders)
    assert "SortMergeJoin" not in _plan(incremental.sales_from_totals(shop, table, "11-01-2019", "03-01-2020", "week"))


def test_pairs_need_no_shuffle_by_product(spark, small_dir, no_small_tables):
    plan = _plan(analytics.product_pairs_bought_together(load(spark, small_dir)))
    assert "LeftSemi" in plan and "hashpartitioning(product_id" not in plan


def test_a_task_reads_a_small_piece_of_a_large_file(spark, small_dir):
    load(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.range(5_000_000).select(F.xxhash64("id").alias("key")).coalesce(1)
    rows.write.option("parquet.block.size", 2**22).parquet(folder)
    fewest = "spark.sql.files.minPartitionNum"
    spark.conf.set(fewest, "1")
    try:
        assert spark.read.parquet(folder).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(fewest)


def test_basket_sizes_shuffle_lines_once(spark, small_dir, no_small_tables):
    # lines, orders and the sums of months
    assert _plan(analytics.basket_size_by_month(load(spark, small_dir))).count("Exchange") == 3


def test_order_totals_shuffle_lines_once(spark, small_dir, no_small_tables):
    assert _plan(lookups.order_total_drift(load(spark, small_dir))).count("Exchange") == 2


def test_lines_are_refused_without_a_shuffle_for_copies_alone(spark, small_dir, no_small_tables, monkeypatch):
    plans, write = [], quality.cut_lineage
    monkeypatch.setattr(quality, "cut_lineage", lambda rows: plans.append(_plan(rows)) or write(rows))
    quality.refuse_rows(load(spark, small_dir))
    assert "hashpartitioning(order_id" in plans[-1] and "hashpartitioning(order_item_id" not in plans[-1]


def test_lines_of_one_product_are_checked_by_several_tasks(spark, small_dir, no_small_tables):
    shop = load(spark, small_dir)
    best = shop.products.first().product_id
    lines = spark.range(0, 200_000, 1, 8).select(
        F.col("id").alias("order_item_id"), F.col("id").alias("order_id"),
        F.when(F.col("id") != 7, best).otherwise(-1).alias("product_id"),
        F.lit("a").alias("product_name"), F.lit(1).cast("decimal(10,2)").alias("price"), F.lit(1).alias("quantity"))
    sizes = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    found = quality.violations(shop.replace(order_items=lines)).where("column_name = 'product_id'")
    reasons = quality.item_line_reasons(lines, lines.select("order_id"), shop.products).where("reason is not null")
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        assert [row.row_id for row in found.collect() if row.table_name == "order_items"] == [7]
        assert [row.order_item_id for row in reasons.collect()] == [7]
        assert "skew=true" in _plan(found) and "skew=true" in _plan(reasons)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
