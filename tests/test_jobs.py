"""Incremental loads, key assignment, generation, ingest checks and analytics."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from shoplake.operators.keys import with_position, with_running_total
from shoplake.plans import analytics, incremental, orders, sales
from shoplake.sources.tables import Shop, load


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_incremental_runs_equal_full_recompute(spark, odd_dir):
    shop = load(spark, odd_dir)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    items = shop.order_items
    # Three overlapping loads: every line at least once, some twice across runs.
    first = items.where(F.col("order_id") % 3 == 0)
    second = items.where(F.col("order_id") % 3 != 2)
    third = items
    for batch in (first, second, third):
        incremental.merge_new_lines(spark, table, batch, shop.shop_orders)
    expected = sales.all_time_sales(shop, "day")
    got = incremental.read_daily(spark, table)
    first_result = _rows(got)
    assert first_result == _rows(expected.select(*got.columns))
    # Replaying the last run changes nothing.
    incremental.merge_new_lines(spark, table, third, shop.shop_orders)
    assert _rows(incremental.read_daily(spark, table)) == first_result


def test_positions_match_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"),
                                     (F.col("id") % 4).cast("int").alias("w"))
    for parts in (1, 7):
        placed = with_position(df.repartition(parts), ["k"]).collect()
        by_key = sorted((r.k, r.position) for r in placed)
        assert [p for _, p in by_key] == list(range(1, 5001))
        totals = with_running_total(df.repartition(parts), ["k"], "w", "before").collect()
        running, expect = 0, {}
        for k, w in sorted((r.k, r.w) for r in totals):
            expect[k] = running
            running += w
        assert all(r.before == expect[r.k] for r in totals)


def test_generated_orders_repeat_at_any_partitioning(spark, small_dir):
    shop = load(spark, small_dir)
    one = orders.generate_orders(shop.replace(customers=shop.customers.coalesce(1)))
    many = orders.generate_orders(shop.replace(customers=shop.customers.repartition(8)))
    assert _rows(one["result"]) == _rows(many["result"])
    assert _rows(one["order_items"]) == _rows(many["order_items"])
    result = one["result"]
    assert result.count() == 4 * shop.customers.count()
    assert result.select("order_id").distinct().count() == result.count()
    counts = result.agg(F.min("item_count"), F.max("item_count")).first()
    assert counts[0] >= 0 and counts[1] <= 5
    items = one["order_items"]
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("t"))
    check = result.join(per_order, "order_id", "left").where(
        (F.coalesce("n", F.lit(0)) != F.col("item_count"))
        | (F.coalesce("t", F.lit(0)) != F.col("order_total")))
    assert check.count() == 0
    span = result.agg(F.min("order_date"), F.max("order_date")).first()
    assert str(span[0]) >= "2016-11-01 07:00:00" and str(span[1]) <= "2026-11-01 08:00:00"


def test_generated_item_counts_are_uniform(spark, data_root):
    shop = load(spark, os.path.join(data_root, "sf0.01"))
    result = orders.generate_orders(shop)["result"]
    n = result.count()
    shares = {r[0]: r[1] / n for r in result.groupBy("item_count").count().collect()}
    assert set(shares) == set(range(6))
    assert all(abs(s - 1 / 6) <= 0.02 for s in shares.values())


def test_frequent_sets_against_brute_force(spark):
    # Made-up baskets for the test, including a repeated product in one basket.
    baskets = [[1, 2, 3], [1, 2], [1, 2, 3, 4], [2, 3], [1, 3], [5], [1, 2, 3], [4, 4, 1]]
    rows = [(i, p) for i, b in enumerate(baskets) for p in b]
    items = spark.createDataFrame(
        [(k, o, p, "x", None, 1) for k, (o, p) in enumerate(rows)],
        "order_item_id bigint, order_id bigint, product_id bigint, product_name string, "
        "price decimal(10,2), quantity int")
    shop = Shop(spark, order_items=items)
    min_count = math.ceil(0.3 * len(baskets))
    got = {tuple(r.products): r.orders
           for r in analytics.frequent_sets(analytics.order_baskets(shop), min_count).collect()}
    sets = [set(b) for b in baskets]
    expected = {}
    for size in range(1, 5):
        for combo in combinations(sorted(set().union(*sets)), size):
            n = sum(1 for b in sets if set(combo) <= b)
            if n >= min_count:
                expected[combo] = n
    assert got == expected


def test_approximate_buyers_within_error(spark, odd_dir):
    shop = load(spark, odd_dir)
    lines = shop.order_items.join(shop.shop_orders, "order_id")
    exact = {r[0]: r[1] for r in lines.join(shop.product_categories, "product_id")
             .join(shop.categories, "category_id")
             .groupBy("category_id").agg(F.countDistinct("customer_id")).collect()}
    approx = {r.category_id: r.buyers for r in analytics.approx_buyers_by_category(shop).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in exact.items())


def test_quantiles_within_rank_error(spark, odd_dir):
    shop = load(spark, odd_dir)
    got = {r.month_number: r for r in analytics.approx_order_total_quantiles(shop).collect()}
    totals = {}
    for r in shop.shop_orders.select(
            (F.year("order_date") * 100 + F.month("order_date")).alias("m"), "order_total").collect():
        totals.setdefault(r.m, []).append(r.order_total)
    for month, values in totals.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[month], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_recommendations(spark, odd_dir):
    shop = load(spark, odd_dir)
    recs = analytics.recommend_products(shop)
    bought = (shop.order_items.join(shop.shop_orders, "order_id")
              .select("customer_id", "product_id").distinct())
    assert recs.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0
    assert recs.join(shop.products, "product_id", "left_anti").count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("product_id").alias("d"),
                                          F.max("rank").alias("r"))
    assert per.where((F.col("n") != 10) | (F.col("d") != 10) | (F.col("r") != 10)).count() == 0
    ordered = recs.orderBy("customer_id", "rank").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a.customer_id == b.customer_id:
            assert a.score >= b.score


def test_category_prediction_held_out(spark, odd_dir):
    predictions, accuracy = analytics.predict_product_categories(load(spark, odd_dir))
    assert accuracy.first().accuracy >= 0.8
    categories = load(spark, odd_dir).categories
    assert predictions.join(categories, "category_id", "left_anti").count() == 0
    assert predictions.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_recommendations_do_not_depend_on_the_broadcast_cut(spark, odd_dir, monkeypatch):
    shop = load(spark, odd_dir)
    wide = _rows(analytics.recommend_products(shop))
    monkeypatch.setattr(analytics, "BROADCAST_RANKS", 3)
    assert _rows(analytics.recommend_products(shop)) == wide


def test_buyers_per_product_month_within_error(spark, odd_dir):
    shop = load(spark, odd_dir)
    lines = shop.order_items.join(shop.shop_orders, "order_id")
    exact = {(r[0], r[1]): r[2] for r in lines.groupBy(
        "product_id", (F.year("order_date") * 100 + F.month("order_date")).alias("m"))
        .agg(F.countDistinct("customer_id")).collect()}
    approx = {(r.product_id, r.month_number): r.buyers
              for r in analytics.approx_buyers_per_product_month(shop).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_recommendations_reach_the_popularity_baseline(spark, odd_dir):
    from pyspark.sql import Window
    shop = load(spark, odd_dir)
    with_items = shop.shop_orders.join(shop.order_items.select("order_id").distinct(), "order_id",
                                       "left_semi")
    latest = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc(),
                                                       F.col("order_id").desc())
    last = (with_items.withColumn("_k", F.row_number().over(latest)).where(F.col("_k") == 1)
            .select("customer_id", "order_id"))
    train = shop.replace(order_items=shop.order_items.join(last, "order_id", "left_anti"))
    held = (shop.order_items.join(last, "order_id").select("customer_id", "product_id")
            .distinct())
    recs = analytics.recommend_products(train, customers=last)

    def hit_rate(picks):
        hits = (picks.join(last, "customer_id", "left_semi")
                .join(held, ["customer_id", "product_id"]).select("customer_id").distinct())
        return hits.count() / last.count()

    bought = (train.order_items.join(train.shop_orders, "order_id")
              .select("customer_id", "product_id").distinct())
    popular = (bought.groupBy("product_id").count()
               .join(train.products.select("product_id"), "product_id"))
    candidates = (last.select("customer_id").crossJoin(popular)
                  .join(bought, ["customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.col("count").desc(), "product_id")
    baseline = candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 10)
    assert hit_rate(recs) >= hit_rate(baseline)


def test_segments_and_forecast_properties(spark, odd_dir):
    shop = load(spark, odd_dir)
    segments = analytics.customer_segments(shop)
    assert segments.count() == shop.customers.count()
    assert segments.select("customer_id").distinct().count() == shop.customers.count()
    scored = segments.where(F.col("segment") != "no_orders")
    for col in ("recency_score", "frequency_score", "monetary_score"):
        assert scored.where((F.col(col) < 1) | (F.col(col) > 4)).count() == 0
    no_orders = segments.where(F.col("segment") == "no_orders").join(
        shop.shop_orders, "customer_id", "left_semi").count()
    assert no_orders == 0
    forecast = analytics.weekly_demand_forecast(shop)
    assert forecast.where(F.col("forecast_units") < 0).count() == 0
    per_product = forecast.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    assert per_product.where(F.col("n") != 4).count() == 0
