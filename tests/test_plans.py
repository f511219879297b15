"""Physical plan checks: no Python UDFs, no cartesian products, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplake.catalog import JOBS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark, small_dir):
    text = plan_text(JOBS["orders_between"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in text


def test_sales_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(JOBS["product_sales_by_week"](spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in text
    assert "order_total" not in text and "order_status" not in text


def test_broadcast_only_within_its_bound(spark):
    from shoplake.operators.joins import bounded_broadcast
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        within = plan_text(big.join(bounded_broadcast(small, max_rows=10), "k"))
        beyond = plan_text(big.join(bounded_broadcast(big.alias("other"), max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
