"""Product sales reports by day, week or month.

The report counts an order when ``start midnight <= order_date <= end
midnight`` (the end date's first instant only), joins the order's items,
counts a delivered-twice line once, and groups by product, the name stored on
the item (exact comparison, null its own group) and the period key. Revenue
is the sum of the unit prices paid, not price times quantity; units are the
sum of quantities.

Plan: the date filter is on the raw timestamp, so it reaches the Parquet scan
of orders. Items join the filtered orders on ``order_id`` (a broadcast when
AQE sees the range is small, a sort-merge join otherwise), the copy removal
reuses that partitioning, and the aggregate runs partial-then-final, so the
hot best-selling product is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.labels import json_object, money_text
from shoplake.functions.periods import INTERVALS, period_number, week_number
from shoplake.operators.filters import date_range_condition, parse_report_date
from shoplake.operators.keys import with_position
from shoplake.operators.sets import top_per_group
from shoplake.sources.sinks import write_documents
from shoplake.sources.tables import Shop, distinct_lines, load
from shoplake.session import run_path

# Default range of the shop's standard sales reports.
DEFAULT_START = "11-01-2019"
DEFAULT_END = "03-01-2020"


def check_parameters(start, end, interval: str) -> tuple[dt.datetime, dt.datetime]:
    """Validate report parameters before anything is read.

    Dates are 'MM-DD-YYYY' text or dates; the interval must be exactly 'day',
    'week' or 'month'.
    """
    lo = parse_report_date(start)
    hi = parse_report_date(end)
    if interval not in INTERVALS:
        raise ValueError("interval not found")
    return lo, hi


def dated_lines(shop: Shop, start=None, end=None) -> DataFrame:
    """Distinct item lines joined to their order date, optionally within a range."""
    orders = shop.shop_orders.select("order_id", "order_date")
    if start is not None:
        orders = orders.where(date_range_condition("order_date", start, end))
    items = shop.order_items.select("order_item_id", "order_id", "product_id",
                                    "product_name", "price", "quantity")
    return distinct_lines(items.join(orders, "order_id", "inner"))


def sales_lines(shop: Shop, start, end, interval: str = "week") -> DataFrame:
    """Item lines in the range with their period key, before aggregation."""
    check_parameters(start, end, interval)
    key = f"{interval}_number"
    return dated_lines(shop, start, end).select(
        "order_item_id", "product_id", "product_name",
        period_number("order_date", interval).alias(key), "price", "quantity")


def _aggregate(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("price").alias("product_sales_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_sold"))


def product_sales(shop: Shop, start, end, interval: str) -> DataFrame:
    """Revenue and units per product, purchase name and period over a range.

    Columns: product_id, product_name, <interval>_number,
    product_sales_revenue decimal(20,2), quantity_sold bigint.
    """
    check_parameters(start, end, interval)
    key = f"{interval}_number"
    lines = dated_lines(shop, start, end).select(
        "product_id", "product_name", period_number("order_date", interval).alias(key),
        "price", "quantity")
    return _aggregate(lines, ["product_id", "product_name", key])


def product_totals(shop: Shop, start, end, product_id: int | None = None) -> DataFrame:
    """Revenue and units per product over a range, whatever name it sold under."""
    lines = dated_lines(shop, start, end)
    if product_id is not None:
        lines = lines.where(F.col("product_id") == F.lit(product_id).cast("bigint"))
    return _aggregate(lines.select("product_id", "price", "quantity"), ["product_id"])


def all_time_sales(shop: Shop, interval: str) -> DataFrame:
    """Product sales per period over every order, whatever its date."""
    if interval not in INTERVALS:
        raise ValueError("interval not found")
    key = f"{interval}_number"
    lines = dated_lines(shop).select(
        "product_id", "product_name", period_number("order_date", interval).alias(key),
        "price", "quantity")
    return _aggregate(lines, ["product_id", "product_name", key])


def sort_sales(report: DataFrame, interval: str) -> DataFrame:
    """The report in display order: period key, product, then name (null first)."""
    return report.orderBy(f"{interval}_number", "product_id", F.col("product_name").asc_nulls_first())


def sorted_sales(shop: Shop, start, end, interval: str = "week") -> DataFrame:
    """The report with an explicit 1-based ``position`` in display order."""
    key = f"{interval}_number"
    report = product_sales(shop, start, end, interval)
    placed = with_position(report, [key, "product_id", F.col("product_name").asc_nulls_first()])
    return placed.select("position", "product_id", "product_name", key,
                         "product_sales_revenue", "quantity_sold")


def _result_struct(key: str):
    return F.struct(
        F.col("product_id"),
        F.col("product_name").alias("productName"),
        F.col(key),
        money_text("product_sales_revenue").alias("product_sales_revenue"),
        F.col("quantity_sold").cast("string").alias("quantity_sold"))


def _iso_seconds(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%dT%H:%M:%S")


def sales_report_json(shop: Shop, start, end, interval: str = "week",
                      per_period: bool = True) -> DataFrame:
    """The sales report as JSON documents carrying the request parameters.

    With ``per_period`` (the default) there is one document per period,
    columns ``(<interval>_number, document)``; its results are that period's
    rows sorted by product id, then name (null first, then by code point).
    Without it, one document holds every row in display order; that single
    row must fit in one task, so use it for short ranges only.
    """
    lo, hi = check_parameters(start, end, interval)
    key = f"{interval}_number"
    report = product_sales(shop, start, end, interval)
    parameters = F.struct(
        F.lit(interval).alias("interval"),
        F.lit(_iso_seconds(lo)).alias("startdate"),
        F.lit(_iso_seconds(hi)).alias("enddate"))
    # Sorting an array of structs orders by fields in turn, nulls first.
    row = F.struct(F.col("product_id").alias("k1"),
                   F.col("product_name").alias("k2"),
                   _result_struct(key).alias("r"))
    if per_period:
        grouped = report.groupBy(key).agg(F.sort_array(F.collect_list(row)).alias("rows"))
        return grouped.select(
            key,
            json_object(parameters.alias("parameters"),
                        F.transform("rows", lambda x: x["r"]).alias("results")).alias("document"))
    row = F.struct(F.col(key).alias("k0"), F.col("product_id").alias("k1"),
                   F.col("product_name").alias("k2"), _result_struct(key).alias("r"))
    grouped = report.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return grouped.select(
        json_object(parameters.alias("parameters"),
                    F.transform("rows", lambda x: x["r"]).alias("results")).alias("document"))


def sales_json_lines(shop: Shop, interval: str = "month") -> DataFrame:
    """All-time sales, one compact JSON document per product, name and period."""
    key = f"{interval}_number"
    report = all_time_sales(shop, interval)
    return report.select("product_id", "product_name", key,
                         F.to_json(_result_struct(key), {"ignoreNullFields": "false"})
                         .alias("document"))


def top_products_by_week(shop: Shop, start, end, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each week of a range, ties kept.

    rank = 1 + number of products with strictly greater revenue that week.
    The rank filter becomes a per-week limit applied before the shuffle, so
    no task receives a whole week's products (see ``top_per_group``).
    """
    lines = dated_lines(shop, start, end).select(
        week_number("order_date").alias("week_number"), "product_id", "price")
    revenue = lines.groupBy("week_number", "product_id").agg(F.sum("price").alias("revenue"))
    ranked = top_per_group(revenue, ["week_number"], [F.col("revenue").desc()], top)
    return ranked.select("week_number", "product_id", "revenue", "rank")


def order_period_keys(shop: Shop) -> DataFrame:
    """Day, week and month keys of every order."""
    return shop.shop_orders.select(
        "order_id",
        period_number("order_date", "day").alias("day_number"),
        period_number("order_date", "week").alias("week_number"),
        period_number("order_date", "month").alias("month_number"))


# Jobs over a stored shop: (spark, path) -> DataFrame.

def product_sales_by_day_job(spark: SparkSession, path: str,
                             start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return product_sales(load(spark, path), start, end, "day")


def product_sales_by_week_job(spark: SparkSession, path: str,
                              start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return product_sales(load(spark, path), start, end, "week")


def product_sales_by_month_job(spark: SparkSession, path: str,
                               start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return product_sales(load(spark, path), start, end, "month")


def product_totals_job(spark: SparkSession, path: str,
                       start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return product_totals(load(spark, path), start, end)


def sales_lines_job(spark: SparkSession, path: str,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return sales_lines(load(spark, path), start, end, "week")


def sorted_weekly_sales_job(spark: SparkSession, path: str,
                            start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return sorted_sales(load(spark, path), start, end, "week")


def top_products_by_week_job(spark: SparkSession, path: str,
                             start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return top_products_by_week(load(spark, path), start, end)


def order_period_keys_job(spark: SparkSession, path: str) -> DataFrame:
    return order_period_keys(load(spark, path))


def sales_report_json_job(spark: SparkSession, path: str, start=DEFAULT_START,
                          end=DEFAULT_END, interval: str = "week",
                          output: str | None = None) -> DataFrame:
    """Report documents written to ``output``, one folder and one line per period.

    Parameters are checked before any table is read. The written documents
    are read back, so the returned frame does not recompute the report.
    """
    check_parameters(start, end, interval)
    key = f"{interval}_number"
    docs = sales_report_json(load(spark, path), start, end, interval)
    output = output or run_path(spark, "sales_report_json")
    write_documents(docs, output, partition_by=key)
    lines = spark.read.text(output)
    if key not in lines.columns:
        # No period had sales, so no period folder was written.
        return spark.createDataFrame([], f"{key} BIGINT, document STRING")
    return lines.select(F.col(key).cast("bigint").alias(key), F.col("value").alias("document"))


def sales_report_json_day_job(spark: SparkSession, path: str, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Report documents for each day of the range that had sales."""
    return sales_report_json_job(spark, path, start, end, "day")


def sales_report_json_month_job(spark: SparkSession, path: str, start="01-15-2019",
                                end="01-15-2020") -> DataFrame:
    """Report documents for each month of a year, the first and last cut by the range."""
    return sales_report_json_job(spark, path, start, end, "month")


_EXPORT_KEYS = "product_id BIGINT, productName STRING, month_number BIGINT"


def sales_json_export_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """All-time monthly sales written to ``output`` as JSON lines.

    The returned frame reads the written lines back and takes its key
    columns from each document.
    """
    docs = sales_json_lines(load(spark, path), "month")
    output = output or run_path(spark, "sales_json_export")
    write_documents(docs, output)
    lines = spark.read.text(output).select(F.col("value").alias("document"))
    keys = F.from_json("document", _EXPORT_KEYS)
    return lines.select(keys["product_id"].alias("product_id"),
                        keys["productName"].alias("product_name"),
                        keys["month_number"].alias("month_number"), "document")
