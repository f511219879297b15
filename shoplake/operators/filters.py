"""Key lookups and range filters over the shop tables.

Each returns a lazy DataFrame; the predicates are plain comparisons on stored
columns so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import Shop, distinct_lines

DATE_FORMAT = "%m-%d-%Y"


def parse_report_date(value) -> dt.datetime:
    """A report bound: 'MM-DD-YYYY' text or a date, as that day's midnight.

    Anything else raises ValueError before any table is read.
    """
    if isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, str):
        raise ValueError(f"date must be MM-DD-YYYY, got {value!r}")
    return dt.datetime.strptime(value, DATE_FORMAT)


def date_range_condition(column: str, start, end):
    """start midnight <= column <= end midnight: the end date's first instant only."""
    lo = parse_report_date(start)
    hi = parse_report_date(end)
    return (F.col(column) >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col(column) <= F.lit(hi).cast("timestamp_ntz"))


def orders_between(shop: Shop, start, end) -> DataFrame:
    """Orders placed from the start date's midnight to the end date's midnight."""
    return shop.shop_orders.where(date_range_condition("order_date", start, end))


def orders_for_customer(shop: Shop, customer_id: int) -> DataFrame:
    """All orders of one customer: id, status, date and stored total."""
    return (shop.shop_orders
            .where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
            .select("order_id", "order_status", "order_date", "order_total"))


def customer_by_id(shop: Shop, customer_ids: Iterable[int]) -> DataFrame:
    """Customers whose id is in ``customer_ids``; unknown ids give no row."""
    ids = [int(i) for i in customer_ids]
    return (shop.customers
            .where(F.col("customer_id").isin(ids))
            .select("customer_id", "first_name", "last_name"))


def items_for_order(shop: Shop, order_id) -> DataFrame:
    """Distinct item lines of one order. ``order_id`` may be an int or a Column."""
    key = order_id if not isinstance(order_id, int) else F.lit(order_id).cast("bigint")
    return (distinct_lines(shop.order_items.where(F.col("order_id") == key))
            .select("order_item_id", "product_id", "product_name", "quantity", "price"))


def first_order_id(shop: Shop) -> DataFrame:
    """One row, one column: the smallest order_id (a parquet min/max friendly agg)."""
    return shop.shop_orders.agg(F.min("order_id").alias("order_id"))


def match_condition(name_col, price_col, name_contains=None, price_below=None):
    """Case-sensitive substring and strict price ceiling; None means no condition."""
    cond = F.lit(True)
    if name_contains is not None:
        cond = cond & F.col(name_col).contains(name_contains)
    if price_below is not None:
        cond = cond & (F.col(price_col) < F.lit(price_below).cast("decimal(10,2)"))
    return cond


def match_products(shop: Shop, name_contains=None, price_below=None) -> DataFrame:
    """Products whose name contains ``name_contains`` and price is below ``price_below``."""
    return shop.products.where(match_condition("name", "price", name_contains, price_below))


def nth_row(df: DataFrame, key: str, n: int = 0) -> DataFrame:
    """The row with the (n+1)-th smallest ``key``; empty if there are fewer rows.

    ``orderBy().offset().limit()`` plans as a top-k (TakeOrderedAndProject):
    each task keeps only n + 1 rows.
    """
    return df.orderBy(key).offset(n).limit(1)
