"""Lookups, row-level views and simple per-customer summaries.

Each ``*_job`` takes a session and the folder of a stored shop and returns a
lazy DataFrame. Parameters default to the shop's standard requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.labels import json_object, money_text, order_date_text, status_label
from shoplake.functions.periods import month_number
from shoplake.functions.timeutil import local_to_utc
from shoplake.operators import filters, joins
from shoplake.operators.sets import replicate
from shoplake.sources.tables import Shop, distinct_lines, distinct_lines_by_order, load

# The wholesale customer, the shop's largest buyer.
WHOLESALE_CUSTOMER = 10000000001
DEFAULT_CUSTOMER_IDS = (10000000001, 10000000002, 5)
SHOP_ZONE = "America/Los_Angeles"


def order_counts(shop: Shop) -> DataFrame:
    """Orders per customer, zero included; orders of unknown customers are ignored.

    Orders are counted per customer first (partial aggregation absorbs the
    wholesale customer), then left-joined to the customers.
    """
    counts = shop.shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (shop.customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count")))


def customer_monthly_orders(shop: Shop) -> DataFrame:
    """Order count and stored value per customer and month."""
    return (shop.shop_orders
            .groupBy("customer_id", month_number("order_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_total").alias("order_value")))


def status_by_month(shop: Shop) -> DataFrame:
    """Orders per month and status label (null label included)."""
    return (shop.shop_orders
            .groupBy(month_number("order_date").alias("month_number"),
                     status_label("order_status").alias("status_label"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def basket_totals(shop: Shop) -> DataFrame:
    """What each basket would cost at current list prices.

    Entries are exploded with their position, priced by an equi-join to
    products, and summed back per basket. An empty basket keeps its row
    (``explode_outer``) and totals 0.00.
    """
    entries = shop.baskets.select(
        "basket_id", F.size("product_ids").cast("int").alias("item_count"),
        F.explode_outer("product_ids").alias("product_id"))
    prices = shop.products.select("product_id", "price")
    priced = entries.join(prices, "product_id", "left")
    return priced.groupBy("basket_id", "item_count").agg(
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)").alias("basket_total")).select("basket_id", "item_count", "basket_total")


def order_status_labels(shop: Shop) -> DataFrame:
    """Every order with its status code and display label."""
    return shop.shop_orders.select("order_id", "order_status",
                                   status_label("order_status").alias("status_label"))


def order_date_texts(shop: Shop) -> DataFrame:
    """Every order date as the text the order history shows."""
    return shop.shop_orders.select("order_id", order_date_text("order_date").alias("order_date_text"))


def item_rows_json(shop: Shop) -> DataFrame:
    """Each distinct item line as a JSON object keyed by column, decimals as text."""
    items = distinct_lines(shop.order_items)
    return items.select(
        "order_item_id",
        json_object(F.col("order_item_id"), F.col("order_id"), F.col("product_id"),
                    F.col("product_name"), money_text("price").alias("price"),
                    F.col("quantity")).alias("document"))


def local_times_to_utc(shop: Shop, zone: str = SHOP_ZONE) -> DataFrame:
    """Every order date read as wall-clock time in ``zone``, as a UTC instant."""
    return shop.shop_orders.select("order_id",
                                   local_to_utc("order_date", zone).alias("order_date_utc"))


def order_total_drift(shop: Shop) -> DataFrame:
    """Orders whose stored total differs from the sum of their items' prices."""
    items = distinct_lines_by_order(shop.order_items.select("order_item_id", "order_id", "price"))
    sums = items.groupBy("order_id").agg(F.sum("price").alias("_sum"))
    joined = shop.shop_orders.select("order_id", "order_total").join(sums, "order_id", "left")
    items_total = F.coalesce("_sum", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return (joined.select("order_id", "order_total", items_total.alias("items_total"))
            .where(F.col("order_total") != F.col("items_total"))
            .select("order_id", "order_total", "items_total",
                    (F.col("order_total") - F.col("items_total")).cast("decimal(21,2)")
                    .alias("difference")))


# Jobs over a stored shop: (spark, path) -> DataFrame.

def orders_for_customer_job(spark: SparkSession, path: str,
                            customer_id: int = WHOLESALE_CUSTOMER) -> DataFrame:
    return filters.orders_for_customer(load(spark, path), customer_id)


def customer_by_id_job(spark: SparkSession, path: str,
                       customer_ids=DEFAULT_CUSTOMER_IDS) -> DataFrame:
    return filters.customer_by_id(load(spark, path), customer_ids)


def items_for_order_job(spark: SparkSession, path: str, order_id: int | None = None) -> DataFrame:
    """Items of ``order_id``, by default of the smallest order id.

    The smallest id is one aggregate value; it is joined as a one-row frame
    rather than collected.
    """
    shop = load(spark, path)
    if order_id is not None:
        return filters.items_for_order(shop, order_id)
    first = filters.first_order_id(shop)
    items = shop.order_items.join(F.broadcast(first), "order_id", "left_semi")
    return (distinct_lines(items)
            .select("order_item_id", "product_id", "product_name", "quantity", "price"))


def orders_between_job(spark: SparkSession, path: str, start="11-01-2019",
                       end="03-01-2020") -> DataFrame:
    return filters.orders_between(load(spark, path), start, end)


def match_products_job(spark: SparkSession, path: str, name_contains="Display",
                       price_below="500.00") -> DataFrame:
    return filters.match_products(load(spark, path), name_contains, price_below)


def items_with_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return joins.items_with_orders(load(spark, path))


def customers_with_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return joins.customers_by_activity(load(spark, path), True)


def customers_without_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return joins.customers_by_activity(load(spark, path), False)


def basket_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return basket_totals(load(spark, path))


def order_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return order_counts(load(spark, path))


def nth_order_job(spark: SparkSession, path: str, n: int = 2) -> DataFrame:
    return filters.nth_row(load(spark, path).shop_orders, "order_id", n)


def replicate_customers_job(spark: SparkSession, path: str, n: int = 4) -> DataFrame:
    customers = load(spark, path).customers
    return replicate(customers, n).select("customer_id", F.col("copy").cast("int"),
                                          "first_name", "last_name")


def order_status_labels_job(spark: SparkSession, path: str) -> DataFrame:
    return order_status_labels(load(spark, path))


def order_date_text_job(spark: SparkSession, path: str) -> DataFrame:
    return order_date_texts(load(spark, path))


def item_rows_json_job(spark: SparkSession, path: str) -> DataFrame:
    return item_rows_json(load(spark, path))


def local_times_to_utc_job(spark: SparkSession, path: str) -> DataFrame:
    return local_times_to_utc(load(spark, path))


def customer_monthly_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return customer_monthly_orders(load(spark, path))


def status_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return status_by_month(load(spark, path))


def order_total_drift_job(spark: SparkSession, path: str) -> DataFrame:
    return order_total_drift(load(spark, path))
