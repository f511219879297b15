"""Joins over the shop's foreign keys.

Join strategy is left to Catalyst and AQE: large sides meet in a sort-merge
join on the key, and AQE switches to a broadcast at run time when one side
turns out small, or splits a skewed partition (the best-selling product and
the wholesale customer are hot keys). Only tables with a checked size are
broadcast explicitly, through :func:`bounded_broadcast`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import Shop, distinct_lines

# Largest table broadcast on an explicit hint. Lookup tables (categories,
# category rules) are far below it; anything larger is joined by a shuffle.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only if ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged and Spark joins it by a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def items_with_orders(shop: Shop) -> DataFrame:
    """Every distinct item line with its order's customer, date, total and status."""
    items = shop.order_items
    orders = shop.shop_orders.select("order_id", "customer_id", "order_date",
                                     "order_total", "order_status")
    joined = items.join(orders, "order_id", "inner")
    return distinct_lines(joined).select(
        "order_item_id", "order_id", "product_id", "product_name", "price", "quantity",
        "customer_id", "order_date", "order_total", "order_status")


def category_links(shop: Shop, keep_unresolved: bool = False) -> DataFrame:
    """Links with their category name: product_category_id, product_id, category_id, category_name.

    Inner by default (links to unknown categories drop). With
    ``keep_unresolved`` a link to an unknown category stays with category_id
    and category_name null.
    """
    categories = bounded_broadcast(
        shop.categories.select("category_id", F.col("name").alias("category_name")))
    links = shop.product_categories.select("product_category_id", "product_id",
                                           F.col("category_id").alias("link_category_id"))
    how = "left" if keep_unresolved else "inner"
    joined = links.join(categories, links.link_category_id == categories.category_id, how)
    return joined.select("product_category_id", "product_id",
                         categories.category_id, "category_name")


def product_category_pairs(shop: Shop) -> DataFrame:
    """Each link whose product and category exist, with both names."""
    products = shop.products.select("product_id", F.col("name").alias("product_name"))
    links = category_links(shop)
    return (links.join(products, "product_id", "inner")
            .select("product_category_id", "product_id", "product_name",
                    "category_id", "category_name"))


def _lines_with_customers(shop: Shop) -> DataFrame:
    """Distinct item lines of known products, with the ordering customer's first name."""
    items = shop.order_items.select("order_item_id", "order_id", "product_id", "quantity")
    orders = shop.shop_orders.select("order_id", "customer_id")
    lines = distinct_lines(items.join(orders, "order_id", "inner"))
    customers = shop.customers.select("customer_id", F.col("first_name").alias("customer_first_name"))
    known_products = shop.products.select("product_id")
    return (lines.join(known_products, "product_id", "left_semi")
            .join(customers, "customer_id", "inner"))


def purchase_lines(shop: Shop, keep_uncategorized: bool = False) -> DataFrame:
    """One row per distinct bought line and category link of its product.

    Customer-order, order-item and item-product are inner joins. The link and
    category joins are inner, or left outer with ``keep_uncategorized``. The
    row-multiplying link join comes last.
    """
    lines = _lines_with_customers(shop)
    links = category_links(shop, keep_unresolved=keep_uncategorized)
    how = "left" if keep_uncategorized else "inner"
    return (lines.join(links, "product_id", how)
            .select("order_item_id", "product_category_id", "customer_id",
                    "customer_first_name", "category_id", "category_name", "quantity"))


def customers_by_activity(shop: Shop, has_orders: bool) -> DataFrame:
    """Customers with at least one order (semi join) or with none (anti join)."""
    orders = shop.shop_orders.select("customer_id")
    how = "left_semi" if has_orders else "left_anti"
    return shop.customers.join(orders, "customer_id", how)


def uncategorized_products(shop: Shop) -> DataFrame:
    """Products with no link to an existing category."""
    return shop.products.join(category_links(shop).select("product_id"), "product_id", "left_anti")
