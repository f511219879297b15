"""Draw a small but complete shop from the full one, to try reports on real data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schema as S
from shoplake.functions.draws import uniform
from shoplake.session import cut_lineage, run_path
from shoplake.sources.tables import Shop, distinct_lines, load, write_table


def extract_shop(shop: Shop, share: float = 0.05, seed: int = 7) -> Shop:
    """The drawn customers with everything that their history and its reports need.

    Customers are drawn by a hash of seed and id, each with the same chance, so the same
    seed gives the same shop however the tables are stored. Orders, item lines, products,
    category links and categories follow from there and keep their values; repeated
    item lines come once.
    """
    customers = shop.customers.where(uniform(seed, "test shop", "customer_id") < share)
    # Written once each, so that what follows from them doesn't go through the full tables again.
    orders = cut_lineage(shop.shop_orders.join(customers.select("customer_id"), "customer_id", "left_semi"))
    items = cut_lineage(distinct_lines(shop.order_items.join(orders.select("order_id"), "order_id", "left_semi")))
    products = cut_lineage(shop.products.join(items.select("product_id"), "product_id", "left_semi"))
    links = shop.product_categories.join(products.select("product_id"), "product_id", "left_semi")
    categories = shop.categories.join(links.select("category_id"), "category_id", "left_semi")
    return Shop(shop.spark, customers=customers, shop_orders=orders, order_items=items, products=products,
                product_categories=links, categories=categories)


def extract_test_shop_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the six tables of the small shop; return (table_name, row_id) of every row in it."""
    small, output = extract_shop(load(spark, path)), output or run_path(spark, "extract_test_shop")
    written = {name: write_table(small.table(name).select(S.TABLES[name].names), output, name) for name in S.CORE_TABLES}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(S.KEYS[name]).alias("row_id")) for name, rows in written.items()])
