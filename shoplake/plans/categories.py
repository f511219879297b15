"""Category reports and rule-based categorisation.

Units per customer and category follow the shop's six-table join. An item
counts in full for every category link of its product (a product linked
twice to one category counts twice), so links are never de-duplicated.

Plan: lines are first reduced to one row per (customer, product) with the
summed quantity, a partial-then-final aggregate that also absorbs the hot
product and the wholesale customer. Only then are the link table (which
multiplies rows) and the customers table joined, and the result is
aggregated again per (customer, category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schema as S
from shoplake.functions.periods import month_number
from shoplake.operators.joins import (category_links, product_category_pairs, purchase_lines,
                                      uncategorized_products)
from shoplake.operators.keys import with_position
from shoplake.operators.phrases import with_limits_above, with_phrases
from shoplake.operators.sets import reconcile
from shoplake.sources.tables import Shop, distinct_lines, load, read_appended, with_columns_of
from shoplake.session import run_path

REPORT_COLUMNS = ["customer_id", "customer_first_name", "category_id", "category_name",
                  "number_purchased"]

# Price ceiling, in cents, of rules that set none.
ANY_PRICE = 2**62
# Links that rules added, with the rule that did.
RULE_LINKS = T.StructType([*S.PRODUCT_CATEGORIES.fields, S.CATEGORY_RULES["rule_id"]])


def _units_per_customer_product(shop: Shop) -> DataFrame:
    items = shop.order_items.select("order_item_id", "order_id", "product_id", "quantity")
    orders = shop.shop_orders.select("order_id", "customer_id")
    lines = distinct_lines(items.join(orders, "order_id", "inner"))
    return lines.groupBy("customer_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"))


def purchases_by_category(shop: Shop, keep_uncategorized: bool = False) -> DataFrame:
    """Units bought per customer and category over all time.

    With ``keep_uncategorized`` items of products without a usable link are
    kept under a null category (left joins to links and categories).
    """
    per_product = _units_per_customer_product(shop)
    links = category_links(shop, keep_unresolved=keep_uncategorized).select(
        "product_id", "category_id", "category_name")
    how = "left" if keep_uncategorized else "inner"
    # Links meet the products first, so the units meet one table only: Spark splits
    # the best-selling product in a single join, but not in two joins on one key.
    known = shop.products.select("product_id").distinct().join(links, "product_id", how)
    per_category = (per_product.join(known, "product_id", "inner")
                    .groupBy("customer_id", "category_id", "category_name")
                    .agg(F.sum("units").alias("number_purchased")))
    customers = shop.customers.select("customer_id",
                                      F.col("first_name").alias("customer_first_name"))
    return per_category.join(customers, "customer_id", "inner").select(*REPORT_COLUMNS)


def reconcile_category_reports(shop: Shop) -> DataFrame:
    """Rows found in only one of the inner and outer category reports."""
    return reconcile(purchases_by_category(shop), purchases_by_category(shop, True))


def category_sales_by_month(shop: Shop) -> DataFrame:
    """Revenue and units per category and month over all time."""
    items = shop.order_items.select("order_item_id", "order_id", "product_id", "price", "quantity")
    orders = shop.shop_orders.select("order_id", month_number("order_date").alias("month_number"))
    lines = distinct_lines(items.join(orders, "order_id", "inner"))
    per_product = (lines.groupBy("product_id", "month_number")
                   .agg(F.sum("price").alias("revenue"),
                        F.sum(F.col("quantity").cast("bigint")).alias("units"))
                   .join(shop.products.select("product_id"), "product_id", "left_semi"))
    links = category_links(shop).select("product_id", "category_id", "category_name")
    return (per_product.join(links, "product_id", "inner")
            .groupBy("category_id", "category_name", "month_number")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("product_sales_revenue"),
                 F.sum("units").alias("quantity_sold")))


def product_name_variants(shop: Shop) -> DataFrame:
    """Names each product sold under, against its current catalogue name."""
    items = shop.order_items.select("order_item_id", "order_id", "product_id", "product_name")
    per_name = (distinct_lines(items)
                .groupBy("product_id", "product_name")
                .agg(F.count(F.lit(1)).alias("lines")))
    current = shop.products.select("product_id", F.col("name").alias("current_name"))
    joined = per_name.join(current, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "current_name", "lines",
        F.coalesce(F.col("product_name") == F.col("current_name"), F.lit(False))
        .alias("matches_current"))


def rule_links(shop: Shop) -> DataFrame:
    """Every matching (product, rule, category) for the category rules.

    A rule points at every category whose name equals its category_name exactly.
    Products meet rules only through texts that their name contains, or through a price
    ceiling above their price where a rule asks for no text.
    """
    categories = shop.categories.select("category_id", F.col("name").alias("category_name"))
    rules = shop.category_rules.join(categories, "category_name", "inner")
    cents = lambda price: (F.col(price) * 100).cast("long")
    # A missing ceiling is above every price, and a missing price only below that.
    rules = rules.select("rule_id", "category_id", F.nullif("name_contains", F.lit("")).alias("phrase"),
                         F.col("name_contains").isNotNull().alias("needs_name"),
                         F.coalesce(cents("price_below"), F.lit(ANY_PRICE)).alias("limit"))
    products = shop.products.select("product_id", "name", F.coalesce(cents("price"), F.lit(ANY_PRICE - 1)).alias("cents"))
    by_text, by_price = rules.where("phrase is not null"), rules.where("phrase is null").drop("phrase")
    named = (with_phrases(products, "name", by_text.select("phrase")).join(by_text, "phrase")
             .where("cents < limit"))
    priced = with_limits_above(products, "cents", by_price.select("limit")).join(by_price, "limit").where("name is not null or not needs_name")
    columns = ["product_id", "rule_id", "category_id"]
    return named.select(columns).unionByName(priced.select(columns))


def categorize_products(shop: Shop, added: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Matches of the rules and the new link rows they add.

    Returns ``(matches, new_links)``. New link ids continue after the largest
    existing product_category_id, in (product_id, rule_id, category_id) order,
    so a rerun assigns the same ids. ``added`` holds links that earlier runs made, with
    their rules: they are not made again, and new ids continue after theirs too.
    """
    matches = rule_links(shop)
    links, new = shop.product_categories.select("product_category_id"), matches
    if added is not None:
        links = links.unionByName(added.select("product_category_id"))
        new = matches.join(added, ["product_id", "category_id", "rule_id"], "left_anti")
    base = links.select(F.coalesce(F.max("product_category_id"), F.lit(0))).scalar()
    placed = with_position(new, ["product_id", "rule_id", "category_id"], "_pos")
    new_links = placed.select((base + F.col("_pos")).alias("product_category_id"),
                              "category_id", "product_id", "rule_id")
    return matches, new_links


# Jobs over a stored shop: (spark, path) -> DataFrame.

def purchases_by_category_job(spark: SparkSession, path: str) -> DataFrame:
    return purchases_by_category(load(spark, path))


def purchases_by_category_outer_job(spark: SparkSession, path: str) -> DataFrame:
    return purchases_by_category(load(spark, path), keep_uncategorized=True)


def reconcile_category_reports_job(spark: SparkSession, path: str) -> DataFrame:
    return reconcile_category_reports(load(spark, path))


def category_sales_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return category_sales_by_month(load(spark, path))


def product_name_variants_job(spark: SparkSession, path: str) -> DataFrame:
    return product_name_variants(load(spark, path))


def uncategorized_products_job(spark: SparkSession, path: str) -> DataFrame:
    return uncategorized_products(load(spark, path))


def product_category_pairs_job(spark: SparkSession, path: str) -> DataFrame:
    return product_category_pairs(load(spark, path))


def purchase_lines_job(spark: SparkSession, path: str) -> DataFrame:
    return purchase_lines(load(spark, path))


def purchase_lines_outer_job(spark: SparkSession, path: str) -> DataFrame:
    return purchase_lines(load(spark, path), keep_uncategorized=True)


def categorize_products_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Rule matches; links not made before are appended to the table under ``output``."""
    output = (output or run_path(spark, "categorize_products")) + "/product_categories"
    matches, new_links = categorize_products(load(spark, path), read_appended(spark, output, RULE_LINKS))
    with_columns_of(new_links, RULE_LINKS).write.mode("append").parquet(output)
    return matches
