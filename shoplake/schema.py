"""Declared schemas of the shop tables.

Every table is read with one of these schemas; nothing is inferred. Ids are
64-bit, money is decimal(10,2) and timestamps are UTC wall-clock times
without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PRODUCT_CATEGORIES = T.StructType([
    T.StructField("product_category_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("name_contains", T.StringType()),
    T.StructField("price_below", MONEY),
    T.StructField("category_name", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_total", MONEY),
    T.StructField("order_status", T.IntegerType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
])

BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
])

ORDER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

# Table name -> declared schema, in load order.
TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "product_categories": PRODUCT_CATEGORIES,
    "category_rules": CATEGORY_RULES,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "baskets": BASKETS,
    "order_updates": ORDER_UPDATES,
}

# The six tables of the shop's relational model.
CORE_TABLES = ("customers", "products", "categories", "product_categories",
               "shop_orders", "order_items")

# First column of each table: its key.
KEYS = {name: schema.fields[0].name for name, schema in TABLES.items()}
