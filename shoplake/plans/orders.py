"""Creating orders from baskets and generating repeatable demo orders.

New keys continue after each table's current maximum. They are assigned in
a stated order (baskets by ``basket_id``, items by basket then position,
generated orders by customer then copy) through :mod:`shoplake.operators.keys`,
which never pulls a whole table into one task. Because keys and random draws
depend only on the input, a rerun writes exactly the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schema as S
from shoplake.functions.draws import draw_int, uniform
from shoplake.functions.timeutil import interpolate_time, local_to_utc
from shoplake.operators.keys import with_order_offsets, with_position
from shoplake.operators.sets import replicate
from shoplake.sources.tables import Shop, load, read_appended, table_path, with_columns_of
from shoplake.session import cut_lineage, run_path

# Creation time used by the standard order-creation run.
DEFAULT_NOW = dt.datetime(2026, 11, 1)

# Demo-data parameters: orders per customer, largest basket, date span and zone.
DEMO_ORDERS_PER_CUSTOMER = 4
DEMO_MAX_ITEMS = 5
DEMO_START = dt.datetime(2016, 11, 1)
DEMO_END = dt.datetime(2026, 11, 1)
DEMO_ZONE = "America/Los_Angeles"
DEMO_SEED = 7

RESULT_SCHEMA = T.StructType([
    T.StructField("basket_id", T.LongType()), *[S.SHOP_ORDERS[c] for c in (
        "customer_id", "order_id", "order_date", "order_total", "order_status")],
    T.StructField("item_count", T.IntegerType())])
RESULT_COLUMNS = RESULT_SCHEMA.names


def _max_key(df: DataFrame, key: str) -> F.Column:
    """The largest ``key`` (0 for an empty table), as a scalar subquery."""
    return df.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def key_maxima(shop: Shop) -> dict[str, F.Column]:
    """The largest customer, order and item ids (0 for empty tables), as scalar columns."""
    return {"customer": _max_key(shop.customers, "customer_id"),
            "order": _max_key(shop.shop_orders, "order_id"),
            "item": _max_key(shop.order_items, "order_item_id")}


def create_orders(shop: Shop, baskets: DataFrame | None = None,
                  now: dt.datetime = DEFAULT_NOW,
                  maxima: dict[str, F.Column] | None = None) -> dict[str, DataFrame]:
    """Turn baskets into new customers, orders and items.

    Returns ``{"result", "customers", "shop_orders", "order_items"}``: the
    per-basket result and the rows to append to each table. A basket without
    a customer gets a new one with its names; a given customer id is used and
    the names ignored. Every entry becomes an item with quantity 1 and the
    product's current name and price; the total is the sum of those prices.
    ``maxima`` (see :func:`key_maxima`) gives the ids to continue after; by
    default they are read from the shop.
    """
    baskets = baskets if baskets is not None else shop.baskets
    maxima = maxima if maxima is not None else key_maxima(shop)
    sized = (baskets.withColumn("item_count", F.size("product_ids").cast("int"))
             .withColumn("_is_new", F.col("customer_id").isNull().cast("int")))
    # One sort gives the basket's rank, the items of earlier baskets and the
    # new customers of earlier baskets.
    placed = with_order_offsets(sized, ["basket_id"], position="_rank",
                                totals={"_items_before": "item_count",
                                        "_new_before": "_is_new"})
    placed = (placed
              .withColumn("_crank", F.when(F.col("_is_new") == 1, F.col("_new_before") + 1))
              .withColumn("customer_id", F.coalesce(
                  F.col("customer_id"), maxima["customer"] + F.col("_crank")))
              .withColumn("order_id", maxima["order"] + F.col("_rank"))
              .withColumn("_first_item", maxima["item"] + F.col("_items_before") + 1))

    entries = placed.select("basket_id", "order_id", "_first_item",
                            F.posexplode("product_ids").alias("_pos", "product_id"))
    products = shop.products.select("product_id", F.col("name").alias("product_name"), "price")
    # Written once: both the items table and the order totals read it.
    items = cut_lineage(entries.join(products, "product_id", "inner").select(
        (F.col("_first_item") + F.col("_pos")).alias("order_item_id"),
        "order_id", "product_id", "product_name", "price",
        F.lit(1).cast("int").alias("quantity"), "basket_id"))

    totals = items.groupBy("basket_id").agg(F.sum("price").alias("_total"))
    result = (placed.join(totals, "basket_id", "left")
              .select("basket_id", "customer_id", "order_id",
                      _ts(now).alias("order_date"),
                      F.coalesce("_total", F.lit(0)).cast("decimal(10,2)").alias("order_total"),
                      F.lit(1).cast("int").alias("order_status"), "item_count"))
    customers = (placed.where(F.col("_crank").isNotNull())
                 .select("customer_id", "first_name", "last_name"))
    return {
        "result": result,
        "customers": with_columns_of(customers, S.CUSTOMERS),
        "shop_orders": with_columns_of(result, S.SHOP_ORDERS),
        "order_items": with_columns_of(items, S.ORDER_ITEMS),
    }


def write_new_rows(parts: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write each table's new rows under ``output`` (overwrite: reruns are idempotent).

    The per-order result is written first and the new orders table is taken
    from it, so the orders are computed once.
    """
    spark = next(iter(parts.values())).sparkSession
    written = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        location = table_path(output, name)
        df.write.mode("overwrite").parquet(location)
        return spark.read.schema(df.schema).parquet(location)

    written["result"] = write("result", parts["result"])
    for name, df in parts.items():
        if name == "result":
            continue
        if name == "shop_orders":
            df = with_columns_of(written["result"], S.SHOP_ORDERS)
        written[name] = write(name, df)
    return written


def generate_orders(shop: Shop, per_customer: int = DEMO_ORDERS_PER_CUSTOMER,
                    max_items: int = DEMO_MAX_ITEMS, start: dt.datetime = DEMO_START,
                    end: dt.datetime = DEMO_END, zone: str = DEMO_ZONE,
                    seed: int = DEMO_SEED) -> dict[str, DataFrame]:
    """Random demo orders and items for the existing customers and products.

    Each customer gets ``per_customer`` orders. Basket size is uniform on
    0..``max_items``; items are drawn uniformly with replacement from the
    products, quantity 1, at the product's name and price. The order date is
    a whole-second wall-clock time uniform on [start, end) in ``zone``
    (ambiguous times read as standard time), stored as UTC. Draws hash the
    seed with the row's key, so any partitioning gives the same rows.

    Returns ``{"result", "shop_orders", "order_items"}``.
    """
    max_order = _max_key(shop.shop_orders, "order_id")
    max_item = _max_key(shop.order_items, "order_item_id")
    n_products = shop.products.select(F.count(F.lit(1))).scalar()
    orders = replicate(shop.customers.select("customer_id"), per_customer, "copy")
    # With no products to draw from, every basket is empty.
    orders = orders.withColumn(
        "item_count", F.when(n_products > 0, draw_int(seed, "item_count", max_items + 1,
                                                      "customer_id", "copy"))
        .otherwise(F.lit(0)).cast("int"))
    keyed = with_order_offsets(orders, ["customer_id", "copy"], position="_rank",
                               weight="item_count", running="_items_before")
    wall = interpolate_time(_ts(start), _ts(end), uniform(seed, "order_date", "customer_id", "copy"))
    keyed = (keyed.withColumn("order_id", max_order + F.col("_rank"))
             .withColumn("order_date", local_to_utc(wall, zone)))

    # sequence(0, -1) counts down, so empty baskets are excluded explicitly.
    slots = keyed.where(F.col("item_count") > 0).select(
        "customer_id", "copy", "order_id", "_items_before",
        F.explode(F.sequence(F.lit(0), F.col("item_count") - 1)).alias("_slot"))
    slots = slots.withColumn("_idx", draw_int(seed, "product", n_products,
                                              "customer_id", "copy", "_slot"))
    indexed = with_position(shop.products.select("product_id", "name", "price"),
                            ["product_id"], "_idx", start=0)
    # Written once: both the items table and the order totals read it.
    items = cut_lineage(slots.join(indexed, "_idx", "inner").select(
        (max_item + F.col("_items_before") + F.col("_slot") + 1).alias("order_item_id"),
        "order_id", "product_id", F.col("name").alias("product_name"), "price",
        F.lit(1).cast("int").alias("quantity")))

    totals = items.groupBy("order_id").agg(F.sum("price").alias("_total"))
    result = (keyed.join(totals, "order_id", "left")
              .select("order_id", "customer_id", "order_date",
                      F.coalesce("_total", F.lit(0)).cast("decimal(10,2)").alias("order_total"),
                      F.lit(1).cast("int").alias("order_status"), "item_count"))
    return {
        "result": result,
        "shop_orders": with_columns_of(result, S.SHOP_ORDERS),
        "order_items": with_columns_of(items, S.ORDER_ITEMS),
    }


def interpolated_order_times(shop: Shop, fraction_seed: int = DEMO_SEED,
                             start: dt.datetime = DEMO_START,
                             end: dt.datetime = DEMO_END) -> DataFrame:
    """For every order, the whole-second instant a hashed fraction through [start, end).

    Columns: order_id, fraction, interpolated_time. This is the date step of
    order generation applied to the order keys.
    """
    fraction = uniform(fraction_seed, "order_date", "order_id")
    return shop.shop_orders.select(
        "order_id", fraction.alias("fraction"),
        interpolate_time(_ts(start), _ts(end), fraction).alias("interpolated_time"))


# Jobs over a stored shop: (spark, path) -> DataFrame.

def append_orders(shop: Shop, output: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Create orders for the shop's baskets that have none yet under ``output``.

    Every run writes its rows into one partition of each table, named after the
    largest order id before it, and the result last. A run that broke off left no
    result, so the next one assigns the same ids and overwrites the same partitions.
    Returns the results of the shop's baskets, from this run and earlier ones.
    """
    spark = shop.spark
    run = T.StructField("after_order", T.LongType())
    schemas = {"result": RESULT_SCHEMA, "customers": S.CUSTOMERS, "shop_orders": S.SHOP_ORDERS,
               "order_items": S.ORDER_ITEMS}
    stored = {name: read_appended(spark, table_path(output, name), T.StructType([*schema.fields, run]))
              for name, schema in schemas.items()}
    finished = stored["result"].select("after_order").distinct()

    def largest(name: str, key: str) -> int:
        rows = shop.table(name).select(key).unionByName(
            stored[name].join(finished, "after_order", "left_semi").select(key))
        return rows.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]

    last = {"customer": largest("customers", "customer_id"), "order": largest("shop_orders", "order_id"),
            "item": largest("order_items", "order_item_id")}
    new = shop.baskets.join(stored["result"], "basket_id", "left_anti")
    parts = create_orders(shop, new, now, {k: F.lit(v).cast("bigint") for k, v in last.items()})
    result = cut_lineage(parts.pop("result"))
    parts["shop_orders"] = with_columns_of(result, S.SHOP_ORDERS)
    for name, rows in [*parts.items(), ("result", result)]:
        rows.write.mode("overwrite").parquet(f"{table_path(output, name)}/after_order={last['order']}")
    return (spark.read.schema(RESULT_SCHEMA).parquet(table_path(output, "result"))
            .join(shop.baskets.select("basket_id"), "basket_id", "left_semi").select(*RESULT_COLUMNS))


def create_orders_job(spark: SparkSession, path: str, now: dt.datetime = DEFAULT_NOW,
                      output: str | None = None) -> DataFrame:
    """Create an order for every basket without one and append the rows under ``output``."""
    return append_orders(load(spark, path), output or run_path(spark, "create_orders"), now)


def generate_orders_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Generate the demo orders and write them as new tables under ``output``."""
    parts = generate_orders(load(spark, path))
    output = output or run_path(spark, "generate_orders")
    return write_new_rows(parts, output)["result"]


def interpolate_time_job(spark: SparkSession, path: str) -> DataFrame:
    return interpolated_order_times(load(spark, path))
