"""Integrity checks: key, reference, not-null, length and status rules.

All rules of a table are tested in one pass over it. References are looked up by
left joins on the distinct keys of the other table; then the rows are grouped by
their key, which finds repeated keys and leaves one row per key whose failed rules
are listed as ``(table_name, column_name, rule, row_id)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.labels import VALID_STATUSES
from shoplake.operators.mutations import backfill_status
from shoplake.session import cut_lineage
from shoplake.sources.tables import Shop, distinct_lines_by_order

# Longest text each column may hold, in Unicode code points.
MAX_LENGTHS = (
    ("customers", "first_name", 50),
    ("customers", "last_name", 50),
    ("products", "name", 100),
    ("categories", "name", 100),
    ("order_items", "product_name", 100),
)

# (table, column, referenced table, referenced key)
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("product_categories", "product_id", "products", "product_id"),
    ("product_categories", "category_id", "categories", "category_id"),
)

NOT_NULL = (
    ("order_items", "product_name"),
    ("shop_orders", "order_status"),
)

PRIMARY_KEYS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("categories", "category_id"),
    ("product_categories", "product_category_id"),
    ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
)


def _value_faults(table: str) -> dict[tuple[str, str], Column]:
    """The tests a row can fail by its own values: (column, rule) to condition."""
    faults = {}
    for name, column in NOT_NULL:
        if name == table:
            faults[column, "not_null"] = F.col(column).isNull()
    for name, column, limit in MAX_LENGTHS:
        if name == table:
            faults[column, "max_length"] = F.char_length(column) > limit
    if table == "shop_orders":
        faults["order_status", "status_range"] = ~F.col("order_status").isin(list(VALID_STATUSES))
    return faults


def _known(keys: DataFrame, flag: str) -> DataFrame:
    """The distinct values of a key column, marked by ``flag``.

    All but the keys of orders are written first. Spark spreads the lines of the best-selling
    product over many tasks only where neither side of the join is grouped right before it.
    """
    known = keys.distinct()
    if keys.columns != ["order_id"]:
        known = cut_lineage(known)
    return known.withColumn(flag, F.lit(True))


def _table_violations(shop: Shop, table: str, key: str) -> DataFrame:
    """The failed rules of one table, from a single scan of it."""
    rows = shop.table(table)
    faults = _value_faults(table)
    references = [(column, other, other_key) for name, column, other, other_key in FOREIGN_KEYS
                  if name == table]
    names = list(faults)
    rows = rows.select(key, *[column for column, _, _ in references if column != key],
                       *[fault.alias(f"_fault{i}") for i, fault in enumerate(faults.values())])
    for column, other, other_key in references:
        known = _known(shop.table(other).select(F.col(other_key).alias(column)), "_known")
        rows = rows.join(known, column, "left")
        rows = rows.withColumn(f"_fault{len(names)}", F.col("_known").isNull()).drop("_known")
        names.append((column, "foreign_key"))
    # Keys hardly repeat, so rows are moved to their keys at once: to group them before
    # that as well would only take memory.
    checked = rows.repartition(key).groupBy(key).agg(
        (F.count(F.lit(1)) > 1).alias("_repeated"),
        *[F.bool_or(f"_fault{i}").alias(f"_fault{i}") for i in range(len(names))])
    failed = [F.when(F.col("_repeated"), F.struct(F.lit(key).alias("column_name"),
                                                  F.lit("primary_key").alias("rule")))]
    failed += [F.when(F.col(f"_fault{i}"), F.struct(F.lit(column).alias("column_name"),
                                                    F.lit(rule).alias("rule")))
               for i, (column, rule) in enumerate(names)]
    return (checked.select(F.col(key).cast("bigint").alias("row_id"),
                           F.explode(F.array_compact(F.array(*failed))).alias("_failed"))
            .select(F.lit(table).alias("table_name"), "_failed.column_name", "_failed.rule", "row_id"))


def violations(shop: Shop) -> DataFrame:
    """Every rule violation, one row per (table, column, rule, row id)."""
    return reduce(DataFrame.unionByName,
                  [_table_violations(shop, table, key) for table, key in PRIMARY_KEYS])


def refuse_rows(shop: Shop) -> tuple[Shop, dict[str, DataFrame]]:
    """Split the core tables into a consistent shop and refused rows with their ``reason``.

    The reason is 'value' if a row breaks a rule by itself, else 'reference' if a row it
    names is missing or refused. Tables are judged after those they refer to, so a
    refused row takes along all that depends on it. Copies of item lines count once, and
    orders without a status get the default first. Each judged table is written once.
    """
    accepted, refused = {}, {}
    for table in ("customers", "products", "categories", "product_categories", "shop_orders", "order_items"):
        rows = shop.table(table)
        if table == "order_items":
            rows = distinct_lines_by_order(rows)
        if table == "shop_orders":
            rows = backfill_status(rows)
        columns, missing = rows.columns, F.lit(False)
        for name, column, other, other_key in FOREIGN_KEYS:
            if name == table:
                known = _known(accepted[other].select(F.col(other_key).alias(column)), f"_{other}")
                rows = rows.join(known, column, "left")
                missing = missing | F.col(f"_{other}").isNull()
        faulty = reduce(Column.__or__, _value_faults(table).values(), F.lit(False))
        judged = cut_lineage(rows.select(
            *columns, F.when(faulty, "value").when(missing, "reference").alias("reason")))
        accepted[table] = judged.where("reason is null").drop("reason")
        refused[table] = judged.where("reason is not null")
    return shop.replace(**accepted), refused


# Reasons an item line is quarantined, in the order they are tested.
ITEM_REASONS = ("unknown_order", "unknown_product", "missing_name", "bad_quantity")


def item_line_reasons(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of each line, or null if it passes.

    Existence of the order and product is found by left joins against the
    key columns only (each key at most once, so no row is multiplied).
    """
    order_keys = _known(orders.select("order_id"), "_has_order")
    product_keys = _known(products.select("product_id"), "_has_product")
    checked = (lines.join(order_keys, "order_id", "left")
               .join(product_keys, "product_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), F.lit("unknown_order"))
              .when(F.col("_has_product").isNull(), F.lit("unknown_product"))
              .when(F.col("product_name").isNull(), F.lit("missing_name"))
              .when(F.col("quantity") < 1, F.lit("bad_quantity")))
    return checked.withColumn("reason", reason).drop("_has_order", "_has_product")
