"""Daily sales totals kept current from new item lines, and reports read from them.

Two tables are kept and always change together (:mod:`shoplake.sources.kept`):

* ``lines``: every distinct item line loaded so far, with its day, in parts by ranges of
  the line id. New lines have new ids and late copies near ones, so a run looks for
  earlier copies of its lines in few parts.
* ``days``: sales per product, purchase name and day, in parts by month.

A run adds its lines to the totals of their days and takes away what earlier copies of
the same lines had added there, for example before their order was re-dated. Only the
months and id ranges that this touches are read and written. A run that stops half way
has changed nothing; a repeated run finds its lines and changes no total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schema as S
from shoplake.functions.periods import day_number, month_number, period_number
from shoplake.operators.joins import bounded_broadcast
from shoplake.plans.sales import DEFAULT_END, DEFAULT_START, check_parameters, dated_lines
from shoplake.session import cut_lineage, run_path
from shoplake.sources.kept import KeptTables
from shoplake.sources.tables import Shop, load

#: Line ids in one part; about 200 MB where ids have few gaps.
ID_RANGE = 2**22
LINE_SCHEMA = T.StructType([*S.ORDER_ITEMS.fields, T.StructField("day", T.DateType())])
DAY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("revenue", S.MONEY_SUM),
    T.StructField("units", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def _tables(spark: SparkSession, folder: str) -> KeptTables:
    return KeptTables(spark, folder, {"lines": LINE_SCHEMA, "days": DAY_SCHEMA})


def _parts(rows: DataFrame) -> list[int]:
    return [row.part for row in rows.select("part").distinct().collect()]


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id", "product_name", "day", "part").agg(
        *[F.sum(x).cast(DAY_SCHEMA[x].dataType).alias(x) for x in ("revenue", "units", "lines")])


def merge_new_lines(spark: SparkSession, table: str, new_items: DataFrame, orders: DataFrame) -> None:
    """Merge ``new_items`` (order_items rows) into the totals kept at ``table``."""
    kept = _tables(spark, table)
    new = cut_lineage(new_items.join(orders.select("order_id", F.to_date("order_date").alias("day")), "order_id")
                      .select(*LINE_SCHEMA.names).dropDuplicates()
                      .withColumn("part", F.floor(F.col("order_item_id") / ID_RANGE)))
    ranges, number = _parts(new), kept.last_change() + 1
    if not kept.parts("lines") & set(ranges) and not kept.parts("days"):
        # The first lines meet no earlier ones. They are dealt by day, so that they are
        # summed and written to their months without further shuffles.
        days = _totals(new.select("product_id", "product_name", "day", F.col("price").alias("revenue"),
                                  F.col("quantity").alias("units"))
                       .repartitionByRange("day", "product_id")
                       .withColumn("part", month_number("day")).withColumn("lines", F.lit(1)))
        months = _parts(new.select(month_number("day").alias("part")))
        kept.change(number, {"days": (days, months), "lines": (new, ranges)}, as_dealt=["days"])
        return
    stored = kept.read("lines", ranges)
    ids = new.select("order_item_id")
    earlier = stored.join(ids, "order_item_id", "left_semi").select(new.columns)
    signed = new.withColumn("sign", F.lit(1)).unionByName(earlier.withColumn("sign", F.lit(-1)))
    changes = cut_lineage(_totals(signed.select(
        "product_id", "product_name", "day", month_number("day").alias("part"),
        (F.col("price") * F.col("sign")).alias("revenue"), (F.col("quantity").cast("long") * F.col("sign")).alias("units"),
        F.col("sign").alias("lines"))).where("revenue != 0 or units != 0 or lines != 0"))
    months = _parts(changes)
    # Totals that fall to no lines stay as rows of zeros, so that a month is never left without rows.
    # Months that have no totals yet take the changes as they are.
    held = sorted(kept.parts("days") & set(months))
    days = changes
    if held:
        known = F.col("part").isin(held)
        days = _totals(kept.read("days", held).unionByName(changes.where(known))).unionByName(changes.where(~known))
    lines = stored.join(ids, "order_item_id", "left_anti").select(new.columns).unionByName(new)
    kept.change(number, {"days": (days, months), "lines": (lines, ranges)})


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """The maintained daily sales table (empty before the first run)."""
    return _tables(spark, table).read("days").where("lines > 0").select(
        "product_id", "product_name", day_number("day").alias("day_number"),
        F.col("revenue").alias("product_sales_revenue"), F.col("units").alias("quantity_sold"))


def sales_from_totals(shop: Shop, table: str, start, end, interval: str) -> DataFrame:
    """The product sales report of a range, read from the daily totals at ``table``.

    Whole days come from the totals, of which only the months in the range are read. The
    range ends with the first instant of its end date, so lines of that instant come from
    the shop's tables. The result equals the report over all lines, as long as the totals
    hold all of them.
    """
    first, last = check_parameters(start, end, interval)
    kept = _tables(shop.spark, table)
    month = lambda date: date.year * 100 + date.month
    months = {part for part in kept.parts("days") if month(first) <= part <= month(last)}
    days = (kept.read("days", months)
            .where((F.col("day") >= F.lit(first.date())) & (F.col("day") < F.lit(last.date())) & (F.col("lines") > 0))
            .select("product_id", "product_name", "day", "revenue", "units"))
    # Few orders fall on one instant, so their lines are found without shuffling all lines.
    shop = shop.replace(shop_orders=bounded_broadcast(shop.shop_orders.where(F.col("order_date") == F.lit(last))))
    instant = dated_lines(shop, last, last) if first <= last else dated_lines(shop, last, last).limit(0)
    rows = days.unionByName(instant.select(
        "product_id", "product_name", F.to_date("order_date").alias("day"), F.col("price").alias("revenue"),
        F.col("quantity").cast("long").alias("units")))
    return (rows.groupBy("product_id", "product_name", period_number("day", interval).alias(f"{interval}_number"))
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("product_sales_revenue"),
                 F.sum("units").alias("quantity_sold")))


def sales_by_day_incremental_job(spark: SparkSession, path: str,
                                 table: str | None = None) -> DataFrame:
    """Load the shop's item lines into the maintained daily table and return it."""
    shop = load(spark, path)
    table = table or run_path(spark, "sales_by_day_incremental")
    merge_new_lines(spark, table, shop.order_items, shop.shop_orders)
    return read_daily(spark, table)


def _from_totals_job(spark: SparkSession, path: str, table: str | None, interval: str) -> DataFrame:
    shop = load(spark, path)
    if table is None:
        table = run_path(spark, "sales_from_totals")
        merge_new_lines(spark, table, shop.order_items, shop.shop_orders)
    return sales_from_totals(shop, table, DEFAULT_START, DEFAULT_END, interval)


def weekly_sales_from_totals_job(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """The weekly sales report from kept daily totals; without ``table`` these are made first."""
    return _from_totals_job(spark, path, table, "week")


def monthly_sales_from_totals_job(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """The monthly sales report from kept daily totals; without ``table`` these are made first."""
    return _from_totals_job(spark, path, table, "month")
