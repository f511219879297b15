"""What changes of orders did: the delivery backlog, re-dated sales and corrected dates.

The reports take the last change of each order (or order and day) as the maximum of
``(changed_at, update_id)``. A change delivered twice does not alter a maximum, so
copies need no removal, and the maximum is formed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schema as S
from shoplake.functions.labels import VALID_STATUSES
from shoplake.functions.periods import month_number
from shoplake.functions.timeutil import local_to_utc
from shoplake.operators.mutations import update_rows
from shoplake.session import run_path
from shoplake.sources.tables import Shop, distinct_lines, load, with_columns_of, write_table


def delivery_backlog_by_day(shop: Shop) -> DataFrame:
    """Orders in each delivery status at the end of every day.

    Only orders with a valid status change count, as nothing tells when others moved.
    They wait (status 1) from the day of their order until their first change.

    Plan: each order gives plus and minus ones on the days it moved. These are summed per
    day and status, which leaves a table no longer than the calendar; running sums and
    the days without a change are formed on that.
    """
    orders = shop.shop_orders.select("order_id", F.to_date("order_date").alias("ordered"))
    moved = (shop.order_updates.where(F.col("order_status").isin(list(VALID_STATUSES)))
             .groupBy("order_id", F.to_date("changed_at").alias("day"))
             .agg(F.max(F.struct("changed_at", "update_id", "order_status")).alias("last"))
             .join(orders, "order_id")
             .select("order_id", "ordered", "day", F.col("last.order_status").alias("entered")))
    by_order = Window.partitionBy("order_id").orderBy("day")
    waited = F.col("before").isNull() & (F.col("ordered") < F.col("day"))

    def step(day: str, status, n: int):
        return F.struct(F.col(day).alias("day"), status.alias("order_status"), F.lit(n).alias("n"))

    steps = moved.withColumn("before", F.lag("entered").over(by_order)).select(F.explode(F.array_compact(F.array(
        step("day", F.col("entered"), 1),
        F.when(F.col("before").isNotNull(), step("day", F.col("before"), -1)),
        F.when(waited, step("ordered", F.lit(1), 1)),
        F.when(waited, step("day", F.lit(1), -1))))).alias("step")).select("step.*")
    changes = steps.groupBy("day", "order_status").agg(F.sum("n").alias("n"))
    by_status = Window.partitionBy("order_status").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())  # over a few rows for each day
    return (changes.select("day", "order_status", F.sum("n").over(by_status).alias("order_count"),
                           F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), last_day).alias("until"))
            .where("order_count > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "order_status", "order_count"))


def with_new_dates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``new_date``: the date an order was last moved to, or the one it has."""
    status = F.col("order_status")
    latest = (updates.where(F.col("order_date").isNotNull()
                            & (status.isNull() | status.isin(list(VALID_STATUSES))))
              .groupBy("order_id")
              .agg(F.max(F.struct("changed_at", "update_id", "order_date")).alias("last"))
              .select("order_id", F.col("last.order_date").alias("moved_to")))
    return (orders.join(latest, "order_id", "left")
            .withColumn("new_date", F.coalesce("moved_to", "order_date")).drop("moved_to"))


def restated_monthly_sales(items: DataFrame, dated: DataFrame) -> DataFrame:
    """Monthly product totals that differ between the stored and the new order dates.

    Lines are summed once per product and pair of old and new month; the two
    views are then formed from these sums.
    """
    months = dated.select("order_id", month_number("order_date").alias("old_month"),
                          month_number("new_date").alias("new_month"))
    lines = distinct_lines(items.select("order_item_id", "order_id", "product_id", "price", "quantity")
                           .join(months, "order_id"))
    sums = lines.groupBy("product_id", "old_month", "new_month").agg(
        F.sum("price").alias("revenue"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"))
    views = sums.select("product_id", "revenue", "quantity", F.explode(F.array(
        F.struct(F.col("old_month").alias("month_number"), F.lit(True).alias("old")),
        F.struct(F.col("new_month").alias("month_number"), F.lit(False).alias("old")))).alias("view"))

    def total(column: str, old: bool, kind: str):
        value = F.when(F.col("view.old") == old, F.col(column)).otherwise(F.lit(0).cast(kind))
        return F.sum(value).cast(kind)

    return (views.groupBy("product_id", "view.month_number").agg(
        total("revenue", True, "decimal(20,2)").alias("old_revenue"),
        total("revenue", False, "decimal(20,2)").alias("new_revenue"),
        total("quantity", True, "bigint").alias("old_quantity"),
        total("quantity", False, "bigint").alias("new_quantity"))
        .where("old_revenue != new_revenue or old_quantity != new_quantity"))


# Jobs over a stored shop: (spark, path) -> DataFrame.

def delivery_backlog_by_day_job(spark: SparkSession, path: str) -> DataFrame:
    return delivery_backlog_by_day(load(spark, path))


def restate_monthly_sales_job(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the orders with their new dates; return the monthly totals that change."""
    shop = load(spark, path)
    dated = with_new_dates(shop.shop_orders, shop.order_updates)
    redated = with_columns_of(dated.withColumn("order_date", F.col("new_date")), S.SHOP_ORDERS)
    write_table(redated, output or run_path(spark, "restate_monthly_sales"), "shop_orders")
    return restated_monthly_sales(shop.order_items, dated)


def redate_orders(orders: DataFrame, ids: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """``orders`` with the dates of some read as local time of ``zone`` and moved to UTC.

    ``ids`` has one column of order ids. Repeated ids count once, and ids that name no
    order change nothing.
    """
    wrong = orders.join(ids.toDF("order_id").distinct(), "order_id", "left_semi")
    return update_rows(orders, wrong.select("order_id", local_to_utc("order_date", zone).alias("order_date")), "order_id")


def redate_orders_job(spark: SparkSession, path: str, output: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Write the orders with the dates of ``ids`` corrected; by default of every id divisible by ten.

    Dates are always taken from the stored orders, so a repeated run shifts none twice.
    """
    orders = load(spark, path).shop_orders
    ids = orders.where("order_id % 10 = 0").select("order_id") if ids is None else ids
    return write_table(redate_orders(orders, ids), output or run_path(spark, "redate_orders"), "shop_orders")
