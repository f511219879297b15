"""Global positions and dense key assignment without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned by the sort order (``orderBy``), each row
gets ``monotonically_increasing_id()`` (partition index in the upper bits,
position inside the sorted partition in the lower 33 bits), and the ranked
rows are checkpointed. The checkpoint fixes the partition layout, so the
count per partition and the rows themselves can never disagree, even when
an executor is lost and tasks are recomputed. A running sum over the few
per-partition counts gives each partition its offset; that table has one
row per partition, so its broadcast has a proven bound.

The sort keys must be unique, so that the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_order_offsets(df: DataFrame, order_cols, position: str | None = "position",
                       start: int = 1, weight: str | None = None,
                       running: str | None = None,
                       totals: dict[str, str] | None = None) -> DataFrame:
    """Add ``position`` (start, start + 1, ... in order) and running totals.

    ``running`` is the sum of ``weight`` over all rows strictly before the
    row in the order of ``order_cols``; ``totals`` maps more output names to
    weight columns in the same way. All come from one sort.
    """
    sums = dict(totals or {})
    if running:
        sums[running] = weight
    ranked = cut_lineage(
        df.orderBy(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOW_BITS)))
    names = {out: f"_w{i}" for i, out in enumerate(sums)}
    counts = ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(sums[out]).alias(names[out]) for out in sums])
    # One row per Spark partition: a bounded table, safe in one task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset"),
        *[F.coalesce(F.sum(names[out]).over(before), F.lit(0)).alias(names[out] + "_offset")
          for out in sums])
    out = ranked.join(F.broadcast(offsets), "_part")
    if position:
        out = out.withColumn(position, (F.col("_row_offset") + F.col("_mid").bitwiseAND(
            F.lit(_LOW_MASK)) + F.lit(start)).cast("bigint"))
    inside = (Window.partitionBy("_part").orderBy("_mid")
              .rowsBetween(Window.unboundedPreceding, -1))
    for name, column in sums.items():
        out = out.withColumn(name, (F.col(names[name] + "_offset") + F.coalesce(
            F.sum(column).over(inside), F.lit(0))).cast("bigint"))
    return out.drop("_part", "_mid", "_row_offset", *[names[n] + "_offset" for n in sums])


def with_position(df: DataFrame, order_cols, name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: start, start + 1, ... in the order of ``order_cols`` (unique)."""
    return with_order_offsets(df, order_cols, position=name, start=start)


def with_running_total(df: DataFrame, order_cols, weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before, in order."""
    return with_order_offsets(df, order_cols, position=None, weight=weight, running=name)
