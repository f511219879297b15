"""Cut a corpus into contiguous shards of equal size in bytes.

Rows are put in order of their id. Each partition adds up its own bytes and rows,
a running sum over these totals tells where each partition begins in the whole
corpus, and a row's shard follows from the place of its middle byte: the corpus is
cut at equal targets. Only ids, sizes and checksums are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), so empty
    rows count too. Shards are contiguous in key order and their bytes differ by
    about one row; ``slot`` numbers a shard's rows from 0 without gaps. Null keys
    come first, rows with equal keys stay in any fixed order, an empty table gives
    no rows, and other columns are not read. With fewer rows than shards, some
    shards stay empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(key), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival")))
    parts = cut_lineage(rows.repartitionByRange(key, "arrival")
                        .withColumn("part", F.spark_partition_id()))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("corpus_bytes")))

    inside = Window.partitionBy("part").orderBy(key, "arrival")
    # One row for each shuffle partition: small whatever the corpus holds.
    placed = (parts.withColumn("bytes_to_here", F.sum("size").over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(inside) - 1)
              .join(F.broadcast(totals), "part"))
    middle_twice = 2 * (F.col("bytes_before") + F.col("bytes_to_here")) - F.col("size")
    placed = cut_lineage(placed.select(
        key, "size", "text_crc32",
        F.floor(middle_twice * F.lit(shards) / (2 * F.col("corpus_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("position")))
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))
