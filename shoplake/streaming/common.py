"""Building blocks shared by the streaming jobs.

* :func:`read_stream` opens a shop table as a file stream with its declared
  schema. New Parquet files dropped into the table's folder arrive as new
  micro-batches.
* :func:`run_until_caught_up` runs a query with ``trigger(availableNow=True)``
  and a checkpoint, so a stopped job resumes where it left off.
* Sinks write each micro-batch to its own ``batch_id=N`` folder with
  overwrite, so a batch replayed after a failure replaces its own output
  instead of adding to it (exactly-once on top of the checkpoint).
* Aggregates emitted in update mode are merged into a kept table, of which a
  batch rewrites only the parts that it changes (:func:`merge_batch`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schema as S
from shoplake.session import configure, cut_lineage
from shoplake.sources.kept import KeptTables

# Keyed state (seen line ids, running aggregates) lives in RocksDB so that it
# spills to local disk instead of the executor heap and is snapshotted with
# every checkpoint.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Commit only each batch's changes to the state, not full snapshots every time.
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for the streaming jobs (RocksDB state, changelog commits)."""
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG, "false") != "true":
        spark.conf.set(CHANGELOG, "true")
    return spark


def stream_location(path: str, name: str) -> str:
    """The path pattern a table is streamed from."""
    # The character class makes the path a glob, which the file stream source
    # accepts for a single-file table as well as for a folder of part files.
    return f"{path.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A shop table as a stream, read with its declared schema."""
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(path, name))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N`` (replaces a replay)."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream
             .outputMode(output_mode)
             .foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``.

    An empty stream wrote nothing; that reads as an empty frame.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], full)
        raise


def merge_batch(kept: KeptTables, name: str, batch: DataFrame, keys: list[str], batch_id: int) -> None:
    """Put a batch's rows, with their ``part``, in place of those with the same keys.

    Only the parts in the batch are rewritten. Keys may be null. A batch of new parts alone,
    as the first and largest is, is written without a shuffle; later ones merge its files.
    """
    batch = cut_lineage(batch)
    parts = [row.part for row in batch.select("part").distinct().collect()]
    rows = batch
    held = kept.parts(name, before=batch_id) & set(parts)
    if held:  # rows of new parts are not looked for among earlier ones
        new = batch.where(F.col("part").isin(list(held))).select(*[F.col(key).alias(f"_{key}") for key in keys])
        same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        rows = kept.read(name, held, before=batch_id).join(new, same, "left_anti").unionByName(batch)
    kept.change(batch_id, {name: (rows, parts)}, as_dealt=[] if held else [name])
