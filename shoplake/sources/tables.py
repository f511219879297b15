"""Typed scans of the shop tables and the ``Shop`` bundle.

A shop is stored as one Parquet dataset per table, ``<path>/<table>.parquet``.
Each table is read with its declared schema from :mod:`shoplake.schema`. Reading compares
it with one of the table's files; loading raw exports compares it with all of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake import schema as S
from shoplake.session import SHOP_SETTINGS, configure

FILES_PER_TASK = 64


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(path: str, name: str) -> str:
    """Where table ``name`` of the shop stored under ``path`` lives."""
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, name: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, location: str, declared: T.StructType, name: str) -> None:
    """Compare the footer of every file of a table with its declared schema.

    One Spark job reads the footers and returns each different schema once. Files in a
    store that only Spark's own readers can open are compared from the driver.
    """
    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                try:
                    store, place = FileSystem.from_uri(file)
                    footer = parquet.read_schema(place, filesystem=store)
                    found.append(from_arrow_schema(footer, prefer_timestamp_ntz=True).json())
                except (OSError, ValueError, pa.ArrowException, PySparkException):
                    found.append(None)  # only Spark can open the file or knows its types
            yield batch.assign(schema=found)

    files = spark.read.schema(declared).parquet(location).inputFiles()
    footers = (spark.createDataFrame([(file,) for file in files], "file string")
               .repartition(-(-len(files) // FILES_PER_TASK) or 1)
               .mapInPandas(read_footers, "file string, schema string"))
    kinds = footers.groupBy("schema", F.when(F.col("schema").isNull(), F.col("file")).alias("unread")).agg(
        F.min("file").alias("file")).collect()
    for kind in kinds:
        if kind.schema is not None:
            check_schema(T.StructType.fromJson(json.loads(kind.schema)), declared, f"{name} ({kind.file})")
    with ThreadPoolExecutor(16) as pool:
        unread = [kind.unread for kind in kinds if kind.schema is None]
        for file, found in zip(unread, pool.map(lambda x: spark.read.parquet(x).schema, unread), strict=True):
            check_schema(found, declared, f"{name} ({file})")


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one shop table with its declared schema.

    With ``check`` the footers of all files are compared with the declared schema
    first: a column that one file lacks would otherwise read as nulls. Without it,
    only one file is looked at. The scan itself always uses the declared schema, so
    projections and filters prune columns and reach the Parquet reader.
    """
    declared = S.TABLES[name]
    location = table_path(path, name)
    if check:
        check_files(spark, location, declared, name)
    else:
        check_schema(spark.read.parquet(location).schema, declared, name)
    return spark.read.schema(declared).parquet(location)


class Shop:
    """The shop's tables as lazily read DataFrames.

    ``Shop(spark, path)`` reads each table from ``path`` on first use.
    ``Shop(spark, customers=df, ...)`` wraps DataFrames built elsewhere, and
    :meth:`replace` returns a new shop with some tables swapped, which is how
    the write operators hand back their results.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, **tables: DataFrame):
        unknown = set(tables) - set(S.TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = configure(spark, SHOP_SETTINGS)
        self.path = path
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in S.TABLES:
            raise KeyError(name)
        if name not in self._tables:
            if self.path is None:
                raise KeyError(f"table {name} was not given and no path is set")
            self._tables[name] = read_table(self.spark, self.path, name, check=False)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in S.TABLES:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> "Shop":
        merged = dict(self._tables)
        merged.update(tables)
        return Shop(self.spark, self.path, **merged)


def load(spark: SparkSession, path: str) -> Shop:
    """Open the shop stored under ``path``."""
    return Shop(spark, path)


def write_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write table ``name`` of a shop under ``output`` and read it back."""
    location = table_path(output, name)
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def distinct_lines(items: DataFrame) -> DataFrame:
    """Item lines with delivered-twice copies removed.

    A copy is identical in every column, so removing whole-row repeats keeps
    one row per ``order_item_id``. Grouping on the whole row is a plain hash
    aggregate; keeping a subset of columns would need ``first()`` aggregates,
    which Spark runs as a sort-based aggregate for string columns. The frame
    must keep ``order_item_id``. After a join on ``order_id`` the rows are
    already hash-partitioned by it, which satisfies the aggregate, so no
    further shuffle is needed.
    """
    if "order_item_id" not in items.columns:
        raise ValueError("distinct_lines needs the order_item_id column")
    return items.dropDuplicates()


def distinct_lines_by_order(items: DataFrame) -> DataFrame:
    """As :func:`distinct_lines`, for lines that are grouped or joined by order next.

    Lines are shuffled once, to their orders, and copies are removed there. Otherwise each
    task would first look for copies among all lines it reads, and lines would be shuffled
    again for what follows.
    """
    return distinct_lines(items.repartition("order_id"))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Change-feed rows with identical repeats removed (one row per update_id)."""
    if "update_id" not in updates.columns:
        raise ValueError("distinct_updates needs the update_id column")
    return updates.dropDuplicates()


def with_columns_of(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to exactly the columns of ``schema``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_appended(spark: SparkSession, location: str, schema) -> DataFrame:
    """A table that jobs append to; empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
