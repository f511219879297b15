"""Session settings and the shared working folder.

Jobs call :func:`configure` on whatever session they are handed. It pins the
session time zone to UTC (all stored times are UTC wall clock) and makes sure
adaptive execution is on, so that joins on the hot product and customer keys
are split by AQE's skew handling and small shuffle outputs are coalesced.

Jobs that write tables or cut lineage use :func:`work_path`, which places
everything under the folder the cluster names in ``spark.checkpoint.dir``
(or ``shoplake.output.dir`` when set). That folder must be shared storage on
a cluster, and a cluster session without it is refused. Only a local-mode
session that names neither gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}

# The shop's rows are ids and small numbers: shuffled they take about a tenth of a task's
# memory for them. Partitions are therefore small, and there are enough of them to begin with.
# Stored, rows are smaller still, and a task that reads them holds all its rows to sort or sum them.
SHOP_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession, further: dict[str, str] | None = None) -> SparkSession:
    """Apply the settings every job relies on, and ``further`` ones, and return the session."""
    for key, value in (_SETTINGS | (further or {})).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None)


def _local_scratch(spark: SparkSession) -> None:
    """Give a local-mode session that names no folders a scratch folder of its own."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "no output folder: set spark.checkpoint.dir (or shoplake.output.dir) "
            "to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(folder + "/checkpoints")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``shoplake.output.dir`` wins; otherwise a ``shoplake`` folder beside the
    session's checkpoint data is used.
    """
    root = spark.conf.get("shoplake.output.dir", None)
    if root:
        return root.rstrip("/")
    folder = checkpoint_dir(spark)
    if not folder:
        _local_scratch(spark)
        folder = checkpoint_dir(spark)
    return folder.rstrip("/") + "/shoplake"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the output root, e.g. work_path(s, "sales", "weekly")."""
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path, unique to this call, under the output root."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the session's checkpoint folder and read it back.

    The result depends only on the written files, so a lost executor
    recomputes from them rather than from the start, and nondeterministic
    columns (row ids after a sort) keep their values. A written table is
    computed once; an RDD checkpoint would compute its input twice.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        _local_scratch(spark)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/shoplake-tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
