"""Reading the staged input tables and writing job outputs.

Inputs are Parquet datasets named after their table under one root
folder (``<root>/<name>.parquet``).  Outputs are Parquet datasets under
an output folder.  Writes never overwrite unless asked: every target is
checked before the first write, so a rerun without ``overwrite`` fails
before touching anything.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input or output table by name under ``root``."""
    return spark.read.parquet(table_path(root, name))


# Raw inputs whose per-row parsing dominates a job's cost.
RAW_TABLES = ("sdf_records", "sdf_archives")


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan yields fewer partitions.

    A large delivery arrives as many files and splits and is left as read,
    with no shuffle.  A delivery packed into one row group would otherwise
    be parsed by a single task: it is dealt round robin over the cores and
    checkpointed, because the optimizer would push a filter over the parsed
    text below a plain repartition, back into the single scan task.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return dealt(df)
    return df


def dealt(df: DataFrame, then: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``df`` computed once, with its rows dealt evenly over the cluster's cores, where ``then`` adds its columns.

    Rows that arrive in a few files of unequal size would otherwise be parsed by as many
    tasks, the longest of which holds up all others.
    """
    return materialize(then(df.repartition(df.sparkSession.sparkContext.defaultParallelism)))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw input table, spread over the cluster before per-row parsing."""
    return spread(read_table(spark, root, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def check_targets(spark: SparkSession, output_dir: str, names, mode: str) -> None:
    """Fail before any write when a target exists and ``mode`` is not overwrite."""
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    if mode == "overwrite":
        return
    existing = [n for n in names if path_exists(spark, table_path(output_dir, n))]
    if existing:
        raise FileExistsError(f"output tables already exist under {output_dir}: {', '.join(existing)}")


def write_table(df: DataFrame, output_dir: str, name: str, mode: str = "errorifexists", *partition_columns: str) -> str:
    """Write ``df`` as ``<output_dir>/<name>.parquet`` and return the path."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite" if mode == "overwrite" else "errorifexists").partitionBy(*partition_columns).parquet(path)
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a fresh temporary folder is set as the
    checkpoint folder and used; on a cluster, where executors could not see
    such a folder, that is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="assayframe-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It is computed once and survives the loss of executors, and later steps read only
    the columns that they need.
    """
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


__all__ = [
    "check_targets",
    "dealt",
    "materialize",
    "path_exists",
    "read_raw",
    "read_table",
    "scratch_dir",
    "shared_dir",
    "spread",
    "table_path",
    "write_table",
]
