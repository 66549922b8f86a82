"""Snapshot tables: each write of a mutable table (flags, registry, claim state) is a new folder.

Plain Parquet has no MERGE. A job that changes a table writes the whole new version into a
fresh folder ``<root>/snapshot=<id>`` and only then adds a record with that id under
``<root>/commits``. Readers take the newest recorded id. Records are only ever added, so a crashed
write is never visible and never hides what was there, and older snapshots stay readable for audit.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder on any file system that Spark reads, or None."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(at) if system.exists(at) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return path_status(spark, path) is not None


def _snapshot_id(batch_id: int | None) -> str:
    if batch_id is not None:
        return f"{int(batch_id):012d}"
    return f"t{int(time.time() * 1000):015d}"


def write_snapshot(df: DataFrame, root: str, batch_id: int | None = None, lookup: str | None = None) -> str:
    """Write ``df`` as a new snapshot under ``root`` and make it the latest; returns its path.

    With a ``batch_id`` (a streaming micro-batch id) the snapshot name is deterministic, so a
    replayed batch overwrites its own half-written folder instead of adding a second one.

    Rows are sorted by the column ``lookup``, if given, which also gets Bloom filters: reading one of its values skips
    the files and row groups without it.
    """
    spark = df.sparkSession
    snap = _snapshot_id(batch_id)
    path = f"{root.rstrip('/')}/snapshot={snap}"
    writer = df.write
    if lookup:
        writer = (df.repartitionByRange(lookup).sortWithinPartitions(lookup).write
                  .option(f"parquet.bloom.filter.enabled#{lookup}", "true"))
    writer.mode("overwrite").parquet(path)
    record = spark.createDataFrame([(snap,)], T.StructType([T.StructField("value", T.StringType())]))
    record.coalesce(1).write.mode("overwrite").text(f"{root.rstrip('/')}/commits/snapshot={snap}")
    return path


def latest_snapshot_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot, or None when the table has none yet."""
    if not path_exists(spark, f"{root.rstrip('/')}/commits"):
        return None
    snapshots = [r[0] for r in spark.read.text(f"{root.rstrip('/')}/commits").select("value").collect()]
    return f"{root.rstrip('/')}/snapshot={max(snapshots)}" if snapshots else None


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest snapshot of a table, or None when there is none."""
    path = latest_snapshot_path(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
