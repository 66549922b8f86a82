"""Replay-safe tables for ``foreachBatch`` sinks, of which a micro-batch rewrites only the parts it touches.

Rows are dealt to buckets by a hash of their key. Micro-batch ``k`` reads the buckets that its rows fall into, merges
them, and writes these buckets alone under ``<root>/snapshot=k``. Then it adds a record of its own under
``<root>/commits``, which names for every bucket the batch that wrote it last. Records and bucket files are never
changed or deleted, so a crash at any point leaves the earlier state in place. When Spark replays batch ``k`` after a
failure (same id, same rows), it builds on the newest record before ``k`` and writes the same files again. Missing
records are an error, never an empty state.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.snapshots import path_exists

#: Buckets of a streamed table; the number is kept in the table's records.
BUCKETS = 64


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={int(batch_id):012d}"


def _record_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/commits/batch={int(batch_id):012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of all batches whose files are complete, in order. Read errors are raised."""
    path = f"{root.rstrip('/')}/commits"
    if not path_exists(spark, path):
        return []
    return sorted(int(r[0]) for r in spark.read.text(path).select(F.get_json_object("value", "$.batch")).collect())


def base_snapshot_id(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Id of the snapshot that batch ``batch_id`` builds on (None for the first batch)."""
    done = committed_batches(spark, root)
    if done and done[-1] > batch_id:
        raise ValueError(f"{root} already holds batch {done[-1]}: it belongs to another checkpoint")
    earlier = [b for b in done if b < batch_id]
    if batch_id > 0 and not earlier:
        raise RuntimeError(f"no commit record before batch {batch_id} under {root}: earlier state is missing")
    return earlier[-1] if earlier else None


def _record(spark: SparkSession, root: str, batch_id: int | None) -> dict:
    """Which batch wrote each bucket of each table last, as of ``batch_id``."""
    if batch_id is None:
        return {"buckets": BUCKETS, "tables": {}}
    return json.loads(spark.read.text(_record_path(root, batch_id)).first()[0])


def bucket_column(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, root: str, base_id: int | None, key: str = "claim_id") -> list[int]:
    """The buckets that ``rows`` fall into."""
    number = _record(rows.sparkSession, root, base_id)["buckets"]
    return sorted(r[0] for r in rows.select(bucket_column(key, number)).distinct().collect())


def commit_snapshot(tables: dict[str, DataFrame], root: str, batch_id: int, base_id: int | None = None,
                    key: str | None = None) -> str:
    """Write the buckets that ``tables`` hold (overwriting half-written ones), then record the batch, so readers
    only ever see complete batches. Buckets without rows keep the files of ``base_id``.

    A bucket must come whole. Without a ``key`` each table is one bucket.
    """
    path = snapshot_path(root, batch_id)
    for df in tables.values():
        spark = df.sparkSession
    record = _record(spark, root, base_id) | {"batch": int(batch_id)}
    for name, df in tables.items():
        bucket = bucket_column(key, record["buckets"]) if key else F.lit(0)
        df.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{path}/{name}")
        written = spark.read.schema("bucket int").parquet(f"{path}/{name}").distinct().collect()
        record["tables"][name] = record["tables"].get(name, {}) | {str(r[0]): int(batch_id) for r in written}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("overwrite").text(
        _record_path(root, batch_id))
    return path


def read_snapshot_table(spark: SparkSession, root: str, snapshot_id: int, name: str, schema,
                        buckets: list[int] | None = None) -> DataFrame:
    """A table as of a batch, or only some of its ``buckets``."""
    places = _record(spark, root, snapshot_id)["tables"].get(name, {})
    paths = [f"{snapshot_path(root, batch)}/{name}/bucket={bucket}" for bucket, batch in places.items()
             if buckets is None or int(bucket) in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame | None:
    """A table as of the newest complete batch, or None before the first one."""
    done = committed_batches(spark, root)
    return read_snapshot_table(spark, root, done[-1], name, schema) if done else None
