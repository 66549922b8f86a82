"""Permutation importance: how much shuffling one feature lowers F1 against the label.

Rows are shuffled by their places in a distributed random order, so no task holds them all. Each row is scored
with every feature of another row in turn, in one traversal of the trees, and only counts leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.model.forest import IsolationForestModel, decision_column, swapped_anomalies
from claimlens.model.metrics import f1_value
from claimlens.model.split import seeded_hash
from claimlens.session import ship_code_by_value

ROWS_PER_TASK = 100_000


def permuted_counts(model: IsolationForestModel, test: DataFrame, label: str, key_cols: Sequence[str], repeat: int,
                    seed: int, n_rows: int) -> list:
    """Per feature, tp, fp and fn over the test rows with that feature permuted over all rows.

    The rows get places in a seeded random order, and each row takes the feature of the row before it (the first
    that of the last). Rows in front of a partition find the row before them in a list of one row per partition.
    """
    feats = list(model.features)
    spark = test.sparkSession
    order = ["_h", *key_cols]
    placed = (test.withColumn("_h", seeded_hash(seed, key_cols, f"repeat {repeat}"))
                  .repartitionByRange(max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK), *order)
                  .sortWithinPartitions(*order)
                  .select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).alias("_label"),
                          F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_place"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    ends = sorted((r["_pid"], tuple(r["_last"])) for r in
                  placed.groupBy("_pid").agg(F.max_by(F.struct(*feats), "_place").alias("_last")).collect())
    before = {pid: ends[i - 1][1] for i, (pid, _) in enumerate(ends)}
    ship_code_by_value()
    forest, offset = spark.sparkContext.broadcast(model.arrays()), model.offset

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if batch.empty:
                continue
            x = batch[feats].to_numpy(dtype=float)
            y = batch["_label"].to_numpy(dtype=float)[:, None]
            if last is None:
                last = np.array(before[batch["_pid"].iloc[0]], dtype=float)
            flagged = swapped_anomalies(x, np.vstack([last, x[:-1]]), forest.value, offset)
            last = x[-1]
            yield pd.DataFrame({"_feature": feats, "tp": ((y == 1) & flagged).sum(axis=0),
                                "fp": ((y == 0) & flagged).sum(axis=0), "fn": ((y == 1) & ~flagged).sum(axis=0)})

    counts = placed.select(*feats, "_label", "_pid").mapInPandas(count, "_feature string, tp long, fp long, fn long")
    found = counts.groupBy("_feature").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")]).collect()
    placed.unpersist()
    return found


def permutation_importance(model: IsolationForestModel, test_scaled: DataFrame, label: str,
                           key_cols: Sequence[str], repeats: int = 5, seed: int = 42,
                           digits: int = 4, baseline: dict | None = None) -> DataFrame:
    """One row per feature: mean and standard deviation of the F1 drop, and its rank.

    ``baseline`` (rows, tp, fp, fn of the unshuffled test rows), when the caller has already
    scored them, saves one scoring pass.
    """
    feats = model.features
    spark = test_scaled.sparkSession
    if baseline is None:
        base_pred = test_scaled.withColumn("_pred", (decision_column(model, [F.col(f) for f in feats]) < 0).cast("int"))
        baseline = base_pred.agg(*_count_aggs(label)).first().asDict()
    base = baseline
    f1_base = f1_value(base["tp"], base["fp"], base["fn"])
    n = int(base["rows"])
    drops: dict[str, list[float]] = {f: [] for f in feats}
    for repeat in range(repeats):
        for r in permuted_counts(model, test_scaled, label, key_cols, repeat, seed, n):
            drops[r["_feature"]].append(f1_base - f1_value(r["tp"], r["fp"], r["fn"]))
    rows = []
    for f in feats:
        values = drops[f]
        mean = sum(values) / len(values) if values else 0.0
        std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)) if values else 0.0
        rows.append((f, mean, std))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("_mean", T.DoubleType()),
                           T.StructField("importance_std", T.DoubleType())])
    df = spark.createDataFrame(rows, schema).withColumn("importance", F.bround("_mean", digits))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", "importance_std",
                     F.row_number().over(w).cast(T.IntegerType()).alias("rank"))


def _count_aggs(label: str):
    y, p = F.col(label), F.col("_pred")
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn")]
