"""Exact-size stratified train/test split keyed on row content, not on row order.

Each row gets a seeded 53-bit hash of its key columns. Per label value, the test set is the
``t_c`` rows with the smallest hashes, where the ``t_c`` add up to ceil(test_size * n) and each
is within one row of that class's share. The cut hash of each class is an exact order
statistic found by ``values_at_ranks`` (no group is gathered in one task); the rare rows that
share the cut hash are ordered by a second hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.quantiles import values_at_ranks

HASH_BITS = 53


def null_marked(cols: Sequence[str]) -> list[Column]:
    """The columns, each with a mark for null: Spark's hashes skip nulls."""
    return [part for c in cols for part in (F.col(c), F.col(c).isNull())]


def seeded_hash(seed: int, cols: Sequence[str], salt: str = "") -> Column:
    """A non-negative seeded hash below 2**53 (exact as a double)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *null_marked(cols))
    return F.shiftrightunsigned(h, 64 - HASH_BITS)


def allocate_test_counts(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: floors of the shares, remainder to the largest fractions."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n)
    shares = {c: k * test_size for c, k in class_counts.items()}
    alloc = {c: math.floor(s) for c, s in shares.items()}
    rest = total - sum(alloc.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - alloc[c]), str(c)))[:max(rest, 0)]:
        alloc[c] += 1
    return alloc


def stratified_split(df: DataFrame, label: str, key_cols: Sequence[str] | None = None,
                     test_size: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """``df`` with ``split`` = 'train' or 'test', stratified on ``label``.

    The same seed and data give the same split whatever the partitioning or row order.
    """
    keys = list(key_cols) if key_cols else list(df.columns)
    return split_by_hashes(df.withColumns(split_hashes(keys, seed)), label, keys, test_size, split_col)


def split_hashes(keys: Sequence[str], seed: int = 42) -> dict[str, Column]:
    """The hashes that place a row in the split, and rows with equal first hashes among each other."""
    return {"_h": seeded_hash(seed, keys), "_h2": seeded_hash(seed, keys, "tie")}


def split_by_hashes(keyed: DataFrame, label: str, keys: Sequence[str], test_size: float = 0.2,
                    split_col: str = "split") -> DataFrame:
    """``stratified_split`` of rows that carry their ``split_hashes``, which are dropped.

    The rows are read several times: wide ones are best reduced and stored before.
    """
    counts = {r[label]: int(r["count"]) for r in keyed.groupBy(label).count().collect()}
    alloc = allocate_test_counts(counts, test_size)
    spark = keyed.sparkSession
    wanted = [(c, a - 1) for c, a in alloc.items() if a > 0]
    if not wanted:
        return keyed.withColumn(split_col, F.lit("train")).drop("_h", "_h2")
    label_type = keyed.schema[label].dataType
    ranks = spark.createDataFrame(wanted, T.StructType([T.StructField(label, label_type),
                                                        T.StructField("rank", T.LongType())]))
    cuts = values_at_ranks(keyed, "_h", ranks, by=[label], largest_group=max(counts.values())).collect()
    cut = {r[label]: int(r["value_at_rank"]) for r in cuts}
    below_counts = {r[label]: int(r["values_below"]) for r in cuts}
    below_expr = F.lit(False)
    tie_expr = F.lit(False)
    for c, h in cut.items():
        is_c = F.col(label).eqNullSafe(F.lit(c).cast(label_type))
        below_expr = below_expr | (is_c & (F.col("_h") < F.lit(h)))
        tie_expr = tie_expr | (is_c & (F.col("_h") == F.lit(h)))
    keyed = keyed.withColumn("_below", below_expr).withColumn("_tie", tie_expr)
    need = {c: alloc[c] - below_counts.get(c, 0) for c in cut}
    w = Window.partitionBy(label).orderBy("_h2", *keys)
    ties = keyed.filter(F.col("_tie")).withColumn("_tie_rank", F.row_number().over(w))
    take = F.lit(False)
    for c, k in need.items():
        take = take | (F.col(label).eqNullSafe(F.lit(c).cast(label_type)) & (F.col("_tie_rank") <= F.lit(k)))
    tie_rows = ties.withColumn(split_col, F.when(take, F.lit("test")).otherwise(F.lit("train"))).drop("_tie_rank")
    non_tie = keyed.filter(~F.col("_tie")).withColumn(
        split_col, F.when(F.col("_below"), F.lit("test")).otherwise(F.lit("train")))
    out = non_tie.unionByName(tie_rows)
    return out.drop("_h", "_h2", "_below", "_tie")
