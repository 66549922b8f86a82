"""Attaching per-group statistics to claim rows.

A group statistic (provider mean, member count, benefit median) is computed by an aggregate,
which combines map-side, so a hot key holding a third of the rows costs no more than any
other. The statistics are then joined back many-to-one. The small side is broadcast only after
its row count is measured; a larger side goes through a shuffle join, where adaptive execution
splits any skewed partition of the claim side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A broadcast table passes through the driver; this many rows of a key and a few numbers are some ten megabytes.
BROADCAST_ROWS = 200_000


def sized_broadcast(stats: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Persist ``stats``, count it, and mark it for broadcast when it has at most ``max_rows``."""
    stats = stats.cache()
    rows = stats.count()
    return F.broadcast(stats) if rows <= max_rows else stats


def attach_group_stat(df: DataFrame, stats: DataFrame, keys: Sequence[str],
                      defaults: dict | None = None, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left-join ``stats`` (unique on ``keys``) to ``df``; unmatched rows get ``defaults``.

    Null keys never match, as in a group-by where a null key forms no group.
    """
    keys = list(keys)
    right = sized_broadcast(stats, max_broadcast_rows)
    out = df.join(right, on=keys, how="left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def rows_sharing_key(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Every row whose ``key`` value occurs on at least ``min_rows`` rows (null matches null)."""
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                  .filter(F.col("_rows") >= min_rows).select(F.col(key).alias("_key")))
    right = sized_broadcast(repeated)
    return df.join(right, on=F.col(key).eqNullSafe(F.col("_key")), how="left_semi")


def group_transform(df: DataFrame, key: str, fn: str, col: str, name: str | None = None) -> DataFrame:
    """Attach a whole-group mean, count or exact median of ``col`` to every row of its ``key``.

    The statistic is an aggregate joined back, not a window: a window would move every row
    of a hot key into one task. Null keys form no group and get null.
    """
    from claimlens.functions.quantiles import exact_quantiles

    name = name or f"{key}_{fn}_{col}"
    keyed = df.filter(F.col(key).isNotNull())
    if fn == "mean":
        stats = keyed.groupBy(key).agg(F.avg(col).alias(name))
    elif fn == "count":
        stats = keyed.groupBy(key).agg(F.count(col).alias(name))
    elif fn == "median":
        stats = exact_quantiles(keyed, col, [0.5], by=[key], names=[name]).select(key, name)
    else:
        raise ValueError("fn must be 'mean', 'count' or 'median'")
    return attach_group_stat(df, stats, [key])
