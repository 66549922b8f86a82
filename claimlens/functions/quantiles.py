"""Exact and approximate quantiles that never hold a whole column or group in one task.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value of a group in
one buffer, and a global one merges everything into a single task. ``exact_quantiles`` instead
narrows down on the wanted ranks:

1. one aggregate gives each group's size, minimum and maximum; when every group is small
   enough, Spark's exact aggregate finishes the job in one more pass;
2. while a target rank still has too many candidate rows, the candidate range is cut into
   equal-width bins, counted per bin (a small table), and the bin holding the rank becomes the
   new range - every round divides the range by the bin count;
3. the few remaining candidates are counted per distinct value and ranked with a window that
   only sees one target's candidates.

Linear interpolation between the two ranks around ``p * (n - 1)`` gives the same values as
NumPy, pandas and DuckDB's continuous quantiles. Group tables (one row per group and target
rank) are broadcast only after their size has been counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 200_000


def _maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    max_final_rows: int = 4_000_000, bins: int = 4096,
                    max_rounds: int = 16, small_group_rows: int = 2_000_000,
                    largest_group: int | None = None, extra: dict | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group that has at least one non-null value, with the columns
    ``by``, ``n`` (non-null count) and one double column per probability (``names``, default
    ``q0, q1, ...``). Null values are ignored. Groups of at most ``small_group_rows`` values
    (checked by one counting pass, or known to the caller as ``largest_group``) use Spark's
    exact aggregate directly. ``extra`` maps output names to functions of the value column
    (such as ``F.avg``) computed in the same pass, so summaries need no second scan.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    val = F.col(value) if isinstance(value, str) else value
    vals = (df.select(*[F.col(c) for c in by], val.cast(T.DoubleType()).alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v")))

    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"),
                                  F.max("_v").alias("_hi"))
    if largest_group is None:
        stats = stats.cache()
        largest = stats.agg(F.max("n")).first()[0]
    else:
        largest = largest_group
    if largest is None or largest <= small_group_rows:
        # Every group is small enough for Spark's exact aggregate, whose buffer holds one
        # group's distinct values: one pass, merged per group.
        stats.unpersist()
        extra_cols = [fn(F.col("_v")).alias(nm) for nm, fn in (extra or {}).items()]
        exact = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile("_v", [float(p) for p in probs]).alias("_qs"), *extra_cols)
        return exact.select(*by, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)],
                            *[F.col(nm) for nm in (extra or {})])
    prob_rows = F.array(*[F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("p"))
                          for i, p in enumerate(probs)])
    plan = (stats.select(*by, "n", "_lo", "_hi", F.explode(prob_rows).alias("_pp"))
                 .select(*by, "n", "_lo", "_hi", F.col("_pp.pi").alias("pi"),
                         (F.col("_pp.p") * (F.col("n") - 1)).alias("_pos")))
    plan = plan.select(*by, "n", "_lo", "_hi", "pi", "_pos",
                       F.floor("_pos").cast(T.LongType()).alias("_r_lo"),
                       F.ceil("_pos").cast(T.LongType()).alias("_r_hi"))
    plan = plan.cache()
    targets = (plan.select(*by, "_lo", "_hi", "n",
                           F.explode(F.array_distinct(F.array("_r_lo", "_r_hi"))).alias("_rank"))
                   .distinct())
    resolved = _values_at_ranks(vals, targets, by, max_final_rows, bins, max_rounds)

    lo = resolved.withColumnRenamed("_rank", "_r_lo").withColumnRenamed("_value", "_v_lo")
    hi = resolved.withColumnRenamed("_rank", "_r_hi").withColumnRenamed("_value", "_v_hi")
    joined = join_null_safe(join_null_safe(plan, lo, by + ["_r_lo"]), hi, by + ["_r_hi"])
    joined = joined.withColumn("_q", F.col("_v_lo") + (F.col("_pos") - F.col("_r_lo"))
                               * (F.col("_v_hi") - F.col("_v_lo")))
    out = joined.groupBy(*by, "n").pivot("pi", list(range(len(probs)))).agg(F.first("_q"))
    out = out.select(*by, "n", *[F.col(str(i)).alias(nm) for i, nm in enumerate(names)])
    if extra:
        more = vals.groupBy(*by).agg(*[fn(F.col("_v")).alias(nm) for nm, fn in extra.items()])
        if by:
            out = join_null_safe(out, more, by, "left")
        else:
            row = more.first()
            out = out.select("*", *[F.lit(row[nm] if row else None).alias(nm) for nm in extra])
    return out


def _values_at_ranks(vals: DataFrame, targets: DataFrame, by: list[str], max_final_rows: int,
                     bins: int, max_rounds: int) -> DataFrame:
    """(by..., _rank, _value, _values_below): the value of 0-based rank ``_rank`` among each
    group's values, and how many of the group's values are smaller than it.

    ``targets`` holds (by..., _lo, _hi, n, _rank) with the group's min and max as the range.
    """
    targets = (targets.withColumn("_below", F.lit(0).cast(T.LongType()))
                      .withColumn("_cand", F.col("n")).cache())
    n_targets = targets.count()
    resolved_parts = []
    for _ in range(max_rounds):
        # Targets whose range holds a single value are answered without touching the data.
        single = targets.filter(F.col("_lo") == F.col("_hi"))
        resolved_parts.append(single.select(*by, "_rank", F.col("_lo").alias("_value"),
                                            F.col("_below").alias("_values_below")))
        targets = targets.filter(F.col("_lo") < F.col("_hi"))
        worst = targets.agg(F.max("_cand")).first()[0]
        if worst is None or worst <= max_final_rows:
            break
        targets = _narrow(vals, targets, by, bins, n_targets).cache()
        n_targets = targets.count()
    resolved_parts.append(_finish(vals, targets, by, n_targets))
    resolved = resolved_parts[0]
    for part in resolved_parts[1:]:
        resolved = resolved.unionByName(part)
    return resolved


def values_at_ranks(df: DataFrame, value: str | Column, ranks: DataFrame, by: Sequence[str] = (),
                    max_final_rows: int = 4_000_000, bins: int = 4096, max_rounds: int = 16,
                    largest_group: int | None = None, small_group_rows: int = 2_000_000) -> DataFrame:
    """Exact order statistics: for each row (by..., rank) of ``ranks`` (0-based ranks among the
    group's non-null values, ascending), the value at that rank as ``value_at_rank`` and the
    number of the group's values strictly below it as ``values_below``.

    When the largest group (measured, or ``largest_group`` if the caller knows it) has at most
    ``small_group_rows`` values, the values are ranked directly per group; otherwise the same
    narrowing as ``exact_quantiles`` is used, so no large group is ever held in one task.
    Values are compared as doubles; keep integers below 2**53 to stay exact.
    """
    by = list(by)
    val = F.col(value) if isinstance(value, str) else value
    vals = (df.select(*[F.col(c) for c in by], val.cast(T.DoubleType()).alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v")))
    wanted = ranks.select(*by, F.col("rank").cast(T.LongType()).alias("_rank")).distinct()
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"),
                                  F.max("_v").alias("_hi"))
    if largest_group is None:
        stats = stats.cache()
        largest_group = stats.agg(F.max("n")).first()[0] or 0
    if largest_group <= small_group_rows:
        counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
        w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = counts.withColumn("_upto", F.sum("_cnt").over(w))
        if by:
            hit = join_null_safe(ranked, F.broadcast(wanted), by, "inner").filter(
                (F.col("_upto") - F.col("_cnt") <= F.col("_rank")) & (F.col("_rank") < F.col("_upto")))
        else:
            # Ungrouped: the wanted ranks are a short list, matched per row without a join.
            wanted_ranks = [int(r[0]) for r in wanted.limit(FEW_TARGETS * 16 + 1).collect()]
            if len(wanted_ranks) > FEW_TARGETS * 16:
                raise ValueError("too many ranks for an ungrouped selection; give a group key")
            arr = F.array(*[F.lit(k).cast(T.LongType()) for k in wanted_ranks]) if wanted_ranks \
                else F.array().cast(T.ArrayType(T.LongType()))
            hit = ranked.select("*", F.explode(F.filter(
                arr, lambda k: (F.col("_upto") - F.col("_cnt") <= k) & (k < F.col("_upto")))).alias("_rank"))
        return hit.select(*by, F.col("_rank").alias("rank"), F.col("_v").alias("value_at_rank"),
                          (F.col("_upto") - F.col("_cnt")).alias("values_below"))
    targets = join_null_safe(wanted, stats, by, "inner").filter(
        (F.col("_rank") >= 0) & (F.col("_rank") < F.col("n")))
    resolved = _values_at_ranks(vals, targets.select(*by, "_lo", "_hi", "n", "_rank"), by,
                                max_final_rows, bins, max_rounds)
    return resolved.select(*by, F.col("_rank").alias("rank"), F.col("_value").alias("value_at_rank"),
                           F.col("_values_below").alias("values_below"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key; keys appear once."""
    r = right.select(*[F.col(c).alias("_r_" + c) for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col("_r_" + c))
        cond = term if cond is None else cond & term
    return left.join(r, on=cond, how=how).drop(*["_r_" + c for c in keys])


FEW_TARGETS = 64


def _candidates(vals: DataFrame, targets: DataFrame, by: list[str], n_targets: int) -> DataFrame:
    """(by..., _rank, _below, _lo, _hi, _v): each value paired with the targets whose range holds it.

    A handful of targets (at most ``FEW_TARGETS``, counted) is inlined as a literal array and
    matched with ``filter`` + ``explode`` on each row, so no join is planned at all; more
    targets are matched with a null-safe equi-join on the group keys, broadcast when their
    counted size allows.
    """
    if n_targets <= FEW_TARGETS or not by:
        rows = targets.select(*by, "_rank", "_below", "_lo", "_hi").collect()
        types = {c: vals.schema[c].dataType for c in by}
        items = [F.struct(*[F.lit(r[c]).cast(types[c]).alias(c) for c in by],
                          F.lit(r["_rank"]).cast(T.LongType()).alias("_rank"),
                          F.lit(r["_below"]).cast(T.LongType()).alias("_below"),
                          F.lit(r["_lo"]).cast(T.DoubleType()).alias("_lo"),
                          F.lit(r["_hi"]).cast(T.DoubleType()).alias("_hi")) for r in rows]
        if not items:
            empty = vals.limit(0)
            return empty.select(*by, F.lit(None).cast(T.LongType()).alias("_rank"),
                                F.lit(None).cast(T.LongType()).alias("_below"),
                                F.lit(None).cast(T.DoubleType()).alias("_lo"),
                                F.lit(None).cast(T.DoubleType()).alias("_hi"), "_v")

        def matches(t):
            cond = (F.col("_v") >= t["_lo"]) & (F.col("_v") <= t["_hi"])
            for c in by:
                cond = cond & F.col(c).eqNullSafe(t[c])
            return cond

        hit = vals.select("_v", *[F.col(c).alias("_s_" + c) for c in by],
                          F.explode(F.filter(F.array(*items), matches)).alias("_t"))
        return hit.select(*[F.col("_t")[c].alias(c) for c in by], F.col("_t._rank").alias("_rank"),
                          F.col("_t._below").alias("_below"), F.col("_t._lo").alias("_lo"),
                          F.col("_t._hi").alias("_hi"), "_v")
    # Group keys are renamed on the target side: both sides descend from the same input.
    t = targets.select(*[F.col(c).alias("_t_" + c) for c in by], "_rank", "_below", "_lo", "_hi")
    t = _maybe_broadcast(t, n_targets)
    v = vals.select(*[F.col(c).alias("_s_" + c) for c in by], "_v")
    cond = None
    for c in by:
        term = F.col("_s_" + c).eqNullSafe(F.col("_t_" + c))
        cond = term if cond is None else cond & term
    joined = v.join(t, on=cond, how="inner").filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    return joined.select(*[F.col("_t_" + c).alias(c) for c in by], "_rank", "_below", "_lo", "_hi", "_v")


def _narrow(vals: DataFrame, targets: DataFrame, by: list[str], bins: int, n_targets: int) -> DataFrame:
    """Replace each open target's range by the equal-width bin that holds its rank."""
    cand = _candidates(vals, targets, by, n_targets)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast(T.IntegerType())
    per_bin = (cand.withColumn("_bin", b)
                   .groupBy(*by, "_rank", "_below", "_bin")
                   .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_bmin"),
                        F.max("_v").alias("_bmax")))
    w = Window.partitionBy(*by, "_rank").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    start = F.col("_below") + F.col("_before")
    hit = per_bin.filter((start <= F.col("_rank")) & (F.col("_rank") < start + F.col("_cnt")))
    return hit.select(*by, F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                      F.lit(None).cast(T.LongType()).alias("n"), "_rank",
                      (F.col("_below") + F.col("_before")).alias("_below"),
                      F.col("_cnt").alias("_cand"))


def _finish(vals: DataFrame, targets: DataFrame, by: list[str], n_targets: int) -> DataFrame:
    """Rank the remaining candidates of each target by distinct value and pick the target rank."""
    cand = _candidates(vals, targets, by, n_targets)
    counts = cand.groupBy(*by, "_rank", "_below", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by, "_rank").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.col("_below") + F.sum("_cnt").over(w))
    hit = ranked.filter((F.col("_upto") - F.col("_cnt") <= F.col("_rank")) & (F.col("_rank") < F.col("_upto")))
    return hit.select(*by, "_rank", F.col("_v").alias("_value"), (F.col("_upto") - F.col("_cnt")).alias("_values_below"))


def approx_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                     by: Sequence[str] = (), names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error at most ``n / accuracy``."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    val = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(*by).agg(F.percentile_approx(val, list(probs), accuracy).alias("_qs"))
    return agg.select(*by, *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
