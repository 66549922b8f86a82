"""Exact quantiles and order statistics against NumPy, on both the direct and narrowing paths."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.functions.quantiles import approx_quantiles, exact_quantiles, values_at_ranks


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in [("a", 1001), ("b", 2000), ("c", 1)]:
        vals = np.round(rng.lognormal(5, 2, n), 2)
        vals[: n // 3] = 7.0  # a third of the group is one repeated value
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), (None, 3.0), (None, 5.0), ("d", None)]
    return rows, spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("small_group_rows, max_final_rows", [(10**9, 10**9), (0, 50), (0, 3)])
def test_exact_quantiles_match_numpy(grouped, small_group_rows, max_final_rows):
    rows, df = grouped
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    out = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"], small_group_rows=small_group_rows,
                                              max_final_rows=max_final_rows, bins=16).collect()}
    assert "d" not in out  # a group without values has no row
    for g in ["a", "b", "c", None]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert out[g]["n"] == len(vals)
        assert np.allclose([out[g][f"q{i}"] for i in range(len(probs))], np.quantile(vals, probs), rtol=1e-12)


@pytest.mark.parametrize("largest", [None, 0])
def test_values_at_ranks(spark, grouped, largest):
    rows, df = grouped
    ranks = spark.createDataFrame([("a", 0), ("a", 500), ("b", 1999), ("c", 0), ("b", 5000)], "g string, rank long")
    out = values_at_ranks(df, "v", ranks, by=["g"], largest_group=largest, max_final_rows=20, bins=8).collect()
    got = {(r["g"], r["rank"]): (r["value_at_rank"], r["values_below"]) for r in out}
    for (g, k) in [("a", 0), ("a", 500), ("b", 1999), ("c", 0)]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[(g, k)] == (vals[k], sum(1 for v in vals if v < vals[k]))
    assert ("b", 5000) not in got


def test_approx_quantiles_within_rank_error(spark):
    vals = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    q = approx_quantiles(df, "v", [0.25, 0.5, 0.75], names=["a", "b", "c"]).first()
    for got, p in zip(q, [0.25, 0.5, 0.75]):
        assert abs(got - p * 9999) <= 0.01 * 10000


def test_values_at_ranks_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 9]], "v double")
    ranks = spark.createDataFrame([(0,), (2,), (4,)], "rank long")
    for largest in (None, 0):
        got = sorted((r["rank"], r["value_at_rank"]) for r in
                     values_at_ranks(df, "v", ranks, largest_group=largest, max_final_rows=2, bins=4).collect())
        assert got == [(0, 1.0), (2, 3.0), (4, 9.0)]


def test_extra_summaries_in_both_paths(grouped):
    from pyspark.sql import functions as F

    rows, df = grouped
    for small in (10**9, 0):
        out = {r["g"]: r for r in exact_quantiles(df, "v", [0.5], by=["g"], small_group_rows=small,
                                                  max_final_rows=100, bins=8,
                                                  extra={"mean": F.avg, "top": F.max}).collect()}
        for g in ["a", "b"]:
            vals = np.array([v for gg, v in rows if gg == g and v is not None])
            assert out[g]["mean"] == pytest.approx(vals.mean()) and out[g]["top"] == vals.max()
    whole = exact_quantiles(df, "v", [0.5], small_group_rows=0, extra={"low": F.min}).first()
    assert whole["low"] == min(v for _, v in rows if v is not None)
