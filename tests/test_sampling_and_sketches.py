"""Reports without a fixed output: seeded samples and sketches, checked against exact values."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators.profiling import MONEY_COLUMNS
from claimlens.plans import profiling, review
from claimlens.plans.inputs import cleaned_claims


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quartiles_are_column_values_within_one_percent_of_rank(spark, folder):
    cleaned = cleaned_claims(spark, folder)
    approx = {r["column_name"]: r for r in profiling.approx_money_summary(spark, folder).collect()}
    exact = {r["column_name"]: r for r in profiling.money_summary(spark, folder).collect()}
    for c in MONEY_COLUMNS:
        vals = np.sort(np.array([r[0] for r in cleaned.select(c).dropna().collect()], dtype=float))
        n = len(vals)
        assert approx[c]["count"] == exact[c]["count"] == n
        assert approx[c]["mean"] == pytest.approx(exact[c]["mean"])
        for name, p in [("q25", 0.25), ("median", 0.5), ("q75", 0.75)]:
            v = approx[c][name]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = p * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_approx_cardinalities_within_five_percent(spark, folder):
    a = profiling.approx_party_cardinalities(spark, folder).first()
    e = profiling.party_cardinalities(spark, folder).first()
    for c in ["providers", "members", "icd_codes"]:
        assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_settlement_sample_is_seeded_and_bounded(spark, folder):
    cleaned = cleaned_claims(spark, folder)
    complete = cleaned.filter(F.col("invoice_amount").isNotNull() & F.col("settled_amount").isNotNull()).count()
    first = profiling.settlement_pairs_sample(spark, folder, n=500).collect()
    again = profiling.settlement_pairs_sample(spark, folder, n=500).collect()
    assert len(first) == min(500, complete)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    invoices = np.array([r["invoice_amount"] for r in first])
    bounds = {r["bound"] for r in first}
    assert len(bounds) == 1
    assert bounds.pop() == pytest.approx(min(500000.0, float(np.quantile(invoices, 0.99))))
    everything = profiling.settlement_pairs_sample(spark, folder, n=10**7).count()
    assert everything == complete
    other_seed = profiling.settlement_pairs_sample(spark, folder, n=500, seed=7).collect()
    assert sorted(map(tuple, other_seed)) != sorted(map(tuple, first))


def test_fhir_export_parses_and_covers_every_claim(spark, folder):
    out = review.fhir_fraud_extensions(spark, folder, base="https://example.test/")
    rows = out.collect()
    ids = spark.read.parquet(os.path.join(folder, "claim_events.parquet")).select("claim_id").distinct().count()
    assert len(rows) == ids == len({r["claim_id"] for r in rows})
    flagged = {r["claim_id"] for r in spark.read.parquet(os.path.join(folder, "fraud_flags.parquet")).collect()}
    for r in rows[:300]:
        ext = json.loads(r["extensions"])
        if r["claim_id"] in flagged:
            assert [e["url"].rsplit("/", 1)[1] for e in ext] == ["fraud-score", "fraud-risk-level", "fraud-rules-fired"]
        else:
            assert ext == []
