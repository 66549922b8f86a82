"""Learning from verdicts, reasons for model flags, altered resubmissions and the model registry."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.model.forest import decision_column, fit_isolation_forest
from claimlens.model.persistence import load_model, save_model
from claimlens.model.scaler import fit_standard_scaler
from claimlens.model.verdicts import learn_from_verdicts
from claimlens.operators.explanations import explain_model_flags
from claimlens.operators.linkage import DETAILS, altered_resubmissions
from claimlens.plans import inputs, learning, scoring

FEATURES = ["amount", "lag", "vague", "constant"]


@pytest.fixture(scope="module")
def trained(spark):
    """A small forest on made-up rows, whose last feature never varies."""
    rng = random.Random(3)
    rows = [(k, rng.gauss(10, 3), rng.expovariate(0.1), float(rng.random() < 0.3), 1.0) for k in range(900)]
    df = spark.createDataFrame(rows, "claim_id long, amount double, lag double, vague double, constant double")
    scaler = fit_standard_scaler(df, FEATURES)
    model = fit_isolation_forest(scaler.transform(df, keep=["claim_id"]), FEATURES, 0.1, n_trees=60, key_cols=["claim_id"])
    model.scaler = scaler
    return model, df


def gap(rows, column):
    means = [np.mean([r[column] for r in rows if r["verdict"] == verdict]) for verdict in (0, 1)]
    return means[0] - means[1]


def test_verdicts_lower_the_scores_of_claims_like_rejected_ones(spark, trained, scratch):
    model, df = trained
    reviewed = df.withColumn("label", F.col("vague").cast("int"))
    learned, scores = learn_from_verdicts(model, reviewed)
    rows = scores.collect()
    assert sorted(r["claim_id"] for r in rows) == list(range(900))
    assert gap(rows, "score_after") > gap(rows, "score_before") + 0.05
    # Saved and loaded, the model gives the same scores.
    again = load_model(spark, save_model(spark, learned, os.path.join(scratch, "model")), FEATURES)
    columns = [(F.col(f) - m) / s for f, m, s in zip(FEATURES, model.scaler.means, model.scaler.sds)]
    both = df.select(decision_column(learned, columns).alias("a"), decision_column(again, columns).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in both)


def test_a_claims_own_verdict_does_not_change_its_score(trained):
    model, df = trained
    row = learn_from_verdicts(model, df.filter("claim_id = 5").withColumn("label", F.lit(1)))[1].collect()
    assert len(row) == 1 and row[0]["score_before"] == row[0]["score_after"]
    assert learn_from_verdicts(model, df.limit(0).withColumn("label", F.lit(1)))[1].isEmpty()


def test_reasons_of_model_flags(spark, trained):
    model, df = trained
    columns = [(F.col(f) - m) / s for f, m, s in zip(FEATURES, model.scaler.means, model.scaler.sds)]
    scores = df.withColumn("anomaly_score", decision_column(model, columns)).select(
        "claim_id", "anomaly_score", (F.col("anomaly_score") < 0).alias("is_ml_anomaly"),
        (F.col("claim_id") % 2 == 0).alias("is_rule_flagged"))
    found = defaultdict(dict)
    for r in explain_model_flags(scores, df, df, model).collect():
        found[r["claim_id"]][r["feature"]] = r
    assert set(found) == {r["claim_id"] for r in scores.collect() if r["is_ml_anomaly"] and not r["is_rule_flagged"]}
    data = {f: np.round([r[f] for r in df.collect()], 6) for f in FEATURES}
    for claim, rows in found.items():
        assert set(rows) == set(FEATURES) and rows["constant"]["push"] == 0
        for f, r in rows.items():
            assert r["value"] == data[f][claim] and r["training_median"] == pytest.approx(np.median(data[f]))
            assert r["share_below"] == pytest.approx(np.mean(data[f] < r["value"]))
        ranked = sorted(rows.values(), key=lambda r: (-r["push"], r["feature"]))
        assert [r["feature_rank"] for r in ranked] == [1, 2, 3, 4]
    assert max(r["push"] for rows in found.values() for r in rows.values()) > 0.01


def test_resubmissions_equal_a_comparison_of_all_lines(spark):
    """Random lines with few values, nulls and unknown ids; all pairs of lines are compared in plain Python."""
    rng = random.Random(11)
    day = dt.datetime(2024, 3, 1, 9)
    rows = []
    for _ in range(160):
        rows.append((rng.choice(["c1", "c2", "c3", "c4", "c5", "unknown", None]), rng.choice(["m1", "m1", "M1 ", "unknown", None]),
                     rng.choice(["Clinic", "clinic ", "Hospital"]), rng.choice([day, day.replace(hour=20), day.replace(day=2), None]),
                     rng.choice(["b", "b", "d"]), rng.choice(["i", "I", "j", None]), rng.choice([1.0, 1.0, 2.0])))
    names = ["hash_claim_no", "hash_membership_no", "provider_name", "service_date", "benefit_code", "icd_code", "invoice_amount"]
    df = spark.createDataFrame(rows, "hash_claim_no string, hash_membership_no string, provider_name string, "
                                     "service_date timestamp_ntz, benefit_code string, icd_code string, invoice_amount double")

    def plain(value):
        value = value.strip().lower() if isinstance(value, str) else value.date() if isinstance(value, dt.datetime) else value
        return None if value == "unknown" else value

    pairs, changed = Counter(), defaultdict(set)
    for a, b in itertools.permutations(rows, 2):
        if a[0] in (None, "unknown") or b[0] in (None, "unknown") or a[0] >= b[0]:
            continue
        differ = [n for n, x, y in zip(names[1:], a[1:], b[1:]) if plain(x) is None or plain(x) != plain(y)]
        if len(differ) <= 1:
            pairs[a[0], b[0]] += 1
            changed[a[0], b[0]].update(differ)
    assert list(DETAILS) == names[1:] and pairs
    found = {(r["claim_a"], r["claim_b"]): (r["line_pairs"], r["changed"]) for r in altered_resubmissions(df).collect()}
    assert found == {key: (n, sorted(changed[key])) for key, n in pairs.items()}
    assert altered_resubmissions(df.limit(0)).isEmpty()


def test_scoring_loads_the_model_that_learned_from_verdicts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    scores = learning.run_verdict_learning(spark, folder, scratch).collect()
    assert scores and all(r["score_before"] is not None and r["score_after"] is not None for r in scores)
    root = f"{scratch}/registry"
    path = scoring.active_model_path(spark, root)
    assert load_model(spark, path).corrections is not None
    flags = spark.read.parquet(scoring.run_scoring(spark, folder, root, f"{scratch}/flags"))
    expected = {r["claim_id"]: r["anomaly_score"] for r in scoring.claim_scores(spark, folder, path).collect()}
    assert {r["claim_id"]: r["anomaly_score"] for r in flags.collect() if r["claim_id"] in expected} == expected
    # A second registration keeps the first.
    more = scoring.run_registration(spark, folder, root, scoring.version_record(spark, "next", "elsewhere", None)).collect()
    assert len(more) == inputs.model_versions(spark, folder).count() + 2
    assert [r["version"] for r in more if r["is_active"]] == ["next"] and "reviewed" in {r["version"] for r in more}
