"""Anomaly model: split laws, scaler, forest probes, persistence and evaluation metrics."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.functions.quantiles import exact_quantiles
from claimlens.model import metrics as M
from claimlens.model.forest import decision_column, raw_scores
from claimlens.model.persistence import load_model, save_model
from claimlens.model.scaler import fit_standard_scaler
from claimlens.model.split import allocate_test_counts, stratified_split
from claimlens.plans import training as TR
from claimlens.plans.inputs import feature_table
from claimlens.schemas import FULL_FEATURES, LABEL


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, folder):
    return TR.train_variant(spark, folder, "full")


def test_allocation_is_exact_and_balanced():
    alloc = allocate_test_counts({0: 8772, 1: 1043}, 0.2)
    assert sum(alloc.values()) == math.ceil(0.2 * 9815)
    assert all(abs(alloc[c] - n * 0.2) < 1 for c, n in {0: 8772, 1: 1043}.items())


def test_split_laws_and_partition_independence(spark, folder):
    full = feature_table(spark, folder)
    keys = TR.KEY_COLUMNS
    a = stratified_split(full, LABEL, keys)
    b = stratified_split(full.repartition(3), LABEL, keys)
    n = full.count()
    counts = {(r["split"], r[LABEL]): r["count"] for r in a.groupBy("split", LABEL).count().collect()}
    test_total = sum(v for (s, _), v in counts.items() if s == "test")
    assert test_total == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = counts.get(("test", c), 0) + counts.get(("train", c), 0)
        assert abs(counts.get(("test", c), 0) - 0.2 * n_c) < 1
    ids_a = {r[0] for r in a.filter("split = 'test'").select(F.xxhash64(*keys)).collect()}
    ids_b = {r[0] for r in b.filter("split = 'test'").select(F.xxhash64(*keys)).collect()}
    assert ids_a == ids_b


def test_scaler_uses_population_sd_and_unit_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    sc = fit_standard_scaler(df, ["a", "b"])
    assert sc.means == [2.0, 5.0] and sc.sds == [1.0, 1.0]
    assert [r["a"] for r in sc.transform(df).collect()] == [-1.0, 1.0]


def test_contamination_rounding_and_clamp(spark):
    low = spark.createDataFrame([(0,)] * 999 + [(1,)], f"{LABEL} int")
    assert M.estimate_contamination(low, LABEL).first()["contamination"] == 0.01
    high = spark.createDataFrame([(1,)] * 9 + [(0,)], f"{LABEL} int")
    assert M.estimate_contamination(high, LABEL).first()["contamination"] == 0.5
    mid = spark.createDataFrame([(1,)] * 1045 + [(0,)] * 8955, f"{LABEL} int")
    assert M.estimate_contamination(mid, LABEL).first()["contamination"] == pytest.approx(0.104)


def _probe_rows(spark, folder):
    full = feature_table(spark, folder)
    med = {r["column_name"]: r["m"] for r in exact_quantiles(
        full.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                        for c in ["provider_claim_count", "member_claim_count", "amount_vs_benchmark"]]))
                    .alias("s")).select("s.*"), "v", [0.5], by=["column_name"], names=["m"]).collect()}
    extreme = (8.0, 240.0, 1, 5.0, med["provider_claim_count"], med["member_claim_count"], 6.0, 1, 0)
    clean = (1.0, 2.0, 0, 1.02, med["provider_claim_count"], med["member_claim_count"], med["amount_vs_benchmark"], 0, 0)
    schema = ", ".join(f"{f} double" for f in FULL_FEATURES)
    return spark.createDataFrame([tuple(float(v) for v in extreme), tuple(float(v) for v in clean)], schema)


def _scores(model, probes):
    s = model.scaler
    cols = [((F.col(f) - F.lit(m)) / F.lit(sd)) for f, m, sd in zip(s.features, s.means, s.sds)]
    return [r[0] for r in probes.select(decision_column(model, cols)).collect()]


def test_forest_probes(spark, folder, trained):
    probes = _probe_rows(spark, folder)
    extreme, clean = _scores(trained.model, probes)
    assert extreme < 0 <= clean
    assert extreme < clean
    assert _scores(trained.model, probes) == [extreme, clean]


def test_forest_structure(trained):
    nodes = trained.model.nodes
    assert nodes["tree_id"].nunique() == 200
    leaves = nodes[nodes["feature"].isna()]
    assert (leaves.groupby("tree_id")["leaf_size"].sum() == trained.model.psi).all()
    assert nodes["depth"].max() <= trained.model.height_limit


def test_report_laws(trained):
    r = trained.report
    assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
    assert r["n_features"] == 9 and set(r["importances"]) == set(FULL_FEATURES)


def test_save_and_load_checks_feature_count(spark, trained, scratch):
    path = save_model(spark, trained.model, os.path.join(scratch, "model"))
    loaded = load_model(spark, path, FULL_FEATURES)
    x = [[0.1 * i for i in range(9)], [1.0] * 9]
    assert np.allclose(raw_scores(np.array(x), loaded.arrays()), raw_scores(np.array(x), trained.model.arrays()))
    with pytest.raises(ValueError):
        load_model(spark, path, FULL_FEATURES[:7])


def _matrix_frame(spark, tn, fp, fn, tp):
    total = tn + fp + fn + tp
    ids = spark.range(total)
    y = F.when(F.col("id") < tn + fp, 0).otherwise(1)
    p = F.when(F.col("id") < tn, 0).when(F.col("id") < tn + fp, 1).when(F.col("id") < tn + fp + fn, 0).otherwise(1)
    return ids.select(y.alias("y"), p.alias("p"))


def test_published_matrices_give_published_metrics(spark):
    full = M.binary_metrics(_matrix_frame(spark, 69179, 5879, 5930, 2795), "y", "p").first()
    assert (full["precision"], full["recall"], full["f1"]) == (0.3222, 0.3203, 0.3213)
    cons = M.binary_metrics(_matrix_frame(spark, 67482, 7576, 7605, 1120), "y", "p").first()
    assert (cons["precision"], cons["recall"], cons["f1"]) == (0.1288, 0.1284, 0.1286)
    cm = M.confusion_matrix(_matrix_frame(spark, 3, 2, 1, 4), "y", "p").first()
    assert cm["matrix"] == [[3, 2], [1, 4]]


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    r = M.binary_metrics(df, "y", "p").first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_classification_report(spark):
    rows = {r["report_row"]: r for r in M.classification_report(_matrix_frame(spark, 3, 2, 1, 4), "y", "p").collect()}
    assert rows["Normal"]["precision"] == pytest.approx(3 / 4) and rows["Normal"]["support"] == 5
    assert rows["Suspicious"]["recall"] == pytest.approx(4 / 5)
    assert rows["accuracy"]["f1"] == pytest.approx(0.7) and rows["accuracy"]["precision"] is None
    assert rows["weighted avg"]["support"] == 10


def test_roc_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([0, 1]), float(rnd.randint(0, 20))) for _ in range(300)]
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    auc, p, n = M.roc_auc_value(spark.createDataFrame(data, "y int, s double"), "y", "s")
    assert (p, n) == (len(pos), len(neg))
    assert auc == pytest.approx(brute, abs=1e-12)
    none, _, _ = M.roc_auc_value(spark.createDataFrame([(1, 0.5)], "y int, s double"), "y", "s")
    assert none is None


def test_importance_is_zero_for_an_unused_feature(spark):
    """Trees see one spread-out feature only; the other is constant, so it is never split on."""
    from claimlens.model.forest import fit_isolation_forest
    from claimlens.model.importance import permutation_importance

    rnd = random.Random(5)
    data = [(k, rnd.gauss(0, 1) if k % 10 else 9.0 + rnd.random(), 1.0, int(k % 10 == 0)) for k in range(600)]
    df = spark.createDataFrame(data, "k long, used double, unused double, y int")
    model = fit_isolation_forest(df, ["used", "unused"], 0.1, n_trees=50, key_cols=["k"])
    got = {r["feature"]: r["importance"] for r in permutation_importance(model, df, "y", ["k"], repeats=2).collect()}
    assert got["unused"] == 0.0 and got["used"] > 0.3


def test_node_rows_survive_a_plain_session(spark, trained):
    """Nodes are written alike whether or not pandas data is moved by Arrow."""
    from claimlens.model.forest import nodes_frame

    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false")
        plain = nodes_frame(spark, trained.model)
        assert plain.filter("feature is null and (left_child is not null or threshold is not null)").count() == 0
        assert plain.filter("feature is not null and leaf_size is not null").count() == 0
    finally:
        spark.conf.set(name, before)


def test_rows_with_one_swapped_feature_score_like_whole_rows(trained):
    """One traversal gives the scores of all rows in which one feature comes from another row."""
    from claimlens.model.forest import swapped_anomalies, swapped_scores

    rng, arrays = np.random.default_rng(1), trained.model.arrays()
    x, donors = rng.normal(0, 2, (300, 9)), rng.normal(0, 2, (300, 9))
    donors[::3] = x[::3]
    changed = np.repeat(x[:, None, :], 9, axis=1)
    changed[:, np.arange(9), np.arange(9)] = donors
    whole = raw_scores(changed.reshape(-1, 9), arrays).reshape(-1, 9)
    assert np.allclose(swapped_scores(x, donors, arrays), whole, rtol=0, atol=1e-12)
    for offset in (trained.model.offset, whole[1, 2], whole[7, 0]):
        assert (swapped_anomalies(x, donors, arrays, offset) == (whole < offset)).all()


def test_pool_needs_few_rows_of_each_task(spark):
    """Rows with the smallest hashes are found below a bound; many equal hashes need all rows."""
    from claimlens.model.forest import sample_pool
    from claimlens.model.split import seeded_hash

    df = spark.range(5000).selectExpr("id", "double(id) v", "0 same")
    expected = [r["v"] for r in df.orderBy(seeded_hash(3, ["id"], "pool")).limit(40).collect()]
    assert sample_pool(df, ["v"], ["id"], 40, 3, 5000)[:, 0].tolist() == expected
    assert len(sample_pool(df, ["v"], ["same"], 40, 3, 5000)) == 40


def test_split_reads_the_wide_rows_once(spark, folder):
    """After its hashes are stored, the split no longer reads the cleaned columns."""
    split = TR.split_features(feature_table(spark, folder))
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "hash_claim_no" not in plan and "_rk" in plan


def test_saved_statistics_take_the_medians_once(spark, folder, monkeypatch):
    from claimlens.operators import features as FE

    feature_table(spark, folder)
    calls, quantiles = [], FE.exact_quantiles
    monkeypatch.setattr(FE, "exact_quantiles", lambda *a, **k: calls.append(a) or quantiles(*a, **k))
    monkeypatch.setattr(TR, "stored_once", lambda spark, data_dir, name, build: build())
    assert set(TR.saved_statistics(spark, folder)) == {"provider", "member", "benefit"}
    assert len(calls) == 1
