"""Feature operators on a few hand-made claim lines and single-purpose frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens.operators import features as FE
from claimlens.operators.profiling import bucket_expr, label_rate_by_bucket
from claimlens.schemas import FULL_FEATURES, INFLATION_BUCKETS, LABEL

D = dt.datetime
LINES = [
    (900.0, 600.0, D(2024, 3, 9), D(2024, 3, 4), "K35.8", "Lakeside Clinic", "q1", "p1", "DENT", 0, 0),
    (2400.0, 2400.0, D(2024, 4, 20), D(2024, 4, 2), "Z76.9", "Lakeside Clinic", "q2", "p2", "DENT", 0, 0),
    (1200.0, 1000.0, D(2024, 5, 11), D(2024, 5, 11), "S52.5", "Hill Hospital", "q3", "p2", "OPTI", 1, 0),
    (700.0, 0.0, D(2024, 6, 30), D(2024, 6, 1), "Z71.9", "Hill Hospital", "q4", "p2", "DENT", 0, 0),
]
LINE_SCHEMA = ("invoice_amount double, settled_amount double, claim_date timestamp_ntz, service_date timestamp_ntz, "
               "icd_code string, provider_name string, hash_claim_no string, hash_membership_no string, "
               "benefit_code string, had_pre_audit_adjustment int, icd_code_missing int")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


@pytest.fixture(scope="module")
def engineered(lines):
    """Each feature as a list, in claim order q1 to q4."""
    rows = sorted(FE.engineer_features(lines).collect(), key=lambda r: r["hash_claim_no"])
    return {name: [r[name] for r in rows] for name in rows[0].asDict()}


def test_inflation_ratio(engineered, spark):
    # Nothing was settled on q4, so it takes the median of the other three.
    assert engineered["invoice_inflation_ratio"] == pytest.approx([1.5, 1.0, 1.2, 1.2])
    huge = spark.createDataFrame([(52000.0, 800.0)], "invoice_amount double, settled_amount double")
    assert FE.add_invoice_inflation_ratio(huge).first()["invoice_inflation_ratio"] == 10.0


def test_lag_days(engineered, spark):
    assert engineered["claim_lag_days"] == [5.0, 18.0, 0.0, 29.0]
    early = spark.createDataFrame([(D(2023, 8, 3), D(2023, 9, 1)), (D(2023, 8, 4, 2), D(2023, 8, 3, 22))],
                                  "claim_date timestamp_ntz, service_date timestamp_ntz")
    assert [r["claim_lag_days"] for r in FE.add_claim_lag_days(early).collect()] == [0.0, 0.0]


def test_lag_median_can_end_in_half(spark):
    df = spark.createDataFrame([(D(2023, 8, 9), D(2023, 8, 5)), (D(2023, 8, 12), D(2023, 8, 5)), (None, D(2023, 8, 5))],
                               "claim_date timestamp_ntz, service_date timestamp_ntz")
    assert sorted(r["claim_lag_days"] for r in FE.add_claim_lag_days(df).collect()) == [4.0, 5.5, 7.0]


def test_vague_codes(engineered, spark):
    assert engineered["icd_is_vague"] == [0, 1, 0, 1]
    near_misses = spark.createDataFrame([("z76.9",), ("Z76.9 ",), ("Z76",), (None,), ("",)], "icd_code string")
    assert {r["icd_is_vague"] for r in FE.add_icd_is_vague(near_misses).collect()} == {0}


def test_group_features(engineered):
    assert engineered["provider_avg_inflation"] == pytest.approx([1.25, 1.25, 1.2, 1.2])
    assert engineered["provider_claim_count"] == [2, 2, 2, 2]
    assert engineered["member_claim_count"] == [1, 3, 3, 3]


def test_benchmark_ratio(engineered, spark):
    assert engineered["amount_vs_benchmark"] == pytest.approx([1.0, 2400 / 900, 1.0, 700 / 900])
    df = spark.createDataFrame([("GLAS", 40.0), ("GLAS", 60.0), ("GLAS", 9000.0), ("FREE", 0.0), ("FREE", 0.0), ("FREE", 8.0)],
                               "benefit_code string, invoice_amount double")
    got = {(r["benefit_code"], r["invoice_amount"]): r["amount_vs_benchmark"] for r in FE.add_amount_vs_benchmark(df).collect()}
    assert got["GLAS", 9000.0] == 10.0 and got["GLAS", 40.0] == pytest.approx(2 / 3)
    assert got["FREE", 0.0] == 1.0 and got["FREE", 8.0] == 10.0


def test_proxy_label(engineered, spark):
    assert engineered[LABEL] == [1, 0, 0, 1]
    stored = spark.createDataFrame([(640.0, 640.0, 1)], "invoice_amount double, settled_amount double, is_suspicious int")
    assert FE.add_proxy_label(stored).first()[LABEL] == 1
    computed = spark.createDataFrame([(640.0, 500.0), (640.0, 530.0)], "invoice_amount double, settled_amount double")
    assert [r[LABEL] for r in FE.add_proxy_label(computed).collect()] == [1, 0]


def test_pipeline_columns_and_no_nulls(lines):
    out = FE.engineer_features(lines)
    assert out.columns[: len(lines.columns)] == lines.columns
    feats = FE.select_features(out)
    assert feats.columns == FULL_FEATURES + [LABEL]
    assert all(v == 0 for v in FE.null_feature_count(out).values())
    assert lines.count() == 4 and len(lines.columns) == 11  # the input is left unchanged


def test_missing_required_columns(spark):
    df = spark.createDataFrame([(1.0,)], "invoice_amount double")
    with pytest.raises(ValueError, match="missing required columns"):
        FE.engineer_features(df)


def test_dates_given_as_text(lines):
    texts = lines.withColumn("claim_date", F.col("claim_date").cast("string")).withColumn(
        "service_date", F.col("service_date").cast("string"))
    assert sorted(r["claim_lag_days"] for r in FE.engineer_features(texts).collect()) == [0.0, 5.0, 18.0, 29.0]


def test_lines_without_provider_get_the_median_and_count_one(lines):
    unknown = F.when(F.col("hash_claim_no") != "q1", F.col("provider_name"))
    got = {r["hash_claim_no"]: r for r in FE.engineer_features(lines.withColumn("provider_name", unknown)).collect()}
    assert got["q1"]["provider_avg_inflation"] == pytest.approx(1.2) and got["q1"]["provider_claim_count"] == 1
    alone = {r["hash_claim_no"]: r for r in FE.add_provider_claim_count(lines.withColumn("provider_name", unknown)).collect()}
    assert alone["q1"]["provider_claim_count"] is None and alone["q2"]["provider_claim_count"] == 1


def test_inflation_buckets(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (1.5,), (10.0,), (10.5,)], "r double")
    got = [r[0] for r in df.select(bucket_expr(F.col("r"), INFLATION_BUCKETS)).collect()]
    assert got == [None, "=1", "=1", "1-1.5x", ">3x", None]


def test_label_rate_by_bucket_leaves_out_empty(spark):
    df = spark.createDataFrame([(5.0, 1.0, 1), (5.0, 2.0, 0)], f"claim_lag_days double, invoice_inflation_ratio double, {LABEL} int")
    got = {(r["feature"], r["bucket"]): (r["rows"], r["label_rate"]) for r in label_rate_by_bucket(df).collect()}
    assert got == {("claim_lag_days", "0-7d"): (2, 0.5), ("invoice_inflation_ratio", "=1"): (1, 1.0),
                   ("invoice_inflation_ratio", "1.5-3x"): (1, 0.0)}


def test_group_transform_matches_pandas(spark):
    import pandas as pd

    from claimlens.functions.joins import group_transform

    rows = [("a", 1.0), ("a", 3.0), ("a", 10.0), ("b", 2.0), (None, 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for fn in ["mean", "count", "median"]:
        got = {}
        for r in group_transform(df, "k", fn, "v").collect():
            got.setdefault(r["k"], set()).add(r[f"k_{fn}_v"])
        want = pdf.dropna(subset=["k"]).groupby("k")["v"].agg(fn).to_dict()
        assert got.pop(None) == {None}
        assert {k: v.pop() for k, v in got.items()} == {k: float(v) if fn != "count" else int(v) for k, v in want.items()}


def test_preview_modes(spark):
    from claimlens.operators.profiling import preview

    rows = [(f"h{i:02d}", f"c{i}", None, float(i)) for i in range(20)] + [(None, "c", None, 1.0)]
    df = spark.createDataFrame(rows, "hash_invoice_no string, hash_claim_no string, claim_date timestamp_ntz, invoice_amount double")
    assert [r[0] for r in preview(df, 3).collect()] == [None, "h00", "h01"]
    assert [r[0] for r in preview(df, 2, "last").collect()] == ["h19", "h18"]
    a = [tuple(r) for r in preview(df, 5, "random").collect()]
    b = [tuple(r) for r in preview(df.repartition(4), 5, "random").collect()]
    assert a == b and len(a) == 5


def test_impute_median(spark):
    df = spark.createDataFrame([(1.0,), (None,), (4.0,), (2.0,), (None,)], "x double")
    assert sorted(r[0] for r in FE.impute_median(df, "x").collect()) == [1.0, 2.0, 2.0, 2.0, 4.0]


def test_only_small_statistics_are_broadcast(spark):
    """A statistic of many groups is joined by a shuffle instead of passing through the driver."""
    from claimlens.functions.joins import sized_broadcast

    for rows, expected in ((1_000, True), (300_000, False)):
        stats = sized_broadcast(spark.range(rows).withColumnRenamed("id", "k"))
        assert ("broadcast" in stats._jdf.queryExecution().analyzed().toString()) == expected
        stats.unpersist()
