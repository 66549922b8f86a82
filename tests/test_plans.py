"""Physical plans: no row-at-a-time Python, no pair-producing joins, pruned scans, and results
that do not depend on partitioning."""

from __future__ import annotations

import os

import pytest

from claimlens.operators.events import latest_claim_state
from claimlens.operators.features import engineer_features
from claimlens.plans import features, profiling, review, scoring
from claimlens.plans.inputs import claim_events, cleaned_claims

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [
    features.feature_rows, review.current_claim_states, review.rule_results, profiling.member_frequency_90_days,
    profiling.provider_volume_30_days, profiling.overbilling_providers, profiling.repeated_claim_numbers,
    profiling.money_summary, review.claims_to_rescore, scoring.new_claim_features,
    profiling.category_frequencies, profiling.most_frequent_codes, review.reviewer_queue,
])
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, folder, job):
    text = plan_text(job(spark, folder))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(profiling.claim_type_and_currency_values(spark, folder))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    read = scan.split("[", 1)[1].split("]", 1)[0]
    assert sorted(c.split("#")[0] for c in read.split(",")) == ["claim_type", "inv_currency", "prod_currency"]


def test_results_do_not_depend_on_partitioning(spark, folder):
    cleaned = cleaned_claims(spark, folder)
    cols = ["hash_invoice_no", "invoice_inflation_ratio", "provider_avg_inflation", "member_claim_count",
            "amount_vs_benchmark", "claim_lag_days"]
    # Means are sums of doubles, whose last bits depend on the order of addition.
    def rounded(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    a = rounded(engineer_features(cleaned).select(*cols).collect())
    b = rounded(engineer_features(cleaned.repartition(7)).select(*cols).collect())
    assert a == b
    events = claim_events(spark, folder)
    s1 = sorted(tuple(r) for r in latest_claim_state(events).select("claim_id", "event_id", "saves").collect())
    s2 = sorted(tuple(r) for r in latest_claim_state(events.repartition(5)).select("claim_id", "event_id", "saves").collect())
    assert s1 == s2


def test_label_report_scans_only_what_it_needs(spark, folder):
    scans = [line for line in plan_text(profiling.flag_prevalence(spark, folder)).split("\n") if "FileScan parquet" in line]
    assert scans and all(len(line.split("[", 1)[1].split("]", 1)[0].split(",")) <= 2 for line in scans)


def test_new_data_in_a_folder_is_read(spark, folder, tmp_path):
    export = spark.read.parquet(os.path.join(folder, "claim_export.parquet"))
    target = str(tmp_path / "claim_export.parquet")
    counts = []
    for share in (300, 900):
        export.limit(share).write.mode("overwrite").parquet(target)
        counts.append(features.feature_rows(spark, str(tmp_path)).count())
    assert counts[0] < counts[1]


def test_large_csv_files_are_split(spark, tmp_path):
    from claimlens.sources.claims import read_claims_csv

    spark.range(200_000).selectExpr("id", "repeat('x', 50) as t").coalesce(1).write.option("header", True).csv(str(tmp_path / "c"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert read_claims_csv(spark, str(tmp_path / "c")).rdd.getNumPartitions() > 5
        assert read_claims_csv(spark, str(tmp_path / "c"), multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
