"""End-to-end jobs: they take paths, write their outputs and report what they removed."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from claimlens.plans import cleaning, features, review, scoring, training
from claimlens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FULL_FEATURES, LABEL, MODEL_VERSION_SCHEMA
from claimlens.sources.snapshots import latest_snapshot


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_job_writes_and_reports(spark, folder, scratch):
    out = os.path.join(scratch, "cleaned")
    report = cleaning.run_cleaning(spark, os.path.join(folder, "claim_export.parquet"), out)
    written = spark.read.parquet(out)
    assert written.columns == CLEAN_COLUMNS
    assert report["output_rows"] == written.count()
    assert report["input_rows"] == spark.read.parquet(os.path.join(folder, "claim_export.parquet")).count()
    removed = report["removed_duplicates"] + report["removed_currency"] + report["removed_no_benefit"]
    assert report["input_rows"] - removed == report["output_rows"]
    assert report["removed_duplicates"] > 0 and "null_counts" in report
    again = cleaning.run_cleaning(spark, os.path.join(folder, "claim_export.parquet"), out)
    assert again["output_rows"] == spark.read.parquet(out).count()  # earlier output is replaced


def test_cleaning_job_reads_csv_exports(spark, folder, scratch):
    csv_dir = os.path.join(scratch, "export_csv")
    spark.read.parquet(os.path.join(folder, "claim_export.parquet")).write.option("header", True) \
        .option("escape", '"').csv(csv_dir)
    out = os.path.join(scratch, "cleaned_from_csv")
    report = cleaning.run_cleaning(spark, csv_dir, out, input_format="csv", multi_line=True)
    from_parquet = cleaning.cleaned_claims_table(spark, folder)
    assert report["output_rows"] == from_parquet.count()
    assert sorted(r[0] for r in spark.read.parquet(out).select("hash_invoice_no").collect()) == \
        sorted(r[0] for r in from_parquet.select("hash_invoice_no").collect())


def test_feature_job_writes_both_tables(spark, folder, scratch):
    cleaned = os.path.join(scratch, "cleaned")
    cleaning.run_cleaning(spark, os.path.join(folder, "claim_export.parquet"), cleaned)
    out = os.path.join(scratch, "features")
    result = features.run_feature_engineering(spark, cleaned, out)
    feats = spark.read.parquet(result["features_path"])
    full = spark.read.parquet(result["full_path"])
    assert feats.columns == FULL_FEATURES + [LABEL]
    assert full.columns == CLEAN_COLUMNS + [f for f in FULL_FEATURES if f not in CLEAN_COLUMNS] + [LABEL]
    assert len(full.columns) == 40
    assert feats.count() == full.count() == result["rows"]
    assert {r["section"] for r in result["sanity_check"]} == {"bucket", "flag", "prevalence"}


def test_feature_job_refuses_nulls_and_writes_nothing(spark, scratch):
    rows = [("a", 100.0, 50.0)]
    df = spark.createDataFrame(rows, "hash_invoice_no string, invoice_amount double, settled_amount double")
    for c in CLEAN_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    src = os.path.join(scratch, "bad_cleaned")
    df.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields]).write.parquet(src)
    out = os.path.join(scratch, "bad_features")
    with pytest.raises(ValueError, match="nulls"):
        features.run_feature_engineering(spark, src, out)
    assert not os.path.exists(out)


def test_training_job_saves_models_and_one_report(spark, folder, scratch):
    out = os.path.join(scratch, "models")
    reports = training.run_training(spark, folder, out)
    assert [r["variant"] for r in reports] == ["full", "conservative"]
    assert os.path.isdir(os.path.join(out, "model_full", "nodes"))
    assert os.path.isdir(os.path.join(out, "model_conservative", "stats", "provider"))
    lines = [json.loads(r[0]) for r in spark.read.text(os.path.join(out, "evaluation_report")).collect()]
    assert {line["variant"] for line in lines} == {"full", "conservative"}
    full, cons = reports
    assert full["n_train"] == cons["n_train"] and full["n_test"] == cons["n_test"]
    assert full["fn"] + full["tp"] == cons["fn"] + cons["tp"]
    assert set(cons["importances"]) == set(FULL_FEATURES) - {"invoice_inflation_ratio", "had_pre_audit_adjustment"}


def test_registry_keeps_one_active_version(spark, folder):
    out = scoring.registry_after_training(spark, folder)
    rows = out.collect()
    assert out.columns == [f.name for f in MODEL_VERSION_SCHEMA.fields]
    assert sum(r["is_active"] for r in rows) == 1 and len(rows) == 8
    assert [r for r in rows if r["is_active"]][0]["version"] == "candidate"


def test_retraining_flags_at_most_the_contamination(spark, folder):
    row = scoring.retrain_summary(spark, folder).first()
    assert row["contamination"] == 0.08 and row["n_features"] == 9
    assert 0.08 - 2 / row["n_rows"] <= row["flagged_share"] <= 0.08


def test_claim_state_snapshot_and_overrides_recorded_once(spark, folder, scratch):
    path = review.write_claim_state_snapshot(spark, folder, os.path.join(scratch, "states"))
    snap = latest_snapshot(spark, os.path.join(scratch, "states"))
    assert snap.count() == spark.read.parquet(path).count()
    table = os.path.join(scratch, "overrides")
    first = review.run_record_overrides(spark, folder, table, os.path.join(scratch, "refused"))
    review.run_record_overrides(spark, folder, table, os.path.join(scratch, "refused"))
    accepted = review.accepted_overrides(spark, folder).count()
    assert spark.read.parquet(table).count() == accepted
    assert set(first["refused"]) <= {"invalid decision", "unknown claim"}
