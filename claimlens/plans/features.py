"""Feature jobs: each feature shown per cleaned claim line, and the feature-table job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions.joins import rows_sharing_key
from claimlens.operators import features as FE
from claimlens.operators.profiling import sanity_check
from claimlens.plans.inputs import cleaned_table, feature_table
from claimlens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FULL_FEATURES, LABEL, REQUIRED_FEATURE_INPUTS
from claimlens.sources.claims import read_stage


def inflation_ratio_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_invoice_inflation_ratio(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "invoice_amount", "settled_amount", "invoice_inflation_ratio")


def lag_days_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_claim_lag_days(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "service_date", "claim_date", "claim_lag_days")


def vague_code_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_icd_is_vague(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "icd_code", "icd_is_vague")


def provider_inflation_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_table(spark, data_dir)
    median = FE.whole_table_medians(cleaned)["ratio"]
    df = FE.add_invoice_inflation_ratio(cleaned, median=median)
    df = FE.add_provider_avg_inflation(df, global_median=median)
    return df.select("hash_invoice_no", "provider_name", "provider_avg_inflation")


def provider_count_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_provider_claim_count(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "provider_name", "provider_claim_count")


def member_count_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_member_claim_count(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "hash_membership_no", "member_claim_count")


def benchmark_ratio_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_amount_vs_benchmark(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "benefit_code", "invoice_amount", "amount_vs_benchmark")


def proxy_label_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.add_proxy_label(cleaned_table(spark, data_dir))
    return df.select("hash_invoice_no", "is_suspicious", LABEL)


def model_features(spark: SparkSession, data_dir: str, variant: str = "full") -> DataFrame:
    """The variant's ordered features and the label, from the full feature table."""
    return FE.select_features(feature_table(spark, data_dir), variant)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features in model order and the proxy label for every cleaned claim; fails on any null."""
    full = feature_table(spark, data_dir)
    refuse_nulls(full)
    return full.select(*FULL_FEATURES, LABEL)


def claim_lines_sharing_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines whose claim number hash occurs on two or more lines."""
    return rows_sharing_key(cleaned_table(spark, data_dir), "hash_claim_no")


def run_feature_engineering(spark: SparkSession, input_path: str, out_dir: str,
                            fmt: str = "parquet") -> dict:
    """Read cleaned claims, derive the features, refuse nulls, write both tables.

    Checks the required columns before any work. The feature table is persisted, its null
    counts are taken in one aggregate, and only when none is null are the features table
    (nine features plus label) and the full table (cleaned columns plus features) written.
    Returns the sanity-check report rows and the row count.
    """
    cleaned = read_stage(spark, input_path, CLEAN_SCHEMA, fmt)
    FE.check_required(cleaned, REQUIRED_FEATURE_INPUTS)
    full = FE.engineer_features(cleaned).persist()
    try:
        paths = save_features(full, out_dir, fmt)
        report = [r.asDict() for r in sanity_check(full).collect()]
        rows = full.count()
    finally:
        full.unpersist()
    return {"rows": rows, "sanity_check": report, **paths}


def refuse_nulls(full: DataFrame) -> None:
    bad = {c: n for c, n in FE.null_feature_count(full).items() if n}
    if bad:
        raise ValueError(f"features contain nulls: {bad}")


def save_features(full: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    """Refuse a feature table with any null feature or label; else write the features table
    (nine features plus label) and the full table (cleaned columns plus features).

    The null check is one aggregate; nothing is written when it fails.
    """
    refuse_nulls(full)
    features = full.select(*FULL_FEATURES, LABEL)
    full_cols = list(dict.fromkeys([c for c in CLEAN_COLUMNS if c in full.columns] + FULL_FEATURES + [LABEL]))
    base = out_dir.rstrip("/")
    if fmt == "csv":
        features.write.mode("overwrite").option("header", True).csv(f"{base}/features")
        full.select(*full_cols).write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{base}/full")
    else:
        features.write.mode("overwrite").parquet(f"{base}/features")
        full.select(*full_cols).write.mode("overwrite").parquet(f"{base}/full")
    return {"features_path": f"{base}/features", "full_path": f"{base}/full"}
