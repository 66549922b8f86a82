"""Profiling and reporting jobs over the raw export, the cleaned claims and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import cleaning as C
from claimlens.operators import profiling as P
from claimlens.plans.inputs import cleaned_table, feature_table, raw_claims


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_profile(raw_claims(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str, stage: str = "raw") -> DataFrame:
    df = cleaned_table(spark, data_dir) if stage == "cleaned" else raw_claims(spark, data_dir)
    return P.null_profile(df)


def money_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(cleaned_table(spark, data_dir))


def approx_money_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money summary with sketch quartiles, for tables too large for exact ranks."""
    return P.describe_numeric(cleaned_table(spark, data_dir), exact=False)


def claim_date_quality(spark: SparkSession, data_dir: str, stage: str = "parsed") -> DataFrame:
    df = C.parse_dates(raw_claims(spark, data_dir), keep_text=True)
    if stage == "recovered":
        df = C.recover_excel_dates(df)
    return P.date_quality(df)


def unparsed_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.recover_excel_dates(C.parse_dates(raw_claims(spark, data_dir), keep_text=True))
    return P.unparsed_values(df, [("claim_date", "claim_date_text", "claim_date"),
                                  ("service_date", "service_date_text", "service_date"),
                                  ("claim_audit_date", "claim_audit_date_text", "claim_audit_date")])


def invalid_service_date_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.invalid_date_exposure(cleaned_table(spark, data_dir))


def money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.financial_totals(cleaned_table(spark, data_dir))


def filing_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lag_summary(cleaned_table(spark, data_dir))


def uncapped_inflation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.inflation_summary(cleaned_table(spark, data_dir))


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_prevalence(feature_table(spark, data_dir))


def repeated_claim_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_claims(cleaned_table(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(raw_claims(spark, data_dir), ["status", "prod_currency", "inv_currency", "diagnosis_code"])


def party_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cardinalities(cleaned_table(spark, data_dir))


def approx_party_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches (1% relative standard deviation)."""
    return P.cardinalities(cleaned_table(spark, data_dir), exact=False)


def claim_type_and_currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(raw_claims(spark, data_dir), ["claim_type", "prod_currency", "inv_currency"])


def amount_column_agreement(spark: SparkSession, data_dir: str, a: str = "invoice_amount",
                            b: str = "inv_amount") -> DataFrame:
    return P.column_agreement(cleaned_table(spark, data_dir), a, b)


def pre_audit_adjustment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.adjustment_summary(cleaned_table(spark, data_dir))


def label_rate_per_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_rate_by(feature_table(spark, data_dir))


def label_rate_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_rate_by_bucket(feature_table(spark, data_dir))


def feature_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sanity_check(feature_table(spark, data_dir))


def alert_threshold_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_exceedance(feature_table(spark, data_dir))


def log_invoice_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.invoice_histogram(cleaned_table(spark, data_dir))


def filing_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lag_histogram(cleaned_table(spark, data_dir))


def claims_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_summary(feature_table(spark, data_dir))


def feature_label_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_label_profile(feature_table(spark, data_dir))


def underpaid_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.underpaid_share(cleaned_table(spark, data_dir))


def vague_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.discover_vague_codes(cleaned_table(spark, data_dir))


def member_frequency_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.member_claim_frequency(cleaned_table(spark, data_dir), days=90)


def provider_volume_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.provider_rolling_volume(cleaned_table(spark, data_dir), days=30)


def largest_adjustments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return P.top_adjustments(cleaned_table(spark, data_dir), k)


def most_inflating_providers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return P.top_inflating_providers(feature_table(spark, data_dir), k)


def most_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_codes(cleaned_table(spark, data_dir))


def first_claim_lines(spark: SparkSession, data_dir: str, n: int = 5, mode: str = "first") -> DataFrame:
    return P.preview(cleaned_table(spark, data_dir), n, mode)


def settlement_pairs_sample(spark: SparkSession, data_dir: str, n: int = 15000, seed: int = 42) -> DataFrame:
    return P.settlement_sample(cleaned_table(spark, data_dir), n, seed)


def overbilling_providers(spark: SparkSession, data_dir: str, k: int = 10, min_rows: int = 1) -> DataFrame:
    """Which providers overbill most: the flagship report."""
    return P.provider_overbilling(feature_table(spark, data_dir), k, min_rows)
