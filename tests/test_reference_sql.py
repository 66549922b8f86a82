"""Each job with a reference SQL statement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from claimlens import reference_sql
from claimlens.plans import auditing, cleaning, features, monitoring, profiling, review, scoring, training
from oracle import assert_same_rows

JOBS = {
    "load_raw_claims": cleaning.loaded_raw_claims,
    "drop_identifiers": cleaning.claims_without_names,
    "pseudonymize_ids": cleaning.pseudonymized_claims,
    "normalize_column_names": cleaning.normalized_claims,
    "parse_claim_dates": cleaning.parsed_claim_dates,
    "recover_excel_audit_dates": cleaning.recovered_audit_dates,
    "backfill_service_date": cleaning.backfilled_service_dates,
    "parse_amounts": cleaning.parsed_amounts,
    "drop_exact_duplicates": cleaning.deduplicated_claims,
    "filter_currency": cleaning.home_currency_claims,
    "add_adjustment": cleaning.adjusted_amounts,
    "add_is_suspicious": cleaning.suspicious_labels,
    "fill_defaults": cleaning.filled_defaults,
    "drop_incomplete": cleaning.complete_claims,
    "clean_claims": cleaning.cleaned_claims_table,
    "invoice_inflation_ratio": features.inflation_ratio_per_line,
    "claim_lag_days": features.lag_days_per_line,
    "icd_is_vague": features.vague_code_per_line,
    "provider_avg_inflation": features.provider_inflation_per_line,
    "provider_claim_count": features.provider_count_per_line,
    "member_claim_count": features.member_count_per_line,
    "amount_vs_benchmark": features.benchmark_ratio_per_line,
    "proxy_fraud_label": features.proxy_label_per_line,
    "select_features": features.model_features,
    "rows_sharing_claim_no": features.claim_lines_sharing_number,
    "engineer_features": features.feature_rows,
    "table_profile": profiling.raw_table_profile,
    "null_profile": profiling.column_null_profile,
    "describe_numeric": profiling.money_summary,
    "date_quality": profiling.claim_date_quality,
    "unparsed_dates": profiling.unparsed_date_texts,
    "invalid_date_exposure": profiling.invalid_service_date_exposure,
    "financial_totals": profiling.money_totals,
    "lag_summary": profiling.filing_lag_summary,
    "inflation_summary": profiling.uncapped_inflation_summary,
    "label_prevalence": profiling.flag_prevalence,
    "duplicate_claims": profiling.repeated_claim_numbers,
    "value_frequencies": profiling.category_frequencies,
    "cardinalities": profiling.party_cardinalities,
    "distinct_values": profiling.claim_type_and_currency_values,
    "column_agreement": profiling.amount_column_agreement,
    "adjustment_summary": profiling.pre_audit_adjustment_summary,
    "label_rate_by_flag": profiling.label_rate_per_flag,
    "label_rate_by_bucket": profiling.label_rate_per_bucket,
    "feature_exceedance": profiling.alert_threshold_exceedance,
    "invoice_histogram": profiling.log_invoice_histogram,
    "lag_histogram": profiling.filing_lag_histogram,
    "dataset_summary": profiling.claims_overview,
    "feature_label_profile": profiling.feature_label_relations,
    "underpaid_share": profiling.underpaid_line_share,
    "discover_vague_codes": profiling.vague_code_candidates,
    "member_claim_frequency_90d": profiling.member_frequency_90_days,
    "provider_rolling_volume_30d": profiling.provider_volume_30_days,
    "top_adjustments": profiling.largest_adjustments,
    "top_inflating_providers": profiling.most_inflating_providers,
    "top_codes": profiling.most_frequent_codes,
    "provider_overbilling": profiling.overbilling_providers,
    "latest_claim_state": review.current_claim_states,
    "evaluate_rules": review.rule_results,
    "rule_hit_counts": review.rule_hits,
    "compute_risk_level": review.recomputed_risk_levels,
    "query_flags": review.flag_page,
    "explain_flags": review.flag_explanations,
    "review_queue": review.reviewer_queue,
    "record_overrides": review.accepted_overrides,
    "false_positive_feedback": review.false_alarms,
    "review_outcomes": review.decision_outcomes,
    "provider_risk_summary": review.provider_risk,
    "pending_rescoring": review.claims_to_rescore,
    "confusion_matrix": training.adjustment_flag_confusion,
    "binary_metrics": training.adjustment_flag_metrics,
    "classification_report": training.adjustment_flag_report,
    "roc_auc": training.inflation_ratio_auc,
    "preview_rows": profiling.first_claim_lines,
    "sanity_check": profiling.feature_sanity_report,
    "estimate_contamination": training.contamination_estimate,
    "standard_scale": training.scaled_features,
    "refused_submissions": review.refused_submissions,
    "scoring_features": scoring.new_claim_features,
    "cleaning_report": monitoring.cleaning_summary,
    "feature_histograms_by_label": monitoring.feature_histograms,
    "flag_table_changes": monitoring.changed_risk_levels,
    "model_registry_active": monitoring.active_model,
    "overbilling_streaks": monitoring.provider_streaks,
    "same_day_claims": monitoring.repeated_service_days,
    "signal_review_outcomes": monitoring.signal_outcomes,
    "rule_flag_history": auditing.rule_periods,
    "provider_upcoding": auditing.upcoding_providers,
    "review_backlog": auditing.daily_backlog,
    "reidentification_risk": auditing.members_at_risk,
    "scored_member_frequency_90d": auditing.recent_claims_per_member,
    "apply_rule_config": scoring.configured_rule_results,
}


def test_every_reference_statement_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same_rows(JOBS[name](spark, folder), reference_sql.composed_sql(name), folder)
