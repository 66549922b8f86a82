"""Claim-state, rule and review jobs over claim_events, fraud_flags and review_decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import events as EV
from claimlens.operators import review as RV
from claimlens.plans.inputs import claim_events, fraud_flags, review_decisions
from claimlens.sources.snapshots import path_exists, write_snapshot

FHIR_BASE = "https://fhir.example.org/StructureDefinition/"


def current_claim_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each claim from its saves, robust to replays and late arrivals."""
    return EV.latest_claim_state(claim_events(spark, data_dir))


def write_claim_state_snapshot(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Write the claim-state table as a new snapshot; returns its folder."""
    return write_snapshot(current_claim_states(spark, data_dir), table_root)


def rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five audit rules over every claim's current state."""
    return EV.evaluate_rules(current_claim_states(spark, data_dir)).select(
        "claim_id", "is_flagged", "fired_rule_names")


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims flagged per rule and their share, for tuning the rule set."""
    return EV.rule_hit_counts(EV.evaluate_rules(current_claim_states(spark, data_dir)))


def recomputed_risk_levels(spark: SparkSession, data_dir: str, threshold: float = -0.1) -> DataFrame:
    return RV.compute_risk_level(fraud_flags(spark, data_dir), threshold)


def flag_page(spark: SparkSession, data_dir: str, claim_id: int | None = None,
              risk_level: str | None = "HIGH", skip: int = 0, first: int = 100) -> DataFrame:
    """One claim's flag, or a page of one risk level's flags, newest first."""
    return RV.query_flags(fraud_flags(spark, data_dir), claim_id, risk_level, skip, first)


def flag_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.explain_flags(fraud_flags(spark, data_dir))


def reviewer_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.review_queue(fraud_flags(spark, data_dir))


def accepted_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override records of the valid decisions on flagged claims."""
    accepted, _ = RV.record_overrides(review_decisions(spark, data_dir), fraud_flags(spark, data_dir))
    return accepted


def refused_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions refused for an invalid decision or an unknown claim."""
    _, refused = RV.record_overrides(review_decisions(spark, data_dir), fraud_flags(spark, data_dir))
    return refused


def run_record_overrides(spark: SparkSession, data_dir: str, override_table: str, refused_table: str) -> dict:
    """Append the accepted overrides that the override table does not hold yet; write the refused submissions."""
    accepted, refused = RV.record_overrides(review_decisions(spark, data_dir), fraud_flags(spark, data_dir))
    if path_exists(spark, override_table):
        known = spark.read.schema(accepted.schema).parquet(override_table).select("decision_id")
        accepted = accepted.join(known, "decision_id", "left_anti").select(*accepted.columns)
    accepted.write.mode("append").parquet(override_table)
    refused.write.mode("overwrite").parquet(refused_table)
    counts = refused.groupBy("reason").count().collect()
    return {"refused": {r["reason"]: int(r["count"]) for r in counts}}


def false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = fraud_flags(spark, data_dir)
    accepted, _ = RV.record_overrides(review_decisions(spark, data_dir), flags)
    return RV.false_positive_feedback(accepted, flags)


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.review_outcomes(accepted_overrides(spark, data_dir))


def provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.provider_risk_summary(fraud_flags(spark, data_dir), current_claim_states(spark, data_dir))


def claims_to_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.pending_rescoring(current_claim_states(spark, data_dir), fraud_flags(spark, data_dir))


def fhir_fraud_extensions(spark: SparkSession, data_dir: str, base: str = FHIR_BASE) -> DataFrame:
    """Bulk export of the three fraud extensions per claim seen in the saves."""
    ids = claim_events(spark, data_dir).select("claim_id").distinct()
    return RV.fhir_extensions(ids, fraud_flags(spark, data_dir), base)
