"""Audit jobs over a data folder: rule history and backtest, upcoding, backlog, privacy, members, statistics, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.model.persistence import load_model, save_model
from claimlens.operators import auditing as AU
from claimlens.operators import statistics as ST
from claimlens.operators.exchange import claim_responses
from claimlens.operators.frequency import scored_claim_frequency
from claimlens.operators.members import DICTIONARY_SCHEMA, extend_dictionary, members_sharing_a_hash
from claimlens.operators.monitoring import active_version
from claimlens.operators.scoring import model_change_impact, score_claims
from claimlens.plans.inputs import claim_events, cleaned_table, feature_table, fraud_flags, raw_claims
from claimlens.plans.review import accepted_overrides, current_claim_states, fhir_fraud_extensions
from claimlens.plans.scoring import active_model_path, retrain_on_all_rows, run_registration, version_record
from claimlens.plans.training import saved_model, saved_statistics, train_variant
from claimlens.schemas import FULL_FEATURES, MODEL_VERSION_SCHEMA
from claimlens.session import unique_subdir, work_dir
from claimlens.sources.snapshots import latest_snapshot, write_snapshot


def rule_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules each claim broke and when."""
    return AU.rule_flag_history(claim_events(spark, data_dir))


def rule_quality(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How well each rule finds suspicious lines of past claims, and what the model alone would miss."""
    model, _ = saved_model(spark, data_dir, model_path)
    return AU.rule_backtest(feature_table(spark, data_dir), model)


def upcoding_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that bill dearer kinds of service than others for the same diagnoses."""
    return AU.provider_upcoding(cleaned_table(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flagged claims wait for a reviewer on each day, and since when."""
    return AU.review_backlog(fraud_flags(spark, data_dir), accepted_overrides(spark, data_dir))


def members_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members could be singled out in the cleaned claims."""
    return AU.reidentification_risk(cleaned_table(spark, data_dir))


def recent_claims_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim being scored, its member's claims of the last 90 days."""
    return scored_claim_frequency(current_claim_states(spark, data_dir), cleaned_table(spark, data_dir))


def scores_with_frequency(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Flag rows from a model that was trained with the 90-day count (the variant ``with_frequency``)."""
    model, statistics = saved_model(spark, data_dir, model_path, "with_frequency")
    return score_claims(current_claim_states(spark, data_dir), model, statistics, more=recent_claims_per_member(spark, data_dir))


def run_member_dictionary(spark: SparkSession, data_dir: str, table_root: str, salt: str | None = None) -> DataFrame:
    """Add the members of the export, then those of the claim saves, to the dictionary under ``table_root``.

    Each step is written as a new snapshot. Members that have a number keep it.
    """
    sources = {"export": raw_claims(spark, data_dir).select(F.col("membership_no").alias("member_no")),
               "events": claim_events(spark, data_dir).select("member_no")}
    for source, numbers in sources.items():
        known = latest_snapshot(spark, table_root, DICTIONARY_SCHEMA)
        known = spark.createDataFrame([], DICTIONARY_SCHEMA) if known is None else known
        write_snapshot(extend_dictionary(known, numbers, source, salt), table_root)
    return latest_snapshot(spark, table_root, DICTIONARY_SCHEMA)


def numbered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new dictionary of all members, in a folder of its own; shared hashes are written beside it."""
    root = unique_subdir(work_dir(spark), "members")
    dictionary = run_member_dictionary(spark, data_dir, f"{root}/dictionary")
    members_sharing_a_hash(dictionary).write.parquet(f"{root}/shared-hashes")
    return dictionary


def refresh_statistics(spark: SparkSession, cleaned_export: DataFrame, table_root: str) -> DataFrame:
    """Merge a new export into the statistics saved under ``table_root``; returns the new snapshot."""
    new, saved = ST.export_statistics(cleaned_export), latest_snapshot(spark, table_root)
    return spark.read.parquet(write_snapshot(new if saved is None else ST.merge_statistics(saved, new), table_root))


def compare_with_active(spark: SparkSession, data_dir: str, registry_root: str, candidate_path: str) -> DataFrame:
    """Each current claim's score and risk level under the registry's active model and a saved candidate.

    Reads models and registry only; a model whose features are not those of scoring is refused.
    """
    version = active_version(latest_snapshot(spark, registry_root, MODEL_VERSION_SCHEMA)).first()["version"]
    active, candidate = (load_model(spark, path, FULL_FEATURES) for path in (active_model_path(spark, registry_root), candidate_path))
    rows = model_change_impact(current_claim_states(spark, data_dir), active, candidate, saved_statistics(spark, data_dir))
    return rows.select("claim_id", F.lit(version).alias("active_version"), "is_rule_flagged", "active_score", "candidate_score",
                       "active_level", "candidate_level")


def impact_of_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would change if a model retrained on all rows replaced the evaluated one."""
    root, trained = unique_subdir(work_dir(spark), "impact"), train_variant(spark, data_dir, "full")
    run_registration(spark, data_dir, f"{root}/registry", version_record(spark, "full", trained.model_path, trained.report))
    candidate, _ = retrain_on_all_rows(spark, data_dir)
    return compare_with_active(spark, data_dir, f"{root}/registry", save_model(spark, candidate, f"{root}/candidate"))


def exported_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim's adjudication as a ClaimResponse resource."""
    return claim_responses(current_claim_states(spark, data_dir), fhir_fraud_extensions(spark, data_dir))


def run_response_export(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the ClaimResponse resources as text, one JSON object per line."""
    exported_responses(spark, data_dir).select("resource").write.text(out_path)
