"""Jobs that follow audits over time, over the claims, the flags, the reviews and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import monitoring as M
from claimlens.operators import review as RV
from claimlens.operators.linkage import altered_resubmissions
from claimlens.operators.scoring import score_claims
from claimlens.plans.inputs import (
    cleaned_table,
    feature_table,
    fraud_flags,
    model_versions,
    raw_claims,
    table_path,
)
from claimlens.plans.review import accepted_overrides, current_claim_states
from claimlens.plans.scoring import new_claim_features
from claimlens.plans.training import saved_model
from claimlens.session import work_dir
from claimlens.sources.claims import read_table
from claimlens.sources.snapshots import write_snapshot


def provider_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that overbill for months on end."""
    return M.overbilling_streaks(cleaned_table(spark, data_dir))


def resubmitted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims sent again under another claim number with one detail changed."""
    return altered_resubmissions(cleaned_table(spark, data_dir))


def repeated_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with several claims for one service day."""
    return M.same_day_claims(cleaned_table(spark, data_dir))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often reviewers confirm what each rule and the model flagged."""
    return M.signal_review_outcomes(accepted_overrides(spark, data_dir), fraud_flags(spark, data_dir))


def changed_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose risk level changed since the earlier snapshot of the flag table."""
    return M.flag_table_changes(read_table(spark, table_path(data_dir, "earlier_flags")), fraud_flags(spark, data_dir))


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model version that scoring jobs should load."""
    return M.active_version(model_versions(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning removed, and the nulls it left."""
    return M.cleaning_counts(raw_claims(spark, data_dir), cleaned_table(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram data of every model feature, split by the proxy label."""
    return M.histograms_by_label(feature_table(spark, data_dir))


def flags_after_rescoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          run_at: str | None = None) -> DataFrame:
    """The flag table after scoring only the claims saved since their flag was set.

    ``run_at`` (a time as text, without zone) stamps the new flags; by default the time of the newest save.
    """
    states, flags = current_claim_states(spark, data_dir), fraud_flags(spark, data_dir)
    model, statistics = saved_model(spark, data_dir, model_path)
    pending = states.join(RV.pending_rescoring(states, flags).select("claim_id"), "claim_id", "left_semi")
    stamp = run_at or states.agg(F.max("updated_at").cast("string")).first()[0]
    updates = RV.flags_from_scores(score_claims(pending, model, statistics), F.lit(stamp))
    return RV.upsert_flags(flags, updates, check=False)


def run_rescoring(spark: SparkSession, data_dir: str, table_root: str, model_path: str | None = None) -> str:
    """Write the flag table after rescoring as a new snapshot; returns its folder."""
    return write_snapshot(flags_after_rescoring(spark, data_dir, model_path), table_root, lookup="claim_id")


def drift_of_new_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the claims now being scored have moved from those the model learned from."""
    return M.feature_drift(feature_table(spark, data_dir), new_claim_features(spark, data_dir))


def next_training_set(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the feature table with the reviewers' verdicts as a new snapshot, and return what was written."""
    rows = M.reviewed_training_rows(feature_table(spark, data_dir), accepted_overrides(spark, data_dir),
                                    new_claim_features(spark, data_dir))
    return spark.read.parquet(write_snapshot(rows, table_root or f"{work_dir(spark)}/training-set"))
