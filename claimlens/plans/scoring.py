"""Scoring jobs: features of new claims, rules as data, flag rows, upserts and retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.model.forest import decision_column, fit_isolation_forest
from claimlens.model.persistence import save_model
from claimlens.model.scaler import fit_standard_scaler
from claimlens.operators import review as RV
from claimlens.operators import scoring as SC
from claimlens.plans.inputs import feature_table, fraud_flags, model_versions, rule_settings
from claimlens.plans.review import current_claim_states
from claimlens.plans.training import _model_folder, saved_model, saved_statistics, train_variant, with_row_hashes
from claimlens.schemas import FULL_FEATURES, MODEL_VERSION_SCHEMA
from claimlens.session import unique_subdir, work_dir
from claimlens.sources.snapshots import latest_snapshot, write_snapshot


def new_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model features of each claim's latest save, from the training statistics."""
    feats = SC.scoring_features(current_claim_states(spark, data_dir), saved_statistics(spark, data_dir))
    return feats.select(*SC.SCORING_COLUMNS)


def configured_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled rules of rule_settings over every claim's scoring features."""
    result, _ = configured_rules_with_errors(spark, data_dir)
    return result


def configured_rules_with_errors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[dict]]:
    settings = [r.asDict() for r in rule_settings(spark, data_dir).collect()]
    fields = SC.scoring_features(current_claim_states(spark, data_dir), saved_statistics(spark, data_dir))
    return SC.apply_rule_config(fields, settings)


def claim_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """One flag row per claim from its latest save: rules, the saved model's score and risk level."""
    model, statistics = saved_model(spark, data_dir, model_path)
    return SC.score_claims(current_claim_states(spark, data_dir), model, statistics)


def merged_flags(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 run_time: dt.datetime | None = None) -> DataFrame:
    """fraud_flags with every scored claim's new flag merged in (first creation time kept).

    New values are stamped with ``run_time`` (UTC, without zone), by default the present time.
    """
    stamp = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # As text, the time is not shifted when the driver's clock and the session use different zones.
    updates = RV.flags_from_scores(claim_scores(spark, data_dir, model_path),
                                   F.lit(stamp.isoformat(sep=" ")).cast(T.TimestampNTZType()))
    return RV.upsert_flags(fraud_flags(spark, data_dir), updates)


def run_upsert_flags(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Write the merged flag table as a new snapshot; returns its folder."""
    return write_snapshot(merged_flags(spark, data_dir), table_root, lookup="claim_id")


def retrain_on_all_rows(spark: SparkSession, data_dir: str, contamination: float = 0.08,
                        n_trees: int = 200, seed: int = 42):
    """Refit scaler and forest on every feature row (nulls as 0)."""
    full = feature_table(spark, data_dir).fillna(0, subset=FULL_FEATURES)
    full = with_row_hashes(full).select(*FULL_FEATURES, "_rk", "_rk2")
    keys = ["_rk", "_rk2"]
    scaler = fit_standard_scaler(full, FULL_FEATURES)
    scaled = scaler.transform(full, keep=keys)
    model = fit_isolation_forest(scaled, FULL_FEATURES, contamination, n_trees, 256, seed, key_cols=keys)
    model.scaler = scaler
    return model, scaled


def retrain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at contamination 0.08, save and register it; report rows, feedback and flagged share."""
    from claimlens.plans.review import false_alarms

    model, scaled = retrain_on_all_rows(spark, data_dir)
    path = save_model(spark, model, _model_folder(spark, data_dir, "retrained"), stats=saved_statistics(spark, data_dir))
    flagged = scaled.select((decision_column(model, [F.col(f) for f in FULL_FEATURES]) < 0).alias("_a")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_a").alias("k")).first()
    feedback = false_alarms(spark, data_dir).count()
    run_registration(spark, data_dir, _model_folder(spark, data_dir, "registry"), version_record(spark, "retrained", path, None))
    schema = T.StructType([T.StructField("n_rows", T.LongType()), T.StructField("n_features", T.IntegerType()),
                           T.StructField("contamination", T.DoubleType()),
                           T.StructField("feedback_count", T.LongType()),
                           T.StructField("flagged_share", T.DoubleType())])
    n, k = int(flagged["n"]), int(flagged["k"])
    return spark.createDataFrame([(n, len(FULL_FEATURES), 0.08, int(feedback), k / n if n else None)], schema)


def version_record(spark: SparkSession, version: str, path: str, report: dict | None) -> DataFrame:
    metrics = (report or {})
    row = (version, f"{path}/nodes", f"{path}/scaler", metrics.get("precision"), metrics.get("recall"),
           metrics.get("f1"), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    schema = T.StructType([f for f in MODEL_VERSION_SCHEMA.fields if f.name != "is_active"])
    return spark.createDataFrame([row], schema)


def register_model_version(versions: DataFrame, new: DataFrame) -> DataFrame:
    """Every version deactivated, plus the new record as the only active version."""
    old = versions.select(*[c.name for c in MODEL_VERSION_SCHEMA.fields if c.name != "is_active"],
                          F.lit(False).alias("is_active"))
    return old.unionByName(new.withColumn("is_active", F.lit(True)))


def run_registration(spark: SparkSession, data_dir: str, registry_root: str, new: DataFrame) -> DataFrame:
    """Write the registry with ``new`` as its active version as a new snapshot, and return it.

    Builds on the newest snapshot under ``registry_root``; the first one on the data folder's model_versions.
    """
    known = latest_snapshot(spark, registry_root, MODEL_VERSION_SCHEMA)
    versions = register_model_version(model_versions(spark, data_dir) if known is None else known, new)
    return spark.read.schema(MODEL_VERSION_SCHEMA).parquet(write_snapshot(versions, registry_root))


def active_model_path(spark: SparkSession, registry_root: str) -> str:
    """Folder of the model that the registry marks as active, for ``model_path`` of the scoring jobs."""
    known = latest_snapshot(spark, registry_root, MODEL_VERSION_SCHEMA)
    active = None if known is None else known.filter("is_active").first()
    if active is None:
        raise ValueError(f"no active model under {registry_root}")
    return active["model_file_path"].removesuffix("/nodes")


def run_scoring(spark: SparkSession, data_dir: str, registry_root: str, table_root: str) -> str:
    """Score the latest saves with the active model and write the merged flag table; returns its folder."""
    return write_snapshot(merged_flags(spark, data_dir, active_model_path(spark, registry_root)), table_root,
                          lookup="claim_id")


def registry_after_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version registry with the newly trained full model appended as the active version, in a registry of its own."""
    trained = train_variant(spark, data_dir, "full")
    return run_registration(spark, data_dir, unique_subdir(work_dir(spark), "registry"),
                            version_record(spark, "candidate", trained.model_path, trained.report))
