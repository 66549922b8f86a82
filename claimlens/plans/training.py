"""Training and evaluation jobs for the anomaly model.

``train_and_evaluate`` splits the feature table once (stratified, seeded), scales with the
training rows' statistics, fits the forest on the scaled training features only, scores the
test rows once and derives every metric from that one scoring. Trained models are saved under
the session's work folder and reused by later jobs of the same run instead of being refitted.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.model.forest import (
    IsolationForestModel,
    decision_column,
    fit_isolation_forest,
    nodes_frame,
)
from claimlens.model.importance import permutation_importance
from claimlens.model.metrics import (
    binary_metrics,
    bround_value,
    classification_report,
    confusion_counts,
    confusion_matrix,
    estimate_contamination,
    metrics_from_counts,
    roc_auc,
    roc_auc_value,
)
from claimlens.model.persistence import load_model, load_stats, save_model
from claimlens.model.scaler import fit_standard_scaler, scaler_aggregates, scaler_from_row
from claimlens.model.split import null_marked, split_by_hashes, split_hashes
from claimlens.operators.features import benefit_benchmarks
from claimlens.operators.frequency import with_claim_frequency
from claimlens.plans.inputs import BUILDING, feature_table, input_version, stored_once
from claimlens.schemas import CLEAN_COLUMNS, FEATURE_SETS, FEATURE_TABLE_SCHEMA, FULL_FEATURES, LABEL
from claimlens.session import stored, work_dir
from claimlens.sources.claims import read_stage

KEY_COLUMNS = CLEAN_COLUMNS

REPORT_SCHEMA = T.StructType([
    T.StructField("variant", T.StringType()), T.StructField("n_features", T.IntegerType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("contamination", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()), T.StructField("tn", T.LongType()),
    T.StructField("fp", T.LongType()), T.StructField("fn", T.LongType()), T.StructField("tp", T.LongType()),
    T.StructField("importances", T.MapType(T.StringType(), T.DoubleType())),
])


@dataclass
class TrainedVariant:
    variant: str
    model: IsolationForestModel
    report: dict
    importances: list[dict]
    model_path: str


_TRAINED: dict[tuple, TrainedVariant] = {}


def with_row_hashes(df: DataFrame) -> DataFrame:
    """Two compact row keys that stand in for the wide cleaned columns in every later shuffle."""
    keys = null_marked(KEY_COLUMNS)
    return df.withColumn("_rk", F.xxhash64(*keys)).withColumn("_rk2", F.hash(*keys))


def split_feature_table(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The feature table with ``split`` set (the split is computed once per run)."""
    return stored_once(spark, data_dir, f"split-{test_size}-{seed}",
                       lambda: split_features(feature_table(spark, data_dir), test_size, seed))


def split_features(full: DataFrame, test_size: float = 0.2, seed: int = 42, features=FULL_FEATURES) -> DataFrame:
    """Features, label, ``split`` and compact row keys of a full feature table."""
    # The wide rows are read once, for their hashes; the split reads the narrow rows several times.
    hashed = with_row_hashes(full).withColumns(split_hashes(KEY_COLUMNS, seed))
    narrow = stored(hashed.select(*features, LABEL, "_rk", "_rk2", "_h", "_h2"), "hashed-features")
    split = split_by_hashes(narrow, LABEL, ["_rk", "_rk2"], test_size)
    return split.select(*features, LABEL, "split", "_rk", "_rk2")


def _model_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/models/{digest}/{name}"


def fit_variant(split: DataFrame, variant: str, seed: int = 42, n_trees: int = 200) -> tuple:
    """Scaler, contamination and forest fitted on the training rows of ``split``."""
    feats = FEATURE_SETS[variant]
    keys = ["_rk", "_rk2"]
    train = split.filter(F.col("split") == "train")
    # Scaler statistics, label rate and row count in one pass over the training rows.
    row = train.agg(*scaler_aggregates(feats), F.avg(F.col(LABEL).cast("double")).alias("_label_mean"),
                    F.count(F.lit(1)).alias("_rows")).first()
    scaler = scaler_from_row(row, feats)
    contamination = contamination_value(row["_label_mean"])
    train_scaled = scaler.transform(train, keep=keys + [LABEL])
    model = fit_isolation_forest(train_scaled, feats, contamination, n_trees, 256, seed, key_cols=keys,
                                 n_rows=int(row["_rows"]))
    model.scaler = scaler
    model.n_train = int(row["_rows"])
    return model, train, keys


def contamination_value(label_mean: float | None, digits: int = 3, low: float = 0.01, high: float = 0.5) -> float:
    """Label mean rounded half-even, clamped to [low, high] (as ``estimate_contamination``)."""
    value = bround_value(label_mean or 0.0, digits)
    return min(max(value, low), high)


def train_variant(spark: SparkSession, data_dir: str, variant: str = "full", seed: int = 42,
                  n_trees: int = 200, test_size: float = 0.2, repeats: int = 5) -> TrainedVariant:
    """Fit and evaluate one feature set; cached per run."""
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir), variant, seed, n_trees, test_size,
           repeats)
    with BUILDING:
        if key not in _TRAINED:
            _TRAINED[key] = _trained_variant(spark, data_dir, variant, seed, n_trees, test_size, repeats)
        return _TRAINED[key]


def _trained_variant(spark: SparkSession, data_dir: str, variant: str, seed: int, n_trees: int, test_size: float,
                     repeats: int) -> TrainedVariant:
    model, report, importances = evaluate_variant(split_feature_table(spark, data_dir, test_size, seed), variant, seed,
                                                  n_trees, repeats)
    path = save_model(spark, model, _model_folder(spark, data_dir, variant), stats=saved_statistics(spark, data_dir))
    return TrainedVariant(variant, model, report, importances, path)


def evaluate_variant(split: DataFrame, variant: str, seed: int = 42, n_trees: int = 200, repeats: int = 5) -> tuple:
    """Fit one feature set on the training rows of ``split`` and measure it on the others: model, report, importances."""
    model, train, keys = fit_variant(split, variant, seed, n_trees)
    feats = model.features
    test_scaled = model.scaler.transform(split.filter(F.col("split") == "test"), keep=keys + [LABEL]).persist()
    scored = (test_scaled.withColumn("decision", decision_column(model, [F.col(f) for f in feats]))
                         .withColumn("pred", (F.col("decision") < 0).cast("int"))
                         .withColumn("suspicion", -F.col("decision"))
                         .persist())
    counts = confusion_counts(scored, LABEL, "pred").first()
    precision, recall, f1 = metrics_from_counts(counts["tp"], counts["fp"], counts["fn"])
    auc, _, _ = roc_auc_value(scored, LABEL, "suspicion")
    baseline = {"rows": counts["tn"] + counts["fp"] + counts["fn"] + counts["tp"], "tp": counts["tp"],
                "fp": counts["fp"], "fn": counts["fn"]}
    importances = [r.asDict() for r in permutation_importance(model, test_scaled, LABEL, keys, repeats, seed,
                                                               baseline=baseline).collect()]
    n_test = int(counts["tn"] + counts["fp"] + counts["fn"] + counts["tp"])
    report = {
        "variant": variant, "n_features": len(feats), "n_train": model.n_train, "n_test": n_test,
        "contamination": model.contamination, "precision": precision,
        "recall": recall, "f1": f1, "roc_auc": bround_value(auc, 4),
        "tn": int(counts["tn"]), "fp": int(counts["fp"]), "fn": int(counts["fn"]), "tp": int(counts["tp"]),
        "importances": {r["feature"]: float(r["importance"]) for r in importances},
    }
    scored.unpersist()
    test_scaled.unpersist()
    return model, report, importances


def provider_statistics(full: DataFrame) -> DataFrame:
    """Mean inflation ratio and line count of each provider."""
    return (full.filter(F.col("provider_name").isNotNull()).groupBy("provider_name")
                .agg(F.avg("invoice_inflation_ratio").alias("provider_avg_inflation"),
                     F.count("hash_claim_no").cast(T.LongType()).alias("provider_claim_count")))


def member_statistics(full: DataFrame) -> DataFrame:
    """Line count of each member."""
    return (full.groupBy("hash_membership_no")
                .agg(F.count("hash_claim_no").cast(T.LongType()).alias("member_claim_count")))


#: How each group statistic is taken. Medians read the claims several times, so a table is made only where it is used.
STATISTICS = {"provider": provider_statistics, "member": member_statistics, "benefit": benefit_benchmarks}


def saved_statistics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Training group statistics of the claim export, written once per run."""
    return {name: stored_once(spark, data_dir, f"statistics-{name}",
                              lambda statistic=statistic: statistic(feature_table(spark, data_dir)))
            for name, statistic in STATISTICS.items()}


def training_statistics(full: DataFrame) -> dict[str, DataFrame]:
    """Group statistics of the training claims, saved with the model for scoring new claims."""
    return {name: statistic(full) for name, statistic in STATISTICS.items()}


def report_frame(spark: SparkSession, reports: list[dict]) -> DataFrame:
    rows = [tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for the full nine-feature model: split sizes, metrics, confusion counts, importances."""
    return report_frame(spark, [train_variant(spark, data_dir, "full").report])


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full against conservative feature set on the same split, to expose label leakage."""
    return report_frame(spark, [train_variant(spark, data_dir, v).report for v in ("full", "conservative")])


def write_report(spark: SparkSession, reports: list[dict], path: str) -> None:
    """Evaluation report as JSON (one object per variant)."""
    spark.createDataFrame([(json.dumps(r),) for r in reports], "value string").coalesce(1).write.mode("overwrite").text(path)


def run_training(spark: SparkSession, data_dir: str, out_dir: str, variants=("full", "conservative")) -> list[dict]:
    """Train each variant, save one model per variant and write one report holding all."""
    reports = []
    for v in variants:
        trained = train_variant(spark, data_dir, v)
        save_model(spark, trained.model, f"{out_dir.rstrip('/')}/model_{v}", stats=saved_statistics(spark, data_dir))
        reports.append(trained.report)
    write_report(spark, reports, f"{out_dir.rstrip('/')}/evaluation_report")
    return reports


def run_training_on_features(spark: SparkSession, features_dir: str, out_dir: str,
                             variants=("full", "conservative"), fmt: str = "parquet") -> list[dict]:
    """Train on the tables that feature engineering wrote to ``features_dir``; outputs as those of ``run_training``.

    The variant ``with_frequency`` also learns from how many claims the member filed in the 90 days up to a line.
    """
    full = read_stage(spark, f"{features_dir.rstrip('/')}/full", FEATURE_TABLE_SCHEMA, fmt)
    features = FULL_FEATURES
    if "with_frequency" in variants:
        full, features = stored(with_claim_frequency(full), "features"), FEATURE_SETS["with_frequency"]
    split = stored(split_features(full, features=features), "split")
    statistics, reports = training_statistics(full), []
    for variant in variants:
        model, report, _ = evaluate_variant(split, variant)
        save_model(spark, model, f"{out_dir.rstrip('/')}/model_{variant}", stats=statistics)
        reports.append(report)
    write_report(spark, reports, f"{out_dir.rstrip('/')}/evaluation_report")
    return reports


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their train/test assignment."""
    return split_feature_table(spark, data_dir).select(*FULL_FEATURES, LABEL, "split")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature rows standardised with their own means and population deviations."""
    full = feature_table(spark, data_dir)
    scaler = fit_standard_scaler(full, FULL_FEATURES)
    return scaler.transform(full, keep=[LABEL]).select(*FULL_FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def contamination_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_contamination(feature_table(spark, data_dir), LABEL)


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the full model's 200 trees, with the decision offset."""
    return nodes_frame(spark, train_variant(spark, data_dir, "full").model)


def scored_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the full model: higher is more normal, below 0 anomalous."""
    model = train_variant(spark, data_dir, "full").model
    full = feature_table(spark, data_dir)
    scaled = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s))
              for f, m, s in zip(model.scaler.features, model.scaler.means, model.scaler.sds)]
    return full.select(*FULL_FEATURES, decision_column(model, scaled).alias("anomaly_score"))


def predicted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scored_feature_rows(spark, data_dir).select("anomaly_score")
    pred = F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast(T.IntegerType())
    return scores.select("anomaly_score", pred.alias("prediction"),
                         F.when(pred == -1, 1).otherwise(0).cast(T.IntegerType()).alias("is_anomaly"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = train_variant(spark, data_dir, "full").importances
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                           T.StructField("importance_std", T.DoubleType()), T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame([(r["feature"], r["importance"], r["importance_std"], r["rank"]) for r in rows], schema)


def adjustment_flag_confusion(spark: SparkSession, data_dir: str, label: str = LABEL,
                              pred: str = "had_pre_audit_adjustment") -> DataFrame:
    """Confusion counts and matrix of a 0/1 column of the full feature table against the label."""
    return confusion_matrix(feature_table(spark, data_dir), label, pred)


def adjustment_flag_metrics(spark: SparkSession, data_dir: str, label: str = LABEL,
                            pred: str = "had_pre_audit_adjustment") -> DataFrame:
    """Precision, recall and F1 (half-even, 4 places) of a 0/1 column against the label."""
    return binary_metrics(feature_table(spark, data_dir), label, pred)


def adjustment_flag_report(spark: SparkSession, data_dir: str, label: str = LABEL,
                           pred: str = "had_pre_audit_adjustment") -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of a 0/1 column."""
    return classification_report(feature_table(spark, data_dir), label, pred)


def inflation_ratio_auc(spark: SparkSession, data_dir: str, label: str = LABEL,
                        score: str = "invoice_inflation_ratio") -> DataFrame:
    """Area under the ROC curve of a score column against the label (ties count half)."""
    return roc_auc(feature_table(spark, data_dir), label, score)


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None, variant: str = "full") -> tuple:
    """The model and group statistics saved under ``model_path``, by default those of this run's full model."""
    path = model_path or train_variant(spark, data_dir, "full").model_path
    return load_model(spark, path, FEATURE_SETS[variant]), {name: load_stats(spark, path, name) for name in STATISTICS}
