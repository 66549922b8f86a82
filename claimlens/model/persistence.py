"""Saving and loading a trained model: scaler, forest and feature order as one folder.

Layout under the model folder: ``nodes/`` (Parquet node table), ``scaler/`` (Parquet, one row
per feature in model order), ``meta/`` (one-row JSON with the feature order, psi, offset,
contamination, trees and seed) and, when given, ``stats/<name>/`` tables saved with it (the
training group statistics used for scoring). A model that learned from verdicts also has
``corrections/``. Everything is written through Spark, so the
folder may live on any shared file system.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimlens.model.forest import NODE_SCHEMA, IsolationForestModel, node_rows
from claimlens.model.scaler import ScalerModel
from claimlens.sources.snapshots import path_exists

SCALER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()), T.StructField("sd", T.DoubleType())])

CORRECTION_SCHEMA = "position int, correction double"


def save_model(spark: SparkSession, model: IsolationForestModel, path: str,
               stats: dict[str, DataFrame] | None = None) -> str:
    base = path.rstrip("/")
    spark.createDataFrame(node_rows(model.nodes), NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/nodes")
    if model.scaler is not None:
        spark.createDataFrame(model.scaler.to_rows(), SCALER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/scaler")
    if model.corrections is not None:
        rows = [(k, float(v)) for k, v in enumerate(model.corrections)]
        spark.createDataFrame(rows, CORRECTION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/corrections")
    meta = {"features": model.features, "psi": model.psi, "n_trees": model.n_trees, "seed": model.seed,
            "contamination": model.contamination, "offset": model.offset}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{base}/meta")
    for name, df in (stats or {}).items():
        df.write.mode("overwrite").parquet(f"{base}/stats/{name}")
    return base


def load_model(spark: SparkSession, path: str, expected_features: list[str] | None = None) -> IsolationForestModel:
    """Load a saved model; fails when its feature count differs from ``expected_features``."""
    base = path.rstrip("/")
    meta = json.loads(spark.read.text(f"{base}/meta").first()[0])
    features = meta["features"]
    if expected_features is not None and len(expected_features) != len(features):
        raise ValueError(f"model expects {len(features)} features, got {len(expected_features)}")
    if expected_features is not None and list(expected_features) != list(features):
        raise ValueError(f"model feature order {features} differs from {list(expected_features)}")
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{base}/nodes").toPandas()
    scaler = None
    if path_exists(spark, f"{base}/scaler"):
        scaler = ScalerModel.from_rows([tuple(r) for r in spark.read.parquet(f"{base}/scaler").collect()])
    if scaler is not None and len(scaler.features) != len(features):
        raise ValueError("scaler and forest disagree on the feature count")
    corrections = None
    if path_exists(spark, f"{base}/corrections"):
        stored = spark.read.schema(CORRECTION_SCHEMA).parquet(f"{base}/corrections").toPandas()
        corrections = stored.sort_values("position")["correction"].to_numpy()
    return IsolationForestModel(features, nodes, int(meta["psi"]), int(meta["n_trees"]), int(meta["seed"]),
                                float(meta["contamination"]), meta["offset"], scaler, corrections=corrections)


def load_stats(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/stats/{name}")
