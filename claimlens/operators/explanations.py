"""Why the anomaly model flagged a claim: how far each feature pushed its score, and how unusual its value is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.model.forest import IsolationForestModel, decision_column
from claimlens.session import stored


def _values(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """One row per feature of each row: feature, value (6 decimals)."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features]
    return rows.select(*keep, F.explode(F.array(*pairs)).alias("v")).select(*keep, "v.*")


def training_places(training: DataFrame, asked: DataFrame, features: Sequence[str]) -> DataFrame:
    """Where values stand among the training rows: feature, value, n, below, total.

    Holds all training values and those of ``asked`` (feature, value). Equal values are counted first; the counts are cut
    into ranges, each added up on its own and moved by the totals of the ranges before it, so no task holds a
    whole feature.
    """
    counts = _values(training, features).filter("value is not null").withColumn("n", F.lit(1)).unionByName(
        asked.select("feature", "value", F.lit(0).alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    # Written, since a range's number is only fixed once the ranges are.
    ranged = stored(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "value-places")
    whole = Window.partitionBy("feature")
    totals = ranged.groupBy("feature", "range").agg(F.sum("n").alias("in_range")).select(
        "feature", "range", F.sum("in_range").over(whole).alias("total"),
        (F.sum("in_range").over(whole.orderBy("range")) - F.col("in_range")).alias("before"))
    upto = Window.partitionBy("feature", "range").orderBy("value")
    return ranged.join(F.broadcast(totals), ["feature", "range"]).select(  # one row per range and feature
        "feature", "value", "n", (F.col("before") + F.sum("n").over(upto) - F.col("n")).alias("below"), "total")


def medians_of(places: DataFrame) -> DataFrame:
    """Exact medians from ``training_places``: feature, median."""
    def holds(rank):
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("n"))
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    return places.groupBy("feature").agg(
        ((F.max(F.when(holds(low), F.col("value"))) + F.max(F.when(holds(high), F.col("value")))) / 2).alias("median"))


def explain_model_flags(scores: DataFrame, claim_features: DataFrame, training: DataFrame,
                        model: IsolationForestModel) -> DataFrame:
    """One row per feature of each claim that only the model flagged.

    ``push`` is what the score would gain if the feature alone had the median of the training rows: above 0, the
    feature makes the claim look more anomalous. ``share_below`` is the share of training rows with a lower value.
    """
    features = model.features
    flagged = stored(scores.filter("is_ml_anomaly and not is_rule_flagged").select("claim_id", "anomaly_score")
                     .join(claim_features.select("claim_id", *features), "claim_id"), "model-flags")
    values = _values(flagged, features, "claim_id", "anomaly_score", *features)
    places = stored(training_places(training, values.select("feature", "value").distinct(), features), "training-places")
    medians = {r["feature"]: r["median"] for r in medians_of(places).collect()}  # one number per feature
    median = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(medians.get(f)).cast("double"))])[F.col("feature")]
    scaler = model.scaler
    changed = [(F.when(F.col("feature") == f, median).otherwise(F.col(f).cast("double")) - F.lit(m)) / F.lit(s)
               for f, m, s in zip(scaler.features, scaler.means, scaler.sds)]
    pushed = values.select("claim_id", "feature", "value", median.alias("training_median"),
                           (decision_column(model, changed) - F.col("anomaly_score")).alias("push"))
    share = places.select("feature", "value", F.try_divide("below", "total").alias("share_below"))
    order = Window.partitionBy("claim_id").orderBy(F.desc("push"), "feature")
    return pushed.join(share, ["feature", "value"], "left").select(
        "claim_id", "feature", "value", "training_median", "share_below", "push", F.row_number().over(order).alias("feature_rank"))
