"""Teaching the isolation forest which claims reviewers reject.

A claim's score comes from the mean length of its paths through the trees. Each leaf gets a correction of its path
length from the verdicts on the claims that fell into it: shorter (more anomalous) where reviewers rejected more than
on average, longer where they approved more. Leaves with few verdicts move little, and those without stay.

Verdicts are counted per leaf with Spark; the counts are no larger than the forest. They are kept by fold, so a model
that never saw a claim's verdict is the sum over the other folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.model.forest import IsolationForestModel, decision_column, leaves
from claimlens.session import ship_code_by_value

FOLDS = 5
#: Longest correction of a path, and verdicts that a leaf needs for half of it.
STRENGTH, CAUTION = 6.0, 5.0


def _scaled(model: IsolationForestModel):
    return [(F.col(f).cast("double") - F.lit(m)) / F.lit(s)
            for f, m, s in zip(model.scaler.features, model.scaler.means, model.scaler.sds)]


def verdict_counts(model: IsolationForestModel, reviewed: DataFrame) -> np.ndarray:
    """Verdicts and rejections per fold and leaf, as an array of (2, folds, nodes); ``reviewed`` has fold and label."""
    ship_code_by_value()
    shared = reviewed.sparkSession.sparkContext.broadcast(model.arrays())
    columns = [c.alias(f"x{k}") for k, c in enumerate(_scaled(model))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = leaves(batch.drop(columns=["fold", "label"]).to_numpy(float), shared.value)
            fold, label = (np.repeat(batch[c].to_numpy(), reached.shape[1]) for c in ("fold", "label"))
            rows = pd.DataFrame({"fold": fold, "leaf": reached.ravel(), "n": 1, "rejected": label})
            yield rows.groupby(["fold", "leaf"], as_index=False).sum()

    counted = (reviewed.select("fold", "label", *columns).mapInPandas(count, "fold int, leaf long, n long, rejected long")
               .groupBy("fold", "leaf").agg(F.sum("n").alias("n"), F.sum("rejected").alias("rejected")).toPandas())
    out = np.zeros((2, FOLDS, len(model.nodes)))
    out[:, counted["fold"], counted["leaf"]] = counted[["n", "rejected"]].to_numpy().T
    return out


def taught(model: IsolationForestModel, counts: np.ndarray) -> IsolationForestModel:
    """The model with its leaves corrected by verdicts (2, nodes); without any, the same scores."""
    n, rejected = counts
    share = rejected.sum() / n.sum() if n.sum() else 0.0
    return replace(model, corrections=-STRENGTH * (rejected - share * n) / (n + CAUTION), _arrays=None)


def learn_from_verdicts(model: IsolationForestModel, reviewed: DataFrame) -> tuple[IsolationForestModel, DataFrame]:
    """The model taught by all verdicts, and every reviewed claim's score before and after.

    ``reviewed`` has claim_id, the model's features and label (1 rejected, 0 approved). ``score_after`` comes from a
    model that learned from other claims' verdicts only: those outside the claim's fold.
    """
    rows = reviewed.withColumn("fold", F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int"))
    counts = verdict_counts(model, rows)
    every = counts.sum(axis=1)
    scores = [rows.filter(F.col("fold") == fold).select(
        "claim_id", F.col("label").alias("verdict"), decision_column(model, _scaled(model)).alias("score_before"),
        decision_column(taught(model, every - counts[:, fold]), _scaled(model)).alias("score_after")) for fold in range(FOLDS)]
    return taught(model, every), reduce(DataFrame.unionByName, scores)
