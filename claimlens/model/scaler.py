"""Standard scaler: training means and population standard deviations, zero variance as 1.

MLlib's StandardScaler uses the sample deviation and does not centre by default, so the
statistics are one aggregate here and the scaling is plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class ScalerModel:
    features: list[str]
    means: list[float]
    sds: list[float]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Scaled features as doubles, in model order, after the ``keep`` columns."""
        scaled = [((F.col(f).cast(T.DoubleType()) - F.lit(m)) / F.lit(s)).alias(f)
                  for f, m, s in zip(self.features, self.means, self.sds)]
        others = [c for c in df.columns if c not in self.features and c in keep]
        return df.select(*others, *scaled)

    def to_rows(self) -> list[tuple]:
        return [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.sds))]

    @staticmethod
    def from_rows(rows) -> "ScalerModel":
        rows = sorted(rows, key=lambda r: r[0])
        return ScalerModel([r[1] for r in rows], [float(r[2]) for r in rows], [float(r[3]) for r in rows])


def scaler_aggregates(features: Sequence[str]) -> list:
    """The aggregate columns ``fit_standard_scaler`` needs, to combine with other statistics."""
    return [agg for i, f in enumerate(features) for agg in (
        F.avg(F.col(f).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}"))]


def scaler_from_row(row, features: Sequence[str]) -> ScalerModel:
    feats = list(features)
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(feats))]
    sds = []
    for i in range(len(feats)):
        sd = row[f"s{i}"]
        sds.append(1.0 if sd is None or sd == 0 else float(sd))
    return ScalerModel(feats, means, sds)


def fit_standard_scaler(train: DataFrame, features: Sequence[str]) -> ScalerModel:
    """Means and population standard deviations of the training rows (an sd of 0 counts as 1)."""
    return scaler_from_row(train.agg(*scaler_aggregates(features)).first(), features)
