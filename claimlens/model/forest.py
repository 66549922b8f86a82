"""Distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting:
  * Each tree is grown from psi = min(256, n) training rows drawn without replacement from one
    pool: the trees * psi rows with the smallest seeded hashes (a distributed top-k), or all rows
    where there are fewer. The pool's size does not depend on the table's, and it is sent to the
    tasks that grow the trees in parallel.
  * A node picks a random feature that is not constant in its rows and a threshold uniform
    between that feature's minimum and maximum; rows below go left. The random stream of a tree
    is seeded by (seed, tree_id) and consumed in breadth-first order, so a tree depends only on
    its sample, never on partitioning.
  * The decision offset is the raw score at rank floor(contamination * n) among all training rows,
    computed exactly in Spark, so at most that share of them scores below it.

Scoring traverses all trees level by level in NumPy for each Arrow batch (a pandas UDF); the
node arrays (at most trees * (2 * psi - 1) nodes) are shipped once as a broadcast variable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.quantiles import values_at_ranks
from claimlens.model.scaler import ScalerModel
from claimlens.model.split import HASH_BITS, seeded_hash
from claimlens.session import ship_code_by_value, stored

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_size", T.LongType()),
])


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out = np.where(n == 2, 1.0, out)
    big = n > 2
    safe = np.where(big, n, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def grow_tree(rows: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Breadth-first isolation tree: (node_id, depth, feature_index, threshold, left, right, leaf_size)."""
    nodes: list[list] = []
    queue = [(np.arange(len(rows)), 0, 0)]
    nodes.append(None)
    head = 0
    while head < len(queue):
        idx, depth, node_id = queue[head]
        head += 1
        part = rows[idx]
        if len(idx) <= 1 or depth >= height_limit:
            nodes[node_id] = [node_id, depth, -1, None, -1, -1, len(idx)]
            continue
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            nodes[node_id] = [node_id, depth, -1, None, -1, -1, len(idx)]
            continue
        f = int(candidates[rng.integers(candidates.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = part[:, f] < thr
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, depth, f, thr, left_id, right_id, None]
        queue.append((idx[go_left], depth + 1, left_id))
        queue.append((idx[~go_left], depth + 1, right_id))
    return [tuple(n) for n in nodes]


def _grow_trees(pool: Broadcast, features: list[str], psi: int, seed: int, height_limit: int):
    def grow(tree_id: int) -> pd.DataFrame:
        rng = np.random.default_rng([seed, tree_id])
        rows = pool.value[rng.choice(len(pool.value), psi, replace=False)]
        out = grow_tree(rows, rng, height_limit)
        return pd.DataFrame({
            "tree_id": np.full(len(out), tree_id, dtype=np.int32),
            "node_id": [n[0] for n in out],
            "depth": [n[1] for n in out],
            "feature": [features[n[2]] if n[2] >= 0 else None for n in out],
            "threshold": [n[3] for n in out],
            "left_child": [n[4] if n[4] >= 0 else None for n in out],
            "right_child": [n[5] if n[5] >= 0 else None for n in out],
            "leaf_size": [n[6] for n in out],
        }).astype({"node_id": "int32", "depth": "int32", "left_child": "Int32", "right_child": "Int32",
                   "leaf_size": "Int64"})

    def grow_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree_id in batch["id"]:
                yield grow(int(tree_id))
    return grow_all


def sample_pool(train: DataFrame, features: Sequence[str], key_cols: Sequence[str], size: int,
                seed: int, n_rows: int) -> np.ndarray:
    """The feature rows with the ``size`` smallest seeded hashes (all rows when there are fewer).

    About twice as many hashes lie below a bound, so that tasks send few rows however many tasks there are.
    """
    feats = [F.col(f).cast("double").alias(f) for f in features]
    hashed = train.select(seeded_hash(seed, key_cols, "pool").alias("_h"), *feats)
    bound = 2 ** HASH_BITS * 2 * size // n_rows
    rows = hashed.filter(F.col("_h") < F.lit(bound)).orderBy("_h", *features).limit(size).collect()
    if len(rows) < min(size, n_rows):
        rows = hashed.orderBy("_h", *features).limit(size).collect()
    return np.array([tuple(r)[1:] for r in rows], dtype=float).reshape(-1, len(feats))


@dataclass
class IsolationForestModel:
    features: list[str]
    nodes: pd.DataFrame
    psi: int
    n_trees: int
    seed: int
    contamination: float
    offset: float | None = None
    scaler: ScalerModel | None = None
    n_train: int | None = None
    #: What reviewers' verdicts add to the path length of each node (by tree and node id), if they were learned.
    corrections: np.ndarray | None = None
    _arrays: tuple | None = field(default=None, repr=False)

    @property
    def height_limit(self) -> int:
        return int(math.ceil(math.log2(self.psi))) if self.psi > 1 else 0

    def arrays(self) -> tuple:
        """Flat node arrays for scoring: (feature index, threshold, left child, leaf value,
        tree roots, levels, c(psi)).

        Children of a node are stored next to each other, so the next node is
        ``left + (x >= threshold)``. A leaf points to itself with an infinite threshold, so
        rows that reached it stay there and every level is the same few array operations.
        """
        if self._arrays is None:
            nodes = self.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
            sizes = nodes.groupby("tree_id").size().sort_index()
            starts = np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]]).astype(np.int64)
            start_of = dict(zip(sizes.index.to_numpy(), starts))
            base = nodes["tree_id"].map(start_of).to_numpy(dtype=np.int64)
            index = {f: i for i, f in enumerate(self.features)}
            feat = nodes["feature"].map(lambda f: index.get(f, -1) if isinstance(f, str) else -1).to_numpy(np.int64)
            leaf = feat < 0
            thr = nodes["threshold"].astype(float).fillna(0.0).to_numpy()
            left = nodes["left_child"].astype("Int64").fillna(-1).to_numpy(np.int64)
            right = nodes["right_child"].astype("Int64").fillna(-1).to_numpy(np.int64)
            if not np.all(right[~leaf] == left[~leaf] + 1):
                raise ValueError("node table must store the two children of a node next to each other")
            own = np.arange(len(nodes), dtype=np.int64)
            left = np.where(leaf, own, left + base)
            thr = np.where(leaf, np.inf, thr)
            feat = np.where(leaf, 0, feat)
            leaf_size = nodes["leaf_size"].astype("Int64").fillna(0).to_numpy(np.int64)
            value = np.where(leaf, nodes["depth"].to_numpy(float) + average_path_length(leaf_size), 0.0)
            if self.corrections is not None:
                value = value + np.where(leaf, self.corrections, 0.0)
            self._arrays = (feat, thr, left, value, starts, int(nodes["depth"].max()),
                            float(average_path_length([self.psi])[0]))
        return self._arrays


def leaves(x: np.ndarray, arrays: tuple) -> np.ndarray:
    """The leaf that each row of ``x`` reaches in each tree, as numbers of nodes."""
    feat, thr, left, _, roots, levels, _ = arrays
    at = np.repeat(roots[None, :], len(x), axis=0)
    rows = np.arange(len(x))[:, None]
    for _ in range(levels):
        at = left[at] + (x[rows, feat[at]] >= thr[at])
    return at


def raw_scores(x: np.ndarray, arrays: tuple, chunk: int = 512) -> np.ndarray:
    """-2^(-mean path length / c(psi)) for each row of ``x`` (rows are processed in chunks
    so the per-level arrays stay small)."""
    feat, thr, left, value, roots, levels, c_psi = arrays
    n, d = x.shape
    out = np.empty(n)
    for lo in range(0, n, chunk):
        xs = np.ascontiguousarray(x[lo:lo + chunk])
        m = xs.shape[0]
        flat = xs.ravel()
        row_base = (np.arange(m, dtype=np.int64) * d)[:, None]
        idx = np.repeat(roots[None, :], m, axis=0)
        for _ in range(levels):
            fx = flat[row_base + feat[idx]]
            idx = left[idx] + (fx >= thr[idx])
        mean_path = value[idx].mean(axis=1)
        out[lo:lo + m] = -np.power(2.0, -mean_path / (c_psi if c_psi > 0 else 1.0))
    return out


def swapped_scores(x: np.ndarray, donors: np.ndarray, arrays: tuple, chunk: int = 256) -> np.ndarray:
    """Raw scores of each row of ``x`` with one feature taken from the same row of ``donors``, a column per feature.

    A changed row takes the path of the row itself down to the first node that tests the changed feature and where
    the donor goes the other way. Only the paths from there on are followed separately. Sums are taken in another
    order than in ``raw_scores``, so the last digits may differ.
    """
    feat, thr, left, value, roots, levels, c_psi = arrays
    (n, d), trees = x.shape, len(roots)
    out = np.empty((n, d))
    for lo in range(0, n, chunk):
        own, other = np.ascontiguousarray(x[lo:lo + chunk]), np.ascontiguousarray(donors[lo:lo + chunk])
        m = len(own)
        changed = np.repeat(own[:, None, :], d, axis=1)
        changed[:, np.arange(d), np.arange(d)] = other
        own, other, changed = own.ravel(), other.ravel(), changed.ravel()
        row_base = np.repeat(np.arange(m, dtype=np.int64) * d, trees)
        at = np.tile(roots, m)
        parted = np.zeros(m * trees * d, dtype=bool)
        # Per separate path: its node, where its changed row starts in ``changed``, and its place in ``at``.
        node = start = place = np.empty(0, dtype=np.int64)
        for _ in range(levels):
            node = left[node] + (changed[start + feat[node]] >= thr[node])
            cell, limit = row_base + feat[at], thr[at]
            right = own[cell] >= limit
            new = np.flatnonzero(right != (other[cell] >= limit))
            path = new * d + feat[at[new]]
            first = ~parted[path]
            new = new[first]
            parted[path[first]] = True
            at = left[at]
            node = np.concatenate([node, at[new] + ~right[new]])
            start = np.concatenate([start, cell[new] * d])
            place = np.concatenate([place, new])
            at += right
        paths = value[at]
        change = np.bincount(start // d, weights=value[node] - paths[place], minlength=m * d).reshape(m, d)
        mean_path = (paths.reshape(m, trees).sum(axis=1)[:, None] + change) / trees
        out[lo:lo + m] = -np.power(2.0, -mean_path / (c_psi if c_psi > 0 else 1.0))
    return out


def swapped_anomalies(x: np.ndarray, donors: np.ndarray, arrays: tuple, offset: float) -> np.ndarray:
    """Whether each changed row of ``swapped_scores`` is an anomaly; scores next to the offset are taken anew."""
    scores = swapped_scores(x, donors, arrays)
    rows, features = np.nonzero(np.abs(scores - offset) < 1e-9)
    close = x[rows]
    close[np.arange(len(rows)), features] = donors[rows, features]
    scores[rows, features] = raw_scores(close, arrays)
    return scores < offset


def raw_score_column(model: IsolationForestModel, cols: Sequence[Column]) -> Column:
    """A vectorised (Arrow) UDF column of raw scores over already-scaled feature columns."""
    ship_code_by_value()
    shared = SparkContext.getOrCreate().broadcast(model.arrays())

    @F.pandas_udf(T.DoubleType())
    def score(*series: pd.Series) -> pd.Series:
        x = np.column_stack([s.to_numpy(dtype=float) for s in series])
        return pd.Series(raw_scores(x, shared.value))

    return score(*cols)


def decision_column(model: IsolationForestModel, cols: Sequence[Column]) -> Column:
    """Decision score: raw score minus the offset; below 0 is an anomaly."""
    return raw_score_column(model, cols) - F.lit(model.offset)


def fit_isolation_forest(train: DataFrame, features: Sequence[str], contamination: float,
                         n_trees: int = 200, max_samples: int = 256, seed: int = 42,
                         key_cols: Sequence[str] | None = None, n_rows: int | None = None) -> IsolationForestModel:
    """Fit on the (already scaled) feature columns of ``train``; the label is never an input."""
    feats = list(features)
    keys = list(key_cols) if key_cols else list(train.columns)
    n = n_rows if n_rows is not None else train.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = min(max_samples, n)
    height_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    ship_code_by_value()
    spark = train.sparkSession
    pool = spark.sparkContext.broadcast(sample_pool(train, feats, keys, n_trees * psi, seed, n))
    parts = max(1, min(n_trees, spark.sparkContext.defaultParallelism * 2))
    node_pdf = spark.range(0, n_trees, 1, parts).mapInPandas(
        _grow_trees(pool, feats, psi, seed, height_limit), NODE_SCHEMA).toPandas()
    model = IsolationForestModel(feats, node_pdf, psi, n_trees, seed, contamination)
    # The selection reads the scores several times, the trees are traversed once.
    scored = stored(train.select(raw_score_column(model, [F.col(f).cast("double") for f in feats]).alias("raw")), "raw-scores")
    # Rows strictly below the score at this rank are at most the contamination's share of all rows.
    rank = spark.createDataFrame([(min(math.floor(contamination * n), n - 1),)], "rank long")
    model.offset = float(values_at_ranks(scored, "raw", rank, largest_group=n).first()["value_at_rank"])
    return model


def node_rows(nodes: pd.DataFrame) -> list[tuple]:
    """Node rows with whole numbers, and None where a value is missing, however pandas holds them."""
    kinds = {f.name: {"string": str, "double": float}.get(f.dataType.typeName(), int) for f in NODE_SCHEMA.fields}
    return list(zip(*([None if pd.isna(v) else kind(v) for v in nodes[name]] for name, kind in kinds.items())))


def nodes_frame(spark, model: IsolationForestModel) -> DataFrame:
    """The node table with the offset on every row."""
    df = spark.createDataFrame(node_rows(model.nodes), NODE_SCHEMA)
    return df.withColumn("offset", F.lit(model.offset).cast(T.DoubleType()))
