"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded as shares and rates of its characters and words;
gated attention, learned from document labels alone, decides how much each passage says about the
document, and the attention-weighted mean of the passage encodings is scored. Training takes a bounded
number of labelled documents; scoring reads every passage of every document.

Scores depend on the text alone. Null and empty texts have one passage without content and get its score.
Very long texts are encoded passage by passage. Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import ship_code_by_value

#: Characters of a passage; a text is cut at multiples of it.
PASSAGE = 1_500
#: Hidden units of passage encoding and attention.
HIDDEN, GATES = 12, 6
MARKS = re.compile(r"[^\w\s]")
DIGITS = re.compile(r"\d")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
PUNCTUATION = ".,;:!?|#*%&$@/\\<>{}[]()=+-_\"'"


def passages(text: str | None) -> list[str]:
    text = text or ""
    return [text[at:at + PASSAGE] for at in range(0, len(text), PASSAGE)] or [""]


def measures(passage: str) -> list[float]:
    """Shares and rates that describe how a passage is written, not what it is about."""
    size, words = len(passage), passage.split()
    n, kinds = max(1, len(words)), Counter(words)
    lines = passage.split("\n")
    marks = Counter(MARKS.findall(passage))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return [float(not words), np.log1p(n) / 6, size / n / 8, len(kinds) / n, max(kinds.values(), default=0) / n,
            repeats / n, pairs / n, len(UPPER.findall(passage)) / max(1, size), sum(marks.values()) / n,
            len(lines) / n * 5, len(set(lines)) / len(lines), len(DIGITS.findall(passage)) / max(1, size),
            *(min(2.0, marks[mark] / n * 3) for mark in PUNCTUATION)]


@dataclass
class PassageModel:
    """Weights of the encoder, the gated attention and the classifier."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, bag: np.ndarray, first: np.ndarray):
        """Scores of bags; ``first`` holds where each bag's passages begin in ``bag``."""
        w = self.weights
        hidden = np.tanh(bag @ w["encode"] + w["encode0"])
        left, right = np.tanh(hidden @ w["left"]), 1 / (1 + np.exp(-(hidden @ w["right"])))
        energy = (left * right) @ w["attend"]
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(bag))))
        power = np.exp(energy - np.maximum.reduceat(energy, first)[owner])
        share = power / np.add.reduceat(power, first)[owner]
        pooled = np.add.reduceat(share[:, None] * hidden, first)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out0"], -30, 30)))
        return score, (hidden, left, right, share, owner, pooled)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        bags = [np.array([measures(p) for p in passages(t)]) for t in texts]
        first = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self._forward((np.concatenate(bags) - self.centre) / self.scale, first)[0]


def _gradients(model: PassageModel, bag: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
    w = model.weights
    score, (hidden, left, right, share, owner, pooled) = model._forward(bag, first)
    error = (score - label) * weight / len(label)
    d_pooled = error[:, None] * w["out"]
    d_share = (hidden * d_pooled[owner]).sum(1)
    d_energy = share * (d_share - np.add.reduceat(share * d_share, first)[owner])
    d_gate = d_energy[:, None] * w["attend"]
    d_left, d_right = d_gate * right * (1 - left ** 2), d_gate * left * right * (1 - right)
    d_hidden = share[:, None] * d_pooled[owner] + d_left @ w["left"].T + d_right @ w["right"].T
    d_encode = d_hidden * (1 - hidden ** 2)
    return {"encode": bag.T @ d_encode, "encode0": d_encode.sum(0), "left": hidden.T @ d_left,
            "right": hidden.T @ d_right, "attend": (left * right).T @ d_energy, "out": pooled.T @ error,
            "out0": error.sum()}


def _fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1_500, batch: int = 256, seed: int = 7) -> PassageModel:
    """Adam on the class-balanced log loss, from a fixed seed."""
    every, rng = np.concatenate(bags), np.random.default_rng(seed)
    model = PassageModel(every.mean(0), every.std(0) + 0.05, {})
    wide, draw = every.shape[1], lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model.weights = {"encode": draw(wide, HIDDEN), "encode0": np.zeros(HIDDEN), "left": draw(HIDDEN, GATES),
                     "right": draw(HIDDEN, GATES), "attend": draw(GATES), "out": draw(HIDDEN), "out0": np.zeros(())}
    bags = [(b - model.centre) / model.scale for b in bags]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(bags), min(batch, len(bags)))
        first = np.cumsum([0, *(len(bags[i]) for i in picked[:-1])])
        grads = _gradients(model, np.concatenate([bags[i] for i in picked]), first, labels[picked], balance[picked])
        for k, g in grads.items():
            g = g + 1e-4 * model.weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g ** 2
            model.weights[k] = model.weights[k] - 0.01 * (1 - step / steps) * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn(labelled: DataFrame) -> PassageModel | None:
    """Learn from ``labelled`` (text, quality 0/1), which the caller has bounded in size.

    Executors encode all passages of these documents; the driver fits the weights.
    """
    ship_code_by_value()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "bag": [
                np.array([measures(p) for p in passages(text)], "<f4").tobytes() for text in batch["text"]]})

    rows = labelled.filter("quality in (0, 1)").mapInPandas(encode, "quality int, bag binary").toLocalIterator()
    rows = sorted((int(r["quality"]), bytes(r["bag"])) for r in rows)
    labels = np.array([label for label, _ in rows], float)
    if len(set(labels)) < 2:
        return None
    wide = len(measures(""))
    return _fit([np.frombuffer(bag, "<f4").reshape(-1, wide).astype(float) for _, bag in rows], labels)


def quality(text: Column, model: PassageModel | None) -> Column:
    """The quality score of a text column, from 0 (poor) to 1 (good)."""
    ship_code_by_value()
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.scores(list(texts[at:at + 200])) for at in range(0, len(texts), 200)]))

    return score(F.coalesce(text, F.lit("")))
