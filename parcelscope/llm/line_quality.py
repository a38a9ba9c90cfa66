"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's own shape and that of its neighbours give the evidence
for each state, and a transition score ties the states of consecutive lines together. The
forward-backward probabilities of "good", weighted by line length, average to the
document's quality. Training takes each labelled document's lines as labelled like it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>!@^~=_{}[]\\"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
N_SHAPE = 7
N_FEATURES = 3 * N_SHAPE + 1
# Training chains are cut into pieces of this many lines, to be run side by side.
PIECE = 64


def line_shape(line: str) -> tuple[float, ...]:
    """Length, shares of symbols, capitals and digits, share of different words, mean word
    length, and whether the line ends a sentence; zeros for an empty line."""
    raw = line.encode("utf-8", "replace")
    words = line.split()
    if not words:
        return (0.0,) * N_SHAPE
    size = len(raw)
    return (
        math.log1p(size) / 5,
        (size - len(raw.translate(None, SYMBOLS))) / size,
        (size - len(raw.translate(None, CAPITALS))) / size,
        (size - len(raw.translate(None, DIGITS))) / size,
        len(set(words)) / len(words),
        min(size / len(words), 40) / 10,
        float(words[-1][-1] in ".!?:;"),
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows (own, previous and next line's shape, and 1) and lengths of the lines.
    Null and empty texts are one empty line."""
    lines = (text or "").split("\n")
    own = np.array([line_shape(line) for line in lines], dtype=np.float32)
    edge = np.zeros((1, N_SHAPE), dtype=np.float32)
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    ones = np.ones((len(lines), 1), dtype=np.float32)
    return np.hstack([own, before, after, ones]), np.array([len(line) + 1 for line in lines])


@dataclass
class LineModel:
    """``weights`` score a line as good (bad scores 0); ``stay`` is added where two
    consecutive lines are both bad (0) or both good (1)."""

    weights: np.ndarray
    stay: np.ndarray

    def good(self, features: np.ndarray) -> np.ndarray:
        """Forward-backward probability that each line of one document is good."""
        odds = (features @ self.weights).tolist()
        return np.array(_chain(odds, float(self.stay[0]), float(self.stay[1])))


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _chain(odds: Sequence[float], stay_bad: float, stay_good: float) -> list[float]:
    """Marginals of a two-state chain, passing log-odds of good against bad along it."""
    def passed(x: float) -> float:
        # log[(1 + e^(x + stay_good)) / (e^stay_bad + e^x)]
        return _log_add(0.0, x + stay_good) - _log_add(stay_bad, x)

    n = len(odds)
    forward, backward = [0.0] * n, [0.0] * n
    for t in range(1, n):
        forward[t] = passed(forward[t - 1] + odds[t - 1])
        backward[n - 1 - t] = passed(backward[n - t] + odds[n - t])
    return [1 / (1 + math.exp(-min(max(f + b + o, -500.0), 500.0))) for f, b, o in zip(forward, backward, odds)]


def fit(documents: list[np.ndarray], labels: Sequence[int], steps: int = 300, penalty: float = 1e-4) -> LineModel:
    """Maximise the penalised likelihood of the labelled chains by Adam steps."""
    pieces = [(d[i : i + PIECE], y) for d, y in zip(documents, labels) for i in range(0, len(d), PIECE)]
    if not pieces:
        return LineModel(np.zeros(N_FEATURES), np.zeros(2))
    x = np.zeros((len(pieces), max(len(p) for p, _ in pieces), N_FEATURES), dtype=np.float32)
    mask = np.zeros(x.shape[:2], dtype=bool)
    for k, (piece, _) in enumerate(pieces):
        x[k, : len(piece)] = piece
        mask[k, : len(piece)] = True
    y = np.array([label for _, label in pieces], dtype=float)
    pairs = mask[:, 1:].sum()
    theta, mean, spread = np.zeros(N_FEATURES + 2), 0.0, 0.0
    for step in range(1, steps + 1):
        good, both_bad, both_good = _expectations(x @ theta[:-2], mask, theta[-2], theta[-1])
        gap = (y[:, None] - good) * mask
        grad = np.append(
            np.einsum("nt,ntf->f", gap, x) / mask.sum(),
            [((mask[:, 1:] * (1 - y)[:, None]).sum() - both_bad) / max(pairs, 1),
             ((mask[:, 1:] * y[:, None]).sum() - both_good) / max(pairs, 1)],
        ) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-2], theta[-2:])


def _expectations(odds: np.ndarray, mask: np.ndarray, stay_bad: float, stay_good: float) -> tuple:
    """Marginals of many padded chains at once, and the expected numbers of consecutive
    lines that are both bad or both good."""
    def passed(m: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, m + stay_good) - np.logaddexp(stay_bad, m)

    forward, backward = np.zeros_like(odds), np.zeros_like(odds)
    n = odds.shape[1]
    for t in range(1, n):
        forward[:, t] = passed(forward[:, t - 1] + odds[:, t - 1])
        s = n - 1 - t
        backward[:, s] = np.where(mask[:, s + 1], passed(backward[:, s + 1] + odds[:, s + 1]), 0)
    good = 1 / (1 + np.exp(-np.clip(forward + backward + odds, -500, 500)))
    left, right = (forward + odds)[:, :-1], (backward + odds)[:, 1:]
    joint = np.stack([np.full_like(left, stay_bad), left, right, left + right + stay_good])
    joint = np.exp(joint - joint.max(axis=0))
    joint = joint / joint.sum(axis=0) * mask[:, 1:]
    return good, joint[0].sum(), joint[3].sum()


def training_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_lines: int
) -> tuple[list[np.ndarray], list[int]]:
    """Line features and labels of at most ``max_docs`` labelled documents, the first in a hash
    order of doc_id; documents over ``max_lines`` lines are passed over in training only.

    They are chosen by id and a hash of their text, so that no texts but theirs are moved.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [line_features(text)[0].astype("<f4").tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(features=rows)

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    short = docs.where(F.coalesce(F.size(F.split("text", "\n")), F.lit(0)) <= max_lines).select("doc_id", "content")
    place = F.xxhash64("doc_id").alias("place")
    chosen = (
        short.join(labels.select("doc_id", F.col("label").cast("int")), "doc_id")
        .orderBy(place, "doc_id").limit(max_docs)
        .groupBy("doc_id", "content", "label").agg(F.count(F.lit(1)).alias("copies"))
    )
    # At most max_docs rows, without their texts.
    found = docs.join(F.broadcast(chosen), ["doc_id", "content"]).dropDuplicates(["doc_id", "content", "label"])
    rows = found.select(place, "content", "label", "copies", "text").mapInPandas(
        features, "place long, content long, label int, copies long, features binary"
    ).collect()
    rows = [r for r in sorted(rows, key=lambda r: r[:3]) for _ in range(r["copies"])]
    return [np.frombuffer(r["features"], "<f4").reshape(-1, N_FEATURES) for r in rows], [r["label"] for r in rows]


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 1000) -> LineModel:
    """Fit on a bounded sample of the ``docs`` (``doc_id, text``) that ``labels`` (``doc_id,
    label``) mark as 1 (good) or 0; see :func:`training_sample`."""
    return fit(*training_sample(docs, labels.where("label is not null"), max_docs, max_lines))


def quality_score(model: LineModel, text: Column) -> Column:
    """Mean probability of a good line, weighted by length, between 0 and 1. Null and empty
    texts score as one empty line does."""
    def score(text: str | None) -> float:
        features, lengths = line_features(text)
        return float(np.average(model.good(features), weights=lengths))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(score, na_action=None).astype(float)

    return scores(text)
