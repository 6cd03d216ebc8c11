"""Text quality learned from trusted good texts and unlabelled web text.

A linear model on a text's shape minimises the non-negative unbiased risk: the
loss on unlabelled text, less the share that good texts would cause in it, is
never let below zero.  The share of good texts is estimated from the labels.
A final scaling on the labelled texts turns the model's output into a
probability.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, text_bytes

GOOD = 0.3
_UPPER, _LOWER, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
_STOPS, _SPACE = b".,;:'\"()-?", b" \t\n\r\v\f"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _UPPER + _LOWER + _DIGITS + _STOPS)


def shape(text: str | None) -> np.ndarray:
    """Shares of letters, signs and repeated words in a text, each from 0 to 1; zeros for an empty text."""
    data = text_bytes(text)
    words = data.split()
    if not words:
        return np.zeros(12, np.float32)

    def share(of: bytes) -> float:
        return 1 - len(data.translate(None, of)) / len(data)

    count, lines = len(words), data.split(b"\n")
    symbols, upper, bare = share(_SYMBOLS), share(_UPPER), sum(word.translate(None, _SYMBOLS) == b"" for word in words) / count
    again = sum(map(operator.eq, words, words[1:])) / count
    return np.array(
        [
            symbols, min(1, 20 * symbols), upper, min(1, 4 * upper), share(_DIGITS), share(_STOPS), bare, min(1, 5 * bare), again, min(1, 5 * again),
            1 - len(set(lines)) / len(lines), min(1, (len(data) - len(data.translate(None, _SPACE))) / len(data) * 3),
        ],
        np.float32,
    )


@dataclass
class Model:
    """Scaling of the features, weights with the intercept last, and the final slope and shift."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def output(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.output(rows) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(gradient, weights: np.ndarray, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam from ``weights``."""
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g = gradient(weights)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        weights = weights - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def learn(good: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, labels: np.ndarray, steps: int = 1500) -> Model:
    """Minimise the non-negative risk, then scale the output on the labelled rows."""
    prior = float(np.clip(labels.mean(), 0.01, 0.99))
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.hstack([np.clip((x - mean) / spread, -8, 8), np.ones((len(x), 1))]) for x in (good, unlabelled))

    def gradient(w: np.ndarray) -> np.ndarray:
        on_p, on_u = _sigmoid(p @ w), _sigmoid(u @ w)
        as_bad = np.log1p(np.exp(np.clip(u @ w, -30, 30))).mean() - prior * np.log1p(np.exp(np.clip(p @ w, -30, 30))).mean()
        bad = u.T @ on_u / len(u) - prior * (p.T @ on_p) / len(p)
        return (prior * (p.T @ (on_p - 1)) / len(p) + bad if as_bad >= 0 else -bad) + 1e-3 * w

    model = Model(mean, spread, _descend(gradient, np.zeros(p.shape[1]), steps), 1.0, 0.0)
    out = model.output(labelled)
    scale = np.array([out, np.ones(len(out))])
    model.slope, model.shift = _descend(lambda w: scale @ (_sigmoid(w @ scale) - labels) / len(labels) + 1e-4 * w, np.array([1.0, 0.0]), steps)
    return model


def _shapes(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.assign(shape=[shape(text).tobytes() for text in batch.pop("text")])


def _sampled(texts: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shapes and labels of about ``rows`` texts, chosen by a hash."""
    key = F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1 << 30))
    some = texts.where(key < int(min(1, rows / max(1, texts.count())) * (1 << 30))).select("label", "text")
    found = some.mapInPandas(per_batch(lambda: _shapes), "label int, shape binary").limit(2 * rows).toPandas().sort_values(["label", "shape"])
    return np.frombuffer(b"".join(found["shape"]), np.float32).reshape(-1, 12).astype(float), found["label"].to_numpy(float)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 1 or 0).

    At most about ``sample`` labelled and ``sample`` unlabelled texts are used,
    so the driver holds a bounded number of small vectors at any table size.
    Without a text that is labelled as good there is nothing to compare with,
    and every text scores 1.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    share = min(1, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled, values = _sampled(docs.join(known, "doc_id"), 2 * sample)
    unlabelled, _ = _sampled(docs.select(F.lit(0).alias("label"), "text"), sample)
    if not (values == 1).any():
        return Model(np.zeros(12), np.ones(12), np.zeros(13), 0.0, 30.0)
    return learn(labelled[values == 1], unlabelled, labelled, values)


def scored(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of each text: ``doc_id`` and ``score``, from 0 to 1.

    Null and empty texts have the score of a text without any of the measured
    shares.  Repeated rows and null ids pass through.
    """

    def work(batch: pd.DataFrame) -> pd.DataFrame:
        shapes = np.array([shape(text) for text in batch.pop("text")]).reshape(-1, 12)
        return batch.assign(score=model.score(shapes))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(per_batch(lambda: work), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def good_texts(docs: DataFrame, model: Model, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.array([shape(text) for text in batch.column(text_col).to_pylist()]).reshape(-1, 12)
            yield batch.filter(pa.array(model.score(shapes) >= least))

    return docs.mapInArrow(keep, docs.schema)
