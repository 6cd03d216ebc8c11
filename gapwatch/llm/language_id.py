"""Language of a text by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
The labelled texts of each language are clustered, and a text takes the
language of the centroid with the highest cosine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, text_bytes

SIZE = 4096
_LETTERS_ONLY = bytes(c if 97 <= c < 123 or c > 127 else 32 for c in range(256))
_LETTER = re.compile(r"[^\W\d_]")


def trigrams(text: str | None) -> np.ndarray:
    """Counts of the byte trigrams of the text's letters, hashed to ``SIZE`` places and damped by a square root."""
    letters = b" ".join(text_bytes(text and text.lower()).translate(_LETTERS_ONLY).split())
    data = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.sqrt(np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """Languages, their centroids and the lowest cosine at which each still accepts a text."""

    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    rarity: np.ndarray
    accepts: np.ndarray


def clustered(rows: np.ndarray, clusters: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means, started from rows far from those already chosen."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(passes):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, per_language: int = 500, clusters: int = 4) -> Centroids:
    """Learn centroids from rows of (text, lang).

    At most about ``per_language`` different texts of each language are used,
    chosen by a hash of the text, so the driver holds a bounded sample at any table size.
    Without labelled texts no language is known, and every prediction is ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text", F.lit(1)).alias("key")).distinct()
    held = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}
    if not held:
        return Centroids([], np.zeros(0, int), np.zeros((0, 0), np.float32), np.zeros(0, np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, count in held.items() for x in (lang, per_language / count)])
    some = labelled.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).distinct()

    def work(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(vector=[trigrams(text).tobytes() for text in batch.pop("text")])

    sample = some.select("text", "lang").mapInPandas(per_batch(lambda: work), "lang string, vector binary").limit(2 * per_language * len(held)).toPandas()
    sample = sample.sort_values(["lang", "vector"], ignore_index=True)
    rows = np.stack([np.frombuffer(x, np.float32) for x in sample["vector"]])
    rarity = np.log1p(len(rows) / (1 + (rows > 0).sum(axis=0))).astype(np.float32)
    rows = _unit(rows * rarity)
    languages = sorted(sample["lang"].unique())
    groups = [clustered(rows[sample["lang"] == lang], clusters) for lang in languages]
    accepts = [np.quantile((rows[sample["lang"] == lang] @ c.T).max(axis=1), 0.01) / 2 for lang, c in zip(languages, groups, strict=True)]
    return Centroids(languages, np.repeat(np.arange(len(groups)), [len(g) for g in groups]), np.concatenate(groups), rarity, np.array(accepts))


def predict(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each text: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine with the nearest centroid, from 0 to 1.  A null text
    or one without a letter is ``und`` with score 0.  ``rejected`` marks texts
    too far from every centroid of their language to be trusted.  Repeated rows
    and null ids pass through.
    """

    def work(batch: pd.DataFrame) -> pd.DataFrame:
        texts = batch.pop("text")
        lang, score, rejected = np.full(len(batch), "und", object), np.zeros(len(batch)), np.ones(len(batch), bool)
        known = np.flatnonzero([bool(model.languages) and text is not None and _LETTER.search(text) is not None for text in texts])
        for k in range(0, len(known), 256):
            at = known[k : k + 256]
            near = _unit(np.stack([trigrams(text) for text in texts.iloc[at]]) * model.rarity) @ model.centroids.T
            best = near.argmax(axis=1)
            score[at] = np.clip(near[np.arange(len(at)), best], 0, 1)
            lang[at] = np.array(model.languages, object)[model.owner[best]]
            rejected[at] = score[at] < model.accepts[model.owner[best]]
        return batch.assign(lang_pred=lang, score=score, rejected=rejected)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(per_batch(lambda: work), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
