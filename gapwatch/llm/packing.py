"""Training sequences of related documents, packed by lexical retrieval.

Documents are sorted by their most telling tokens and cut into shards of a few
thousand, so related ones share a shard.  Each shard has a BM25 index over its
token ids.  A sequence starts with a seed document and is filled with
the unused documents that the index ranks highest for it, and if those run out,
with those ranked highest for the last one placed.  A document that does
not fit is cut, and its rest seeds the next sequence, so only the last sequence
of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, stored
from gapwatch.llm.tokens import token_ids, vocabulary_size

TELLING_SHARE, MOST_PARTITIONS = 2000, 20_000


class Bm25:
    """An inverted index from token ids to the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        counted = [np.unique(ids, return_counts=True) for ids in docs]
        terms = np.concatenate([ids for ids, _ in counted])
        counts = np.concatenate([n for _, n in counted]).astype(np.float32)
        owner = np.repeat(np.arange(len(docs)), [len(ids) for ids, _ in counted])
        lengths = np.array([len(ids) for ids in docs], np.float32)
        order = np.argsort(terms, kind="stable")
        self.terms, self.starts, held = np.unique(terms[order], return_index=True, return_counts=True)
        self.ends = self.starts + held
        self.rarity = np.log1p((len(docs) - held + 0.5) / (held + 0.5)).astype(np.float32)
        self.owner = owner[order]
        norm = k1 * (1 - b + b * lengths / lengths.mean())
        self.weight = (counts * (k1 + 1) / (counts + norm[owner]))[order] * np.repeat(self.rarity, held)
        self.docs = counted

    def scores(self, seed: int, query_terms: int = 24) -> np.ndarray:
        """BM25 of every document for the seed's most telling tokens."""
        ids, counts = self.docs[seed]
        at = np.searchsorted(self.terms, ids)
        best = at[np.argsort(-self.rarity[at] * counts / (counts + 1), kind="stable")[:query_terms]]
        found = np.zeros(len(self.docs), np.float32)
        for a, b in zip(self.starts[best], self.ends[best], strict=True):
            found[self.owner[a:b]] += self.weight[a:b]
        return found


def fill(docs: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pack one shard: (document, start, length, sequence, offset) of each piece."""
    index, unused, pieces = Bm25(docs), np.ones(len(docs), bool), []
    sequence, offset, following, ranked = 0, 0, 0, iter(())
    seed, start, last = None, 0, 0

    def related(doc: int) -> Iterator[int]:
        scores = np.where(unused, index.scores(doc), 0)
        near = np.argpartition(-scores, min(64, len(docs) - 1))[:64]
        return iter(near[np.lexsort((near, -scores[near]))].tolist())

    while True:
        if seed is None:
            seed = next((k for k in ranked if unused[k]), None)
            if seed is None and offset:
                ranked = related(last)
                seed = next((k for k in ranked if unused[k]), None)
            if seed is None:
                while following < len(docs) and not unused[following]:
                    following += 1
                if following == len(docs):
                    return pieces
                seed = following
            unused[seed], start = False, 0
        if offset == 0:
            ranked = related(seed)
        length = min(window - offset, len(docs[seed]) - start)
        pieces.append((seed, start, length, sequence, offset))
        start, offset = start + length, offset + length
        if offset == window:
            sequence, offset = sequence + 1, 0
        if start == len(docs[seed]):
            seed, last = None, seed


def token_rarity(held: DataFrame, rows: int, size: int) -> np.ndarray:
    """How telling each of ``size`` token ids is among ``rows`` documents; 0 for ids too rare to bring documents together.

    Each row of ``held`` has the number of documents per id, as 32-bit integers, for some of the documents.
    An id must be in one of ``TELLING_SHARE`` documents, and in two at least.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch["held"]:
                counts = np.frombuffer(part, "<u4")
                found = np.flatnonzero(counts)
                yield pd.DataFrame({"id": found, "held": counts[found].astype(np.int64)})

    counted = held.mapInPandas(count, "id long, held long").groupBy("id").agg(F.sum("held").alias("held"))
    counted = counted.where(F.col("held") >= max(2, rows // TELLING_SHARE)).toPandas()
    rarity = np.zeros(size, np.float32)
    rarity[counted["id"]] = np.log1p(rows / counted["held"])
    return rarity


def telling(ids: np.ndarray, rarity: np.ndarray) -> list[int]:
    """The three most telling token ids of a document, the best first; -1 where it has fewer."""
    ids, counts = np.unique(ids[rarity[ids] > 0], return_counts=True)
    weight, best = rarity[ids] * counts / (counts + 1), [-1, -1, -1]
    for k in range(min(3, len(ids))):
        at = weight.argmax()
        best[k], weight[at] = int(ids[at]), 0
    return best


def packed(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, shard_docs: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Every document ends with ``end_id``; a null
    or empty text is that id alone.  Rows with a repeated or null id are packed
    like any other.  An empty table gives no pieces.

    Documents with the same most telling token lie in one shard, or in
    neighbouring ones if they are too many, then by their next such tokens.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = docs.count()
    size = max(vocabulary_size(tokenizer), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, "<u4")
        for batch in batches:
            ids = [np.frombuffer(token_ids(text, tokenizer), "<u4").astype(kind) for text in batch.pop("text")]
            for one in ids:
                held[np.unique(one)] += 1
            yield batch.assign(ids=[one.tobytes() + end for one in ids], held=None)
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": [None], "held": [held.tobytes()]})

    def pack(shard: pd.DataFrame, sequence: int) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "ids"], ignore_index=True)
        ids = [np.frombuffer(x, kind) for x in shard["ids"]]
        rows = pd.DataFrame(fill(ids, window), columns=["doc", "start", "length", "sequence_id", "offset"])
        rows["doc_id"] = shard["doc_id"].astype("Int64").to_numpy()[rows["doc"]]
        rows["doc_tokens"] = np.array([len(x) for x in ids])[rows["doc"]]
        rows["ids"] = [ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(rows["doc"], rows["start"], rows["length"], strict=True)]
        rows["sequence_id"] += sequence
        return rows[["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, sequence = pd.DataFrame(), None
        for batch in batches:
            if sequence is None and len(batch):
                sequence = int(batch["part"].iloc[0]) << 32
            waiting = pd.concat([waiting, batch], ignore_index=True) if len(waiting) else batch
            while len(waiting) >= 2 * shard_docs:
                pieces = pack(waiting[:shard_docs], sequence)
                waiting, sequence = waiting[shard_docs:], int(pieces["sequence_id"].max()) + 1
                yield pieces
        if len(waiting):
            yield pack(waiting, sequence)

    encoded = stored(texts.mapInPandas(encode, "doc_id long, ids binary, held binary").withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    rarity = token_rarity(encoded.where("held is not null").select("held"), rows, size)

    def add_key(batch: pd.DataFrame) -> pd.DataFrame:
        keys = np.array([telling(np.frombuffer(x, kind)[:-1], rarity) for x in batch["ids"]], int).reshape(-1, 3)
        return batch.assign(first=keys[:, 0], second=keys[:, 1], third=keys[:, 2])

    keyed = encoded.where("held is null").select("doc_id", "ids", "row")
    keyed = stored(keyed.mapInPandas(per_batch(lambda: add_key), "doc_id long, ids binary, row long, first int, second int, third int"), "packing-keys")
    order = ["first", "second", "third", F.xxhash64("doc_id"), "row"]
    dealt = keyed.repartitionByRange(min(rows // shard_docs + 1, MOST_PARTITIONS), *order).sortWithinPartitions(*order)
    parts = dealt.select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    return parts.mapInPandas(pack_partition, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
