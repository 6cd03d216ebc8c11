"""Phrases whose words belong together, mined per language from a corpus.

Each task numbers the words of its texts and counts phrases in shards by an
FM-index; the counts of all shards are then summed.  A phrase can only be frequent if its
parts are, so there are three passes over the texts: words, then pairs of
frequent words, then phrases of frequent pairs.  Most pairs are rare, so they are
summed by a hash, as packed arrays instead of rows.  What is frequent reaches the
tasks as a bit filter of fixed size.  It never hides a frequent part; on a
larger corpus it lets more rare phrases through, which the sums then remove.

A word is known by a 64-bit hash of its language and letters, and a phrase by the hashes of its words in
order, so counts of different languages never mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import stored, text_bytes
from gapwatch.llm.phrase_index import phrases
from gapwatch.llm.shingles import mix
from gapwatch.operators.ordering import top_k_per_group

LONGEST = 4
SLICE_BYTES = 1 << 20
FILTER_BITS = 1 << 27
BITMAP_BITS = 32_768  # of one row of Spark's bitmap_construct_agg
WORD_BYTES = 8
PAIRS_PER_TASK = 2_000_000

#: Phrases never cross these signs and line ends; words end at spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
ONE_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))


@dataclass
class Shard:
    """Numbered words of some texts, 0 standing between pieces; number k has the hash ``hashes[k]``."""

    tokens: list[np.ndarray] = field(default_factory=list)
    hashes: list[int] = field(default_factory=lambda: [0])
    names: list[tuple[str, bytes]] = field(default_factory=lambda: [("", b"")])
    numbers: dict[str, Numbers] = field(default_factory=dict)
    size: int = 0

    def add(self, text: str | None, lang: str) -> None:
        numbers = self.numbers.get(lang) or self.numbers.setdefault(lang, Numbers(self, lang))
        data = text_bytes(text).lower().translate(ONE_BREAK)
        start = 0
        while start < len(data):
            end = data.find(b".", start + SLICE_BYTES) + 1 or len(data)
            words = (data[start:end].replace(b".", b" . ") + b" .").split()
            self.tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            self.size += len(words)
            start = end

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens and hashes, which the shard gives up, as it does the numbers of its words.

        The numbers refer to their shard, so they would otherwise keep it in memory.
        """
        taken = np.concatenate(self.tokens), np.array(self.hashes, np.uint64)
        self.tokens, self.hashes, self.numbers = [], [0], {}
        return taken


class Numbers(dict):
    """Numbers of one language's words in a shard; a new word gets the next one."""

    def __init__(self, shard: Shard, lang: str):
        self.shard, self.lang, self.seed = shard, lang, xxhash.xxh64_intdigest(lang.encode())
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.shard.hashes)
        self.shard.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        self.shard.names.append((self.lang, word))
        return number


def _per_shard(count: Callable[[np.ndarray, np.ndarray, list[tuple[str, bytes]]], Iterator[pa.RecordBatch]], shard_tokens: int):
    """A ``mapInArrow`` function over (text, lang) that hands on the tokens, hashes and names of each shard.

    A shard is full after the text that brings it to ``shard_tokens``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                shard.add(text.as_py(), lang.as_py())
                if shard.size >= shard_tokens:
                    yield from count(*shard.taken(), shard.names)
                    shard = Shard()
        if shard.size:
            yield from count(*shard.taken(), shard.names)

    return run


def _counted(hashes: np.ndarray, counts: np.ndarray, **others: list) -> Iterator[pa.RecordBatch]:
    """Rows of (phrase, n), a phrase being the bytes of its words' hashes."""
    width = hashes.shape[1] * WORD_BYTES
    for start in range(0, len(counts), 100_000):
        part = np.ascontiguousarray(hashes[start : start + 100_000])
        ends = np.arange(0, (len(part) + 1) * width, width, dtype=np.int32)
        phrase = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(part)])
        columns = {"phrase": phrase, "n": pa.array(counts[start : start + 100_000].astype(np.int64))}
        yield pa.RecordBatch.from_pydict(columns | {name: values[start : start + 100_000] for name, values in others.items()})


def _words(tokens: np.ndarray, hashes: np.ndarray, names: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    lang, word = zip(*names[1:], strict=True) if len(hashes) > 1 else ((), ())
    counts = np.bincount(tokens, minlength=len(hashes))
    return _counted(hashes[1:, None], counts[1:], lang=list(lang), word=[w.decode("utf-8", "replace") for w in word])


def phrase_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash per phrase, a phrase being a row of word hashes."""
    total = hashes[:, 0]
    for k in range(1, hashes.shape[1]):
        total = mix(total) + hashes[:, k]
    return mix(total)


def filter_of(found: DataFrame) -> np.ndarray:
    """A filter with every ``bit`` of a table set: 16 MB, however many there are."""
    filled = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, bitmap in found.groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS)).collect():
        filled[part] = np.frombuffer(bitmap, np.uint8)
    return filled.ravel()


def _word_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        yield pa.RecordBatch.from_pydict({"bit": (phrase_hash(hashes[:, None]) % np.uint64(FILTER_BITS)).astype(np.int64)})


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which phrases may be in a filter."""
    bit = phrase_hash(hashes) % np.uint64(FILTER_BITS)
    return (known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def linked_runs(tokens: np.ndarray, linked: np.ndarray, shortest: int) -> np.ndarray:
    """Keep the runs of at least ``shortest`` tokens, each linked to the next, with a 0 after each run."""
    starts = ~np.append(False, linked)
    run = np.cumsum(starts) - 1
    keep = np.bincount(run)[run] >= shortest
    return np.append(np.insert(tokens[keep], np.flatnonzero(starts[keep]), 0), np.int32(0))


def _pairs(words: np.ndarray, parts: int, least: int):
    """Count the pairs of a shard's frequent words by hash, as one row per part of the hashes.

    A count of ``least`` stands for any higher one, so that counts are short.
    """

    def count(tokens: np.ndarray, hashes: np.ndarray, names: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
        names.clear()
        linked = _linked(tokens, hashes, words)
        for found, counts in phrases(linked_runs(tokens, linked, 2), 2, 2):
            key = phrase_hash(hashes[found])
            order = np.argsort(key)
            key, counts = key[order], np.minimum(counts[order], least).astype(np.min_scalar_type(least))
            part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            packed = [(key[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(key)], strict=True)]
            yield pa.RecordBatch.from_pydict({"part": part[cuts], "keys": [keys for keys, _ in packed], "counts": [n for _, n in packed]})

    return count


def _frequent_pairs(least: int):
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        order = np.argsort(key)
        key, counts = key[order], np.frombuffer(b"".join(rows["counts"]), np.min_scalar_type(least))[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        frequent = np.add.reduceat(counts, first, dtype=np.int64) >= least
        return pd.DataFrame({"bit": (key[first][frequent] % np.uint64(FILTER_BITS)).astype(np.int64)})

    return work


def _linked(tokens: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each word and the next may both be frequent and are in one piece."""
    usual = passes(words, hashes[:, None])
    usual[0] = False
    return usual[tokens[:-1]] & usual[tokens[1:]]


def _phrases(words: np.ndarray, pairs: np.ndarray):
    """Count the phrases of a shard whose words and pairs may be frequent."""

    def count(tokens: np.ndarray, hashes: np.ndarray, names: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
        names.clear()
        linked = _linked(tokens, hashes, words)
        at = np.flatnonzero(linked)
        linked[at] = passes(pairs, hashes[np.stack([tokens[at], tokens[at + 1]], axis=1)])
        for found, counts in phrases(linked_runs(tokens, linked, 2), 2, LONGEST):
            yield from _counted(hashes[found], counts)

    return count


def _with_score(frequent: DataFrame, scale: int) -> DataFrame:
    """The phrases of two words or more with their weakest cut: (phrase, words, a, score, l, r)."""
    longer = frequent.where("words > 1").withColumnRenamed("n", "a")
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", F.expr(f"substring(phrase, 1, k * {WORD_BYTES})")).withColumn("tail", F.expr(f"substring(phrase, k * {WORD_BYTES} + 1)"))
    parts = frequent.where(f"words < {LONGEST}")
    cuts = cuts.join(parts.select(F.col("phrase").alias("head"), F.col("n").alias("l")), "head")
    cuts = cuts.join(parts.select(F.col("phrase").alias("tail"), F.col("n").alias("r")), "tail")
    score = F.expr(f"(cast(a as decimal(38, 0)) * {scale}) div (cast(l as decimal(38, 0)) + r)")
    weakest = cuts.groupBy("phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("phrase", "words", "a", "cut.score", "cut.l", "cut.r")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    top: int = 2_000,
    scale: int = 2_000_000,
    covered: tuple[int, int] = (80, 100),
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """The phrases of two to four words that hold together best, ranked per language.

    A phrase with ``a >= least`` occurrences is cut after each of its words; with ``l`` and ``r``
    occurrences of the two parts, its score is the lowest ``scale * a / (l + r)``, rounded down (of equal cuts, the first counts).
    It is left out if some longer phrase holds it and has at least ``covered[0] / covered[1]`` of its
    occurrences.  Returns the ``top`` phrases of each language by score, occurrences and text:
    ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words in the language.

    A-Z count as a-z.  Texts without a language count as ``und``; a null text is empty.  Repeated rows
    count each time; other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_per_shard(_words, shard_tokens), "phrase binary, n long, lang string, word string")
    words = stored(counted.groupBy("phrase", "lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent_words = words.where(F.col("n") >= least)

    usual = filter_of(frequent_words.select("phrase").mapInArrow(_word_bits, "bit long"))
    parts = (words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // PAIRS_PER_TASK + 1
    by_part = texts.mapInArrow(_per_shard(_pairs(usual, parts, least), shard_tokens), "part long, keys binary, counts binary")
    pairs = filter_of(by_part.groupBy("part").applyInPandas(_frequent_pairs(least), "bit long"))
    found = texts.mapInArrow(_per_shard(_phrases(usual, pairs), shard_tokens), "phrase binary, n long")
    found = stored(found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
    every = frequent_words.select("phrase", "n").unionByName(found).withColumn("words", F.expr(f"length(phrase) div {WORD_BYTES}"))

    # A longer phrase is never more frequent than its parts, so one word more on either side is enough to look at.
    inner = F.explode(F.array(F.expr(f"substring(phrase, 1, (words - 1) * {WORD_BYTES})"), F.expr(f"substring(phrase, {WORD_BYTES} + 1)")))
    around = every.where("words > 2").select(inner.alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    hidden = F.expr(f"cast(around as decimal(38, 0)) * {covered[1]} >= cast(a as decimal(38, 0)) * {covered[0]}")
    kept = _with_score(every, scale).join(around, "phrase", "left").where(~F.coalesce(hidden, F.lit(False)))

    spelled = kept.withColumn("at", F.explode(F.expr("sequence(0, words - 1)"))).withColumn("one", F.expr(f"substring(phrase, at * {WORD_BYTES} + 1, {WORD_BYTES})"))
    spelled = spelled.join(frequent_words.select(F.col("phrase").alias("one"), "lang", "word"), "one").groupBy("lang", "phrase", "a", "l", "r", "score")
    spelled = spelled.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda part: part["word"]), " ").alias("text"))
    best = top_k_per_group(spelled, ["lang"], [F.desc("score"), F.desc("a"), F.asc("text")], top, F.xxhash64("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
