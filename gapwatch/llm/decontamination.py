"""Benchmark passages in a corpus, found by multi-pattern search over words.

The patterns are the benchmark's word windows.  A table tells how far the
search may jump from each block of words, most often almost a whole window; a
block that ends a pattern selects the strings to compare with the text.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, stored, text_bytes

_LETTERS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z as a-z; null has none."""
    return text_bytes(text).translate(_LETTERS).split()


class Search:
    """Finds all occurrences of word strings of similar length."""

    def __init__(self, strings: dict[tuple, set[str]], block: int = 3):
        self.window = min(map(len, strings))
        self.block = min(block, self.window)
        self.jump = self.window - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[int, dict]] = defaultdict(lambda: defaultdict(dict))
        for string, items in strings.items():
            for at in range(self.block, self.window + 1):
                part = string[at - self.block : at]
                self.shifts[part] = min(self.shifts.get(part, self.jump), self.window - at)
            self.ending[part][len(string)][string] = items

    def find(self, words: list[bytes]):
        """Yield (first word, end, items) of each occurrence."""
        at, block, shifts, jump = self.window, self.block, self.shifts, self.jump
        while at <= len(words):
            part = tuple(words[at - block : at])
            shift = shifts.get(part, jump)
            if not shift:
                first = at - self.window
                for length, strings in self.ending[part].items():
                    items = strings.get(tuple(words[first : first + length]))
                    if items:
                        yield first, first + length, items
                shift = 1
            at += shift


def searches(items: list[tuple], window: int) -> list[Search]:
    """One search for the full windows, and some for the shorter items by length."""
    groups: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            string = tuple(words[at : at + window])
            groups[window * 2 if len(string) == window else len(string).bit_length()][string].add(str(item))
    return [Search(strings) for strings in groups.values()]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, share: tuple[int, int] = (1, 20), block_items: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the words of each text that lie inside a benchmark passage.

    A passage is ``window`` consecutive words of an item of ``benchmark``
    (item_id, text), or a whole shorter item.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids of the items found,
    sorted as strings) and ``contaminated``, which is true when at least
    ``share`` of the words are hit.  Null texts have no words.  Items without
    an id or without words are never found; repeated items count once.

    The benchmark is searched in blocks of ``block_items`` items, one after
    the other.  The result is stored between blocks, so no task and no
    broadcast holds more than one block.
    """
    wanted = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = wanted.count() // block_items + 1
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hit"), F.array().cast("array<string>").alias("items"))

    def marking(block: list[tuple]):
        def work(batch: pd.DataFrame, search: list[Search]) -> pd.DataFrame:
            rows = []
            for text, before, items in zip(batch["text"], batch["hit"], batch["items"], strict=True):
                words, items = words_of(text), set(items)
                hit = bytearray(before or bytes(len(words)))
                for one in search:
                    for a, b, names in one.find(words):
                        hit[a:b] = b"\1" * (b - a)
                        items |= names
                rows.append((len(words), bytes(hit) if 1 in hit else b"", sorted(items)))
            return batch.assign(**dict(zip(("n_words", "hit", "items"), map(list, zip(*rows, strict=True)), strict=True))) if rows else batch

        def make():
            search = searches(block, window)
            return lambda batch: work(batch, search)

        return per_batch(make)

    for k in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        found = (stored(found, "searched-texts") if k else found).mapInPandas(marking([tuple(row) for row in block]), found.schema)
    n_hit = F.length(F.translate(F.col("hit").cast("string"), "\0", "")).cast("long")
    some, of = share
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items").withColumn("contaminated", (F.col("n_hit") > 0) & (of * F.col("n_hit") >= some * F.col("n_words")))
