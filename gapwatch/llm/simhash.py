"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has 64 bits, each decided by a vote of its shingles'
hashes, so texts that share most shingles differ in few bits.  Texts are linked
when their fingerprints differ in at most two bits:

1. Equal fingerprints become one row.
2. A fingerprint is seen as eight blocks of eight bits.  Two differing bits lie in
   at most two blocks, so close fingerprints agree on some six blocks.  Each fingerprint goes to
   its 28 buckets, one for every choice of six blocks.
3. Inside a bucket, the Hamming distance decides.  A bucket's fingerprints
   differ in 16 bits only, so it holds at most 65,536 of them however many texts
   there are.
4. A task reports only the links that join its groups, and connected components
   join the tasks' groups.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, stored, text_bytes
from gapwatch.llm.components import components, smallest_reachable, with_smallest_id

MOST_DIFFERENT = 2
HASH_SEED = 42
BUCKET_ROWS_PER_TASK = 2_000_000
LINKS_HELD = 4_000_000
LANES = np.uint64(0x0101010101010101)

#: One mask per choice of two left-out blocks.
MASKS = ~np.array([(0xFF << 8 * a) | (0xFF << 8 * b) for a, b in combinations(range(8), MOST_DIFFERENT)], np.uint64).view(np.int64)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """XXH64 of every ``width``-word shingle, repeats included; a shorter text is one shingle."""
    words = text_bytes(text).lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - width + 1)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes``."""
    if not len(hashes):
        return 0
    cuts = np.arange(0, len(hashes), 255)  # a byte can count 255 votes
    votes = np.stack([np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts) for bit in range(8)])
    counts = votes.view(np.uint8).reshape(8, len(cuts), 8).sum(axis=1, dtype=np.int64).T.ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(width: int):
    def work(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(fingerprint=[majority(shingle_hashes(text, width)) for text in batch.pop("text")])

    return per_batch(lambda: work)


def close_links(choice: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links that join all close fingerprints of the same bucket, as two columns."""
    bucket = prints & MASKS[choice]
    order = np.lexsort((bucket, choice))
    choice, bucket, prints = choice[order], bucket[order], prints[order]
    links, held, at, step = [np.empty((0, 2), np.int64)], 0, np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[(bucket[at] == bucket[at + step]) & (choice[at] == choice[at + step])]
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= MOST_DIFFERENT]
        links.append(np.stack([prints[close], prints[close + step]], axis=1))
        held += len(close)
        if held > LINKS_HELD:
            links = [_stars(links)]
            held = len(links[0])
    return _stars(links)


def _stars(links: list[np.ndarray]) -> np.ndarray:
    ids, low = smallest_reachable(np.concatenate(links))
    return np.stack([ids, low], axis=1)[ids != low]


def _links_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(close_links(rows["choice"].to_numpy(np.int64), rows["fingerprint"].to_numpy(np.int64)), columns=["a", "b"])


def close_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """Group texts that are linked by fingerprints of at most two differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable by links.  Shingles are
    ``width`` words joined by a space; words end at ASCII white space and A-Z
    count as a-z.  A text of fewer words is one shingle.  A null text or one
    without words has fingerprint zero and is linked like any other.  A row
    without an id takes part but never names a group, unless it has no other
    member.  Repeated rows are returned as often as they come; other columns
    are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInPandas(_fingerprints(width), f"doc_id {id_type}, fingerprint long"), "fingerprints")

    prints = stored(rows.select("fingerprint").distinct(), "distinct-fingerprints")
    parts = prints.count() * len(MASKS) // BUCKET_ROWS_PER_TASK + 1
    choices = F.array(*(F.struct(F.lit(k).cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bucket")) for k, mask in enumerate(MASKS.tolist())))
    buckets = prints.select("fingerprint", F.explode(choices).alias("at")).select("fingerprint", "at.choice", F.pmod(F.xxhash64("at.choice", "at.bucket"), F.lit(parts)).alias("part"))
    linked = components(buckets.groupBy("part").applyInPandas(_links_of_part, "a long, b long"))
    return with_smallest_id(rows, linked, "fingerprint").select("doc_id", "fingerprint", "component_id")
