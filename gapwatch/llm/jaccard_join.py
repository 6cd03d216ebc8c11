"""Near-duplicate join on word n-grams by parity sketches.

Every shingle flips one bit of a text's sketch, so the bits in which two
sketches differ are at most the shingles in which the texts differ.  Texts as
similar as asked differ in at most ``d`` shingles, where ``d`` follows from
their sizes.  With the sketch cut into more than ``d`` chunks, two such texts
must agree on a whole chunk.  Texts that consist mostly of common shingles have
too few chunks that tell them apart.  Their first shingles, the rare ones
before the common, are keys as well, and two such texts share one of these.
The join has these steps:

1. Texts with the same shingle set become one class.
2. Each class sends the keys of its chunks, per band of sizes, to the part of
   the key space that holds them.  A part links classes with an equal key.
3. Linked classes form clusters, which hold every similar pair and some others.
4. Inside a cluster, sketches rule out most pairs and the real shingle sets
   decide the rest.  Only links that join two groups are kept, so a group of n
   copies gives about n rows and not n * n.
5. Clusters above ``block`` classes are cut into blocks.  Each block is compared
   within itself and with a few pivots of the cluster, which joins nearly all
   copies of one text into one group.  Then blocks are compared with each
   other, except two blocks of the same group, which have nothing left to join.
   No task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.common import per_batch, stored
from gapwatch.llm.components import components, with_smallest_id
from gapwatch.llm.shingles import mix, shingle_set

KEYS_PER_PART = 2_000_000
KEY_BYTES = 5
PIVOTS = 32
COMMON_SHARE = 1_000_000
COUNTED_AT_ONCE = 4_000_000


def most_different(total: int, similarity: tuple[int, int]) -> int:
    """The most shingles in which two sets of ``total`` shingles together may differ and still be similar."""
    part, whole = similarity
    return total * (whole - part) // (whole + part)


@lru_cache(maxsize=100_000)
def _band(size: int, similarity: tuple[int, int]) -> tuple[int, int, int]:
    """Number, lowest and highest size of the band that holds ``size``."""
    part, whole = similarity
    number, low = 0, 1
    while True:
        high = max(low, low * max(3 * part, 2 * whole) // (2 * part))
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


@lru_cache(maxsize=10_000)
def _chunks(low: int, high: int, similarity: tuple[int, int]) -> tuple[int, int]:
    """Chunks of a band's sketches, and how many of them may be empty.

    An empty chunk says nothing, so its key is left out.  That is safe as long
    as a text has no more empty chunks than there are chunks to spare.  The
    smallest text that meets the band is one similar to its lowest size.
    """
    needed = most_different(2 * high, similarity) + 1
    smallest = low * similarity[0] // similarity[1]
    for spare in range(needed):
        empty = (needed + spare) * math.exp(-smallest / (needed + spare))
        if spare >= empty + 3 * math.sqrt(empty):
            return needed + spare, spare
    spare = needed // 2 + 1  # short texts: some will have more empty chunks, and then send their first shingles too
    return needed + spare, spare


def sketch(shingles: np.ndarray, chunks: int) -> np.ndarray:
    """The parity sketch: ``chunks`` words of 64 bits, each shingle flipping one bit."""
    bit = (shingles >> np.uint64(20)) % np.uint64(chunks * 64)
    odd = np.bincount(bit.astype(np.int64), minlength=chunks * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def chunk_words(shingles: np.ndarray, chunks: int) -> np.ndarray:
    """The chunks of a sketch so wide that no two shingles share a bit, each folded into 64 bits by XOR."""
    words = np.zeros(chunks, np.uint64)
    np.bitwise_xor.at(words, ((shingles >> np.uint64(20)) % np.uint64(chunks)).astype(np.int64), shingles)
    return words


def chunk_keys(shingles: np.ndarray, similarity: tuple[int, int], common: np.ndarray) -> np.ndarray:
    """Keys of which two similar, unequal sets share at least one.

    ``common`` lists, in order, shingles of many texts.  They form one more chunk, which
    is never sent, so that a license line alone does not make two texts meet.
    Any list gives the same pairs in the end.

    The key of an empty chunk would bring together texts that have nothing in common, so it is
    never sent.  A set with too many empty chunks sends its first shingles
    instead, the common ones last.  Similar sets share one of as many as a set may lack of the other, and one more.
    """
    size, found, short = len(shingles), [], False
    if not size:
        return np.empty(0, np.uint64)
    number, low, high = _band(size, similarity)
    bands = [(number, low, high)]
    if size * similarity[1] // similarity[0] > high:
        bands.append(_band(high + 1, similarity))
    often = np.zeros(size, bool)
    if len(common):
        often = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    rare = shingles[~often]
    for number, low, high in bands:
        if not most_different(2 * high, similarity):
            continue  # such sets are equal or not similar
        chunks, spare = _chunks(low, high, similarity)
        words = chunk_words(rare, chunks)
        keys = mix(words + mix(np.arange(chunks, dtype=np.uint64) + np.uint64(number << 40)))
        filled = words != 0
        found.append(keys[filled])
        short |= bool(chunks - filled.sum() > spare)
    if short:
        first = size - -(-size * similarity[0] // similarity[1]) + 1
        found.append(mix(np.concatenate([rare, shingles[often]])[:first]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(width: int):
    def work(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, width) for text in batch.pop("text")]
        return batch.assign(n_shingles=[len(s) for s in sets], set_id=[_set_id(s) for s in sets])

    return per_batch(lambda: work)


def common_shingles(texts: DataFrame, width: int, total: int, least: int = 5) -> np.ndarray:
    """Shingles that many texts hold, counted over all texts; at most ``COMMON_SHARE`` of them.

    A shingle is common if at least ``least`` texts hold it and it is one in
    ``COMMON_SHARE`` of the ``total`` shingles of all texts.  Each task reports
    only shingles that repeat and have this share among the texts it counts at
    once, so the many rare ones are never shuffled.
    """

    def count(sets: list[np.ndarray]) -> pd.DataFrame:
        found, held = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        often = held >= max(2, held.sum() / COMMON_SHARE)
        return pd.DataFrame({"shingle": found[often].view(np.int64), "held": held[often]})

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, size = [], 0
        for batch in batches:
            for text in batch["text"].unique():
                sets.append(shingle_set(text, width))
                size += len(sets[-1])
                if size >= COUNTED_AT_ONCE:
                    yield count(sets)
                    sets, size = [], 0
        yield count(sets)

    counts = texts.select("text").mapInPandas(work, "shingle long, held long").groupBy("shingle").agg(F.sum("held").alias("held"))
    found = counts.where(F.col("held") >= max(least, total / COMMON_SHARE)).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _first_of_each(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the smallest id of each key, and link the other ids to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    lead = ids[new][np.cumsum(new) - 1] if len(keys) else ids
    other = ids != lead
    return keys[new], ids[new], np.unique(np.stack([ids[other], lead[other]], axis=1), axis=0)


def _keys_by_part(width: int, similarity: tuple[int, int], parts: int, common: np.ndarray):
    """Emit one row per batch and part of the key space, so rows stay few and compact.

    A row holds each id once, with the number of its keys, and the last ``KEY_BYTES`` bytes of each key.
    """

    def work(batch: pd.DataFrame) -> pd.DataFrame:
        sets = {_set_id(s): s for s in (shingle_set(text, width) for text in batch["text"])}
        keys = [chunk_keys(s, similarity, common) for s in sets.values()]
        ids = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(k) for k in keys])
        keys, ids, links = _first_of_each(np.concatenate([*keys, np.empty(0, np.uint64)]), ids)
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((ids, part))
        keys, ids, part = keys[order], ids[order], part[order]
        new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (part[1:] != part[:-1]))[: len(ids)])
        sizes = np.diff(new, append=len(ids)).astype("<u4")
        short = np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
        cuts = np.flatnonzero(np.diff(part[new], prepend=-1))
        rows = [
            (part[new[a]], short[new[a] : new[b] if b < len(new) else len(ids)].tobytes(), ids[new[a:b]].tobytes(), sizes[a:b].tobytes(), b"")
            for a, b in zip(cuts, [*cuts[1:], len(new)], strict=True)
        ]
        if len(links):
            rows.append((int(links[0, 0]) % parts, b"", b"", b"", links.tobytes()))
        return pd.DataFrame(rows, columns=["part", "keys", "ids", "sizes", "links"])

    return per_batch(lambda: work)


def _links_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    short = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :KEY_BYTES] = short
    ids = np.repeat(np.frombuffer(b"".join(rows["ids"]), np.int64), np.frombuffer(b"".join(rows["sizes"]), "<u4"))
    near = np.frombuffer(b"".join(rows["links"]), np.int64).reshape(-1, 2)
    return pd.DataFrame(np.concatenate([_first_of_each(keys.view(np.uint64).ravel(), ids)[2], near]), columns=["a", "b"])


def similar_links(ids: np.ndarray, sets: list[np.ndarray], similarity: tuple[int, int], group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all similar sets of a small collection; links inside a ``group`` or a joined one are left out."""
    part, whole = similarity
    sizes = np.array([len(s) for s in sets])
    words = np.stack([sketch(s, int(sizes.max()) // 16 + 1) for s in sets])
    group, links = group.copy(), []
    for i in range(len(sets) - 1):
        rest = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if not len(rest):
            continue
        differ = np.bitwise_count(words[rest] ^ words[i]).sum(axis=1, dtype=np.int64)
        for j in rest[differ * (whole + part) <= (sizes[rest] + sizes[i]) * (whole - part)]:
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if whole * both >= part * (sizes[i] + sizes[j] - both):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _links_of_tile(width: int, similarity: tuple[int, int]):
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cluster in rows.groupby("cluster"):
            sets = [shingle_set(text, width) for text in cluster["text"]]
            links += similar_links(cluster["id"].to_numpy(), sets, similarity, cluster["group"].to_numpy())
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return work


def _blocks(rows: str, block: int) -> Column:
    """How many blocks so many rows fill."""
    return F.expr(f"({rows} + {block - 1}) div {block}")


def _own_tiles(members: DataFrame, block: int) -> DataFrame:
    """Place every class in a tile: small clusters share tiles, a large one is cut into blocks that all get its pivots."""
    shared = F.pmod(F.xxhash64("cluster"), F.lit(members.count() // block + 1))
    blocks = _blocks("size", block)
    pivot = F.pmod(F.xxhash64("id", F.lit("pivot")), "size") < PIVOTS
    places = F.when(F.col("size") <= block, F.array(shared)).when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks)))
    of = F.when(F.col("size") <= block, 0).otherwise(F.col("cluster"))
    return members.select("id", "cluster", "text", F.col("id").alias("group"), of.alias("of"), F.explode(places).alias("place")).withColumn("tile", F.struct("of", "place"))


def _crossing_tiles(members: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Place the classes of large clusters in tiles so that any two of different groups meet in one.

    A group of at least ``block`` classes has blocks of its own, and the smaller groups of a
    cluster share blocks.  There is a tile for every two blocks, unless both are of one large group.
    """
    grouped = members.select("id", "cluster").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    counts = grouped.groupBy("cluster", "group").agg(F.count("*").alias("n"))
    large = F.col("n") >= block
    counts = counts.select("cluster", "group", "n", F.struct(large.alias("large"), F.when(large, F.col("group")).otherwise(0).alias("of")).alias("kind"))
    kinds = counts.groupBy("cluster", "kind").agg(F.sum("n").alias("n")).select("cluster", "kind", _blocks("n", block).alias("blocks"))

    other = kinds.select("cluster", F.col("kind").alias("kind2"), F.col("blocks").alias("blocks2"))
    pairs = kinds.join(other, "cluster").where("kind < kind2 or (kind = kind2 and not kind.large)")
    pairs = pairs.withColumn("x", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("y", F.explode(F.expr("sequence(0L, blocks2 - 1)")))
    pairs = pairs.where("kind < kind2 or x <= y").withColumn("tile", F.struct("cluster", "kind", "x", "kind2", "y"))
    sides = pairs.select("cluster", "kind", F.col("x").alias("own"), "tile").union(pairs.select("cluster", "kind2", "y", "tile")).distinct()

    placed = grouped.join(counts.drop("n"), ["cluster", "group"]).join(kinds, ["cluster", "kind"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    return placed.join(sides, ["cluster", "kind", "own"]).select("id", "cluster", "group", "tile").join(members.select("id", "text"), "id")


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: tuple[int, int] = (80, 100), block: int = 1024
) -> DataFrame:
    """Group texts that are linked by Jaccard similarity of their word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    ``width``-word shingles) and ``component_id``, the smallest id reachable by
    links.  Two texts are linked when ``similarity[1] * |A and B| >=
    similarity[0] * |A or B|``.  Words end at ASCII white space and A-Z count
    as a-z.  A text of fewer words is one shingle.  A null text or one without
    words has no shingles and is linked with nothing.  A row without an id
    takes part but never names a component, unless it has no other member.
    Repeated rows are returned as often as they come.  An empty table gives no
    rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    sets = stored(keyed.mapInPandas(_describe(width), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_id long"), "shingle-sets")

    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = max(1, min(1 << 17, 4 * most_different(total, similarity) // KEYS_PER_PART))
    by_part = texts.select("text").mapInPandas(_keys_by_part(width, similarity, parts, common_shingles(texts, width, total)), "part long, keys binary, ids binary, sizes binary, links binary")
    clusters = components(by_part.groupBy("part").applyInPandas(_links_of_part, "a long, b long"))
    clusters = stored(clusters.withColumnRenamed("component", "cluster"), "clusters")

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    chosen = sets.groupBy(F.col("set_id").alias("id")).agg(F.min("row_key").alias("row_key")).join(clusters, "id").join(sizes, "cluster")
    members = keyed.join(chosen, "row_key").groupBy("row_key", "id", "cluster", "size").agg(F.first("text").alias("text"))
    members = stored(members.drop("row_key"), "cluster-texts")

    compare = _links_of_tile(width, similarity)
    links = stored(_own_tiles(members, block).groupBy("tile").applyInPandas(compare, "a long, b long"), "similar")
    linked = components(links)
    large = members.where(F.col("size") > block)
    if not large.isEmpty():
        crossing = _crossing_tiles(large, linked.select("id", "component"), block).groupBy("tile").applyInPandas(compare, "a long, b long")
        linked = components(links.unionByName(crossing))

    some = F.col("n_shingles") > 0
    grouped = with_smallest_id(sets.where(some), linked, "set_id").unionByName(sets.where(~some).withColumn("component_id", F.col("doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id")
