from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from gapwatch.llm.simhash import close_links, close_texts, shingle_hashes
from tests.llm.rows import documents, invented, odd_texts


def _fingerprint(text: str | None) -> int:
    """Count the votes bit by bit."""
    hashes = [int(h) for h in shingle_hashes(text, 3)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_shingle_hashes_equal_the_built_in_hash_function(spark):
    words = "some words, Ünï 漢字 and_a_longer_word_that_fills_more_than_thirty-two_bytes x".split()
    shingles = [(" ".join(words[k : k + 3]),) for k in range(len(words) - 2)]
    expected = [row[0] for row in spark.createDataFrame(shingles, "s string").coalesce(1).select(F.xxhash64("s")).collect()]
    assert shingle_hashes("\t".join(words).replace("some", "SOME"), 3).view(np.int64).tolist() == expected


def test_groups_match_all_pairs_of_fingerprints(spark):
    texts = [*odd_texts()]
    for seed in range(5):
        words = invented(200 + seed, 400).split()
        for copy in range(25):  # copies that drift apart
            words[(copy * 37) % 400] = f"edit{copy}"
            texts.append((1000 * seed + 100 + copy, " ".join(words)))
    prints = [_fingerprint(text) for _, text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) < len(set(prints)) < len(texts)
    expected = []
    for (i, _), value, g in zip(texts, prints, group, strict=True):
        ids = [texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None]
        expected.append((i, f"{value:016x}", min(ids) if ids else i))
    found = close_texts(documents(spark, texts), width=3).collect()
    assert sorted(((i, f"{value % 2**64:016x}", c) for i, value, c in found), key=str) == sorted(expected, key=str)


def test_every_pair_of_close_fingerprints_shares_a_bucket():
    rare = np.array([-(2**63) + 12345], np.int64)
    for a, b in combinations(range(64), 2):
        near = rare ^ np.array([(1 << a | 1 << b)], np.uint64).view(np.int64)
        found = [close_links(np.full(2, choice), np.concatenate([rare, near])) for choice in range(28)]
        assert any(len(links) for links in found)
    far = np.concatenate([rare, rare ^ 7])
    assert not any(len(close_links(np.full(2, choice), far)) for choice in range(28))


def test_empty_tables_give_no_rows(spark):
    assert close_texts(documents(spark, [])).count() == 0
