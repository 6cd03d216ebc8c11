from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from gapwatch.llm.components import components, smallest_reachable
from gapwatch.llm.exact_dedup import exact_duplicates
from gapwatch.llm.jaccard_join import _keys_by_part, _links_of_part, chunk_keys, common_shingles, similar_texts
from gapwatch.llm.shingles import shingle_set
from tests.llm.rows import documents, invented, odd_texts


def _by_id(id_):
    return (id_ is None, id_ or 0)


@pytest.mark.parametrize("block_chars", [7, 16_384])
def test_exact_duplicates_match_a_plain_grouping(spark, block_chars):
    texts = [(i, t if t is None or len(t) < 5000 else t[:3000]) for i, t in odd_texts()]
    groups, expected = defaultdict(list), []
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    for i, t in plain:
        groups[t].append(i)
    stayed = set()
    for i, t in sorted(plain, key=lambda row: _by_id(row[0])):
        keep = min(groups[t], key=_by_id)
        expected.append((i, keep, len(groups[t]), i == keep and t not in stayed, hashlib.sha256(t.encode()).hexdigest()))
        stayed.add(t)
    found = exact_duplicates(documents(spark, texts), block_chars=block_chars).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "similarity"), [(3, (90, 100)), (5, (80, 100))])
def test_similar_texts_match_all_pairs(spark, width, similarity):
    texts = odd_texts()
    for seed in range(4):
        words = invented(100 + seed, 120).split()
        for copy in range(12):  # chains of copies that drift apart
            words[(copy * 17) % 120] = f"edit{copy}"
            texts.append((1000 * seed + 100 + copy, " ".join(words)))
    sets = [_shingles(t, width) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and similarity[1] * len(sets[a] & sets[b]) >= similarity[0] * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for (i, _), s, g in zip(texts, sets, group, strict=True):
        ids = [texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None]
        expected.append((i, len(s), min(ids) if ids and s else i))
    found = similar_texts(documents(spark, texts), width=width, similarity=similarity, block=8).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_large_groups_of_near_copies_keep_links_between_blocks(spark):
    base = [f"w{k}" for k in range(120)]
    copies = [" ".join([*base[:k], f"x{k}", *base[k + 1 :]]) for k in range(1, 60)]
    chain = [" ".join([f"w{k}" for k in range(step, step + 120)]) for step in range(0, 200, 8)]
    texts = list(enumerate([*copies, *chain, "a text of its own"], start=1))
    found = {row["doc_id"]: row["component_id"] for row in similar_texts(documents(spark, texts), block=4).collect()}
    assert found == {i: 1 for i, _ in texts[:-1]} | {len(texts): len(texts)}


def test_unrelated_texts_hardly_ever_share_a_cluster():
    draw, batches = np.random.default_rng(8), []
    common = np.empty(0, np.uint64)
    for start in range(0, 2_000, 200):
        texts = pd.DataFrame({"text": [" ".join(map(str, draw.integers(0, 2**40, draw.integers(1_000, 6_000)))) for _ in range(200)]})
        batches.append(next(_keys_by_part(5, (80, 100), 1, common)(iter([texts]))))
    links = _links_of_part(pd.concat(batches)).to_numpy()
    _, clusters = smallest_reachable(links)
    assert len(clusters) < 40
    assert np.bincount(np.unique(clusters, return_inverse=True)[1]).max() < 10


def test_texts_of_common_shingles_only_meet_just_their_own_copies():
    families = [[f"{family}x{k}" for k in range(300)] for family in range(12)]
    sets = [[shingle_set(" ".join([*words[:k], "edit", *words[k + 1 :]]), 5) for k in range(20, 280, 20)] for words in families]
    common = np.sort(np.concatenate([shingle_set(" ".join(words), 5) for words in families]))
    keys = [[set(chunk_keys(s, (80, 100), common).tolist()) for s in family] for family in sets]
    assert all(a & b for family in keys for a, b in combinations(family, 2))
    assert not any(set.union(*a) & set.union(*b) for a, b in combinations(keys, 2))


def test_common_shingles_are_counted_over_all_texts(spark):
    lines = [f"license {k} applies to all" for k in range(40)]
    texts = [(i, f"{lines[i // 12]} n{i}" if i < 480 else f"only {i}") for i in range(24_000)]
    total = sum(len(shingle_set(text, 5)) for _, text in texts)
    found = common_shingles(documents(spark, texts), 5, total)
    assert found.tolist() == sorted(int(shingle_set(line, 5)[0]) for line in lines)


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_components_of_a_long_chain_and_a_star(spark, links_per_task):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 200)] + [(7, 7)]
    found = {row["id"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 300)}


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    assert exact_duplicates(none).count() == 0
    assert similar_texts(none).count() == 0
