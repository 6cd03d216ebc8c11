from __future__ import annotations

import random
import re
import tracemalloc
import weakref
from collections import Counter, defaultdict

import numpy as np
import pytest

from gapwatch.llm import collocations as mining
from gapwatch.llm.phrase_index import phrases


@pytest.mark.parametrize(("length", "words"), [(1, 3), (50, 2), (2_000, 9)])
def test_the_index_counts_every_phrase_once(length, words):
    tokens = np.append(np.random.default_rng(length).integers(0, words, length), 0)
    expected = Counter(tuple(tokens[k : k + n].tolist()) for n in (2, 3, 4) for k in range(len(tokens) - n + 1))
    found = [(tuple(phrase), count) for rows, counts in phrases(tokens, 2, 4) for phrase, count in zip(rows.tolist(), counts.tolist(), strict=True)]
    assert sorted(found) == sorted((phrase, count) for phrase, count in expected.items() if 0 not in phrase)


def test_the_index_needs_little_memory_beside_its_tokens():
    tokens = np.append(np.random.default_rng(1).integers(0, 50_000, 2_000_000, np.int32), np.int32(0))
    tracemalloc.start()
    assert sum(int(counts.sum()) for _, counts in phrases(tokens, 2, 2)) > 1_900_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70 * len(tokens)


def test_a_shard_gives_up_its_words_before_they_are_counted():
    shard = mining.Shard()
    shard.add("the old mill by the river", "en")
    numbers = weakref.ref(shard.numbers["en"])
    tokens, hashes = shard.taken()
    assert len(tokens) == 7
    assert len(hashes) == 6
    assert numbers() is None


def _plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in (1, 2, 3, 4) for k in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 1}
        ranked = []
        for phrase, a in frequent.items():
            inside = (b for other, b in frequent.items() if len(other) > len(phrase) and any(other[k : k + len(phrase)] == phrase for k in range(len(other))))
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, b" ".join(phrase), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("shard_tokens", "top"), [(300, 7), (2_000_000, 2_000)])
def test_collocations_match_plain_counting(spark, shard_tokens, top):
    draw = random.Random(3)
    signs = ["the", "The", "old", "mill", "of", "stone", "río", "漢字", "x.", "a,b", "-", "\n", "\t", "\x0b", "\x00", "no-one", "\xa0"]
    rows = [(draw.choice(["en", "de", None, "und"]), " ".join(draw.choices(signs, k=draw.randrange(60)))) for _ in range(300)]
    rows += [("en", "once upon a time there was"), ("de", None), (None, "")] * 40
    frame = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = mining.collocations(frame, least=8, top=top, shard_tokens=shard_tokens).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(rows, 8, top))


def test_a_long_text_is_numbered_in_slices(monkeypatch):
    text = "The old mill. by the river, " * 50 + "end"
    whole, sliced = mining.Shard(), mining.Shard()
    whole.add(text, "en")
    monkeypatch.setattr(mining, "SLICE_BYTES", 40)
    sliced.add(text, "en")
    assert len(sliced.tokens) > 10
    assert whole.hashes == sliced.hashes
    pieces = [[run for run in "".join(map(chr, np.concatenate(shard.tokens))).split("\0") if run] for shard in (whole, sliced)]
    assert pieces[0] == pieces[1]


def test_an_empty_table_gives_no_rows(spark):
    assert mining.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
