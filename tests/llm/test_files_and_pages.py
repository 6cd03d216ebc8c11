from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapwatch.llm.packing import fill, packed
from gapwatch.llm.token_store import pack_block, token_files, unpack_block
from gapwatch.llm.tokens import token_ids
from gapwatch.llm.warc import archived, read_archives, write_archives
from gapwatch.session import workspace
from tests.llm.rows import documents, invented, odd_texts


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoded(name: str, text: str | None) -> bytes:
    tokenizer = Tokenizer.from_file(_path(name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_those_of_the_whole_text(name):
    texts = [text for _, text in odd_texts()] + ["a b", " a", "a ", "a\n b", "a \nb", "a \n b\n\n c", "it's we'll <|endoftext|> x", "a   b  ", "e ́ ́x", "\x1c a　b 12 345"]
    for text in texts:
        assert token_ids(text, _path(name)) == _encoded(name, text), text


def test_blocks_of_ids_round_trip():
    draw = np.random.default_rng(1)
    for ids in (np.array([7]), np.full(4096, 9), draw.integers(0, 50_000, 4096), np.append(draw.integers(0, 30, 1000), [2**32 - 1, 0]), np.array([0, 2**32 - 1])):
        ids = ids.astype("<u4")
        assert (unpack_block(b"xy" + pack_block(ids), 2) == ids).all()


def test_token_files_return_every_document_in_order(spark):
    texts = odd_texts()
    rows = sorted(token_files(documents(spark, texts), _path("byte_bpe_50k.json"), 2).collect(), key=lambda row: row["start"])
    end = np.array([2], "<u4").tobytes()
    expected = sorted(((i, _encoded("byte_bpe_50k.json", text) + end) for i, text in texts), key=str)
    assert sorted(((row["doc_id"], bytes(row["ids"])) for row in rows), key=str) == expected
    assert [row["start"] for row in rows] == list(np.cumsum([0] + [row["n_tokens"] for row in rows[:-1]]))
    ids = [row["doc_id"] for row in rows if row["doc_id"] is not None]
    assert ids == sorted(ids)
    assert token_files(documents(spark, []), _path("byte_bpe_50k.json"), 2).count() == 0


def test_packing_places_every_token_once(spark):
    texts = odd_texts()
    rows = packed(documents(spark, texts), _path("word_bpe_49k.json"), 1, window=256, shard_docs=6).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["start"], bytes(row["ids"])))
    for parts in map(sorted, sequences.values()):
        assert [offset for offset, _ in parts] == list(np.cumsum([0] + [length for _, length in parts[:-1]]))
        assert sum(length for _, length in parts) <= 256
    assert sum(sum(length for _, length in parts) == 256 for parts in sequences.values()) >= len(sequences) - 4
    for i, text in texts:
        if i not in (None, 10):  # ids of one row only
            assert b"".join(ids for _, ids in sorted(pieces[i])) == _encoded("word_bpe_49k.json", text) + np.array([1], "<u4").tobytes()
    assert packed(documents(spark, []), _path("word_bpe_49k.json"), 1).count() == 0


def test_related_documents_share_sequences_across_shards(spark):
    # Made-up texts on forty subjects, each with four words of its own.
    draw = np.random.default_rng(5)
    names = [["".join(draw.choice(list("bdfgklmnprstvz"), 1)[0] + draw.choice(list("aeiou"), 1)[0] for _ in range(4)) for _ in range(4)] for _ in range(40)]
    texts = [(k, " ".join(draw.permutation([*invented(k, 20).split(), *names[k % 40] * 3]))) for k in range(800)]
    rows = packed(documents(spark, texts), _path("word_bpe_49k.json"), 1, window=512, shard_docs=40).collect()
    sequences = defaultdict(set)
    for row in rows:
        sequences[row["sequence_id"]].add(row["doc_id"])
    together = [a % 40 == b % 40 for held in sequences.values() for a in held for b in held if a != b]
    assert np.mean(together) > 0.3


def test_documents_with_a_rare_word_in_common_share_a_shard(spark):
    # Made-up texts: five documents for each of 1,600 words that no others hold.
    vocabulary = Tokenizer.from_file(_path("word_bpe_49k.json")).get_vocab()
    words = [word for word in sorted(vocabulary) if word.isascii() and word.isalpha() and word.islower() and len(token_ids(word, _path("word_bpe_49k.json"))) == 4][-1600:]
    texts = [(k, f"{words[k % 1600]} and so on") for k in range(8000)]
    shards = defaultdict(set)
    for row in packed(documents(spark, texts), _path("word_bpe_49k.json"), 1, window=256, shard_docs=400).select("doc_id", "sequence_id").collect():
        shards[row["doc_id"] % 1600].add(row["sequence_id"] >> 32)
    assert sum(len(held) > 1 for held in shards.values()) < 40


def test_short_documents_fill_a_sequence_with_related_ones():
    docs = [np.array([k % 4, 10 + k, 1000], "<u4") for k in range(800)]
    pieces = fill(docs, 450)
    assert sorted(doc for doc, start, *_ in pieces if start == 0) == list(range(800))
    assert {doc % 4 for doc, _, _, sequence, _ in pieces if sequence == 0} == {0}


def test_archives_return_every_page(spark):
    big, other = "<p>" + "same " * 40, "x" * 100
    rows = [(5, "http://a.org/\r\nx é", big), (3, None, big), (9, "u", big), (3, None, big), (1, "u", "small"), (2, "u", "small"), (4, "u", None), (None, "u", big), (6, "u", other), (7, "u", "\r\n\r\n" + other)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    expected, first = [], True
    for page, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        again = html == big and page is not None and not (page == 3 and first)
        first = first and page != 3
        data = (html or "").encode()
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else None))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, archived(pages).select(columns).collect()), key=str) == sorted(expected, key=str)
    manifest = write_archives(pages, workspace(spark, "test-archives"), archive_bytes=600)
    assert manifest.count() > 1
    assert read_archives(manifest).count() == len(rows)
    assert archived(pages.limit(0)).count() == 0
