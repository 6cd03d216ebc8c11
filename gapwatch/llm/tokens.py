"""Token ids of whole texts, with a cache of words already encoded."""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 700_000


class _Words(dict):
    """Ids of the words met so far, each after ``before``, as little-endian 32-bit integers.

    A full stop, comma or line break at a word is a piece of its own, so the
    word is looked up without it.  A word of Latin letters is one piece, whose
    letters the tokenizer rewrites one by one, so the vocabulary can encode it
    directly.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, bare: _Words | None = None):
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.bare = self if bare is None else bare
        self.signs = {sign: self.encode(sign) for sign in ".,\n"}
        self.model, self.space = tokenizer.model, self.piece(before + "a")[:-1]
        self.letters = {ord(letter): self.piece(letter) for letter in map(chr, range(256)) if letter.isalpha()}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, text: str) -> str:
        """What the vocabulary gets to see of a text that is one piece."""
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[-1][0]

    def encode_letters(self, word: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(self.space + word.translate(self.letters))], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        line, broken, rest = word.partition("\n")
        if broken and line[-1:].strip() and rest[:1].strip():
            return self[line] + self.signs["\n"] + self.bare[rest]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.signs[word[-1]]
        elif word.isalpha() and max(word) <= "\xff":
            ids = self.encode_letters(word)
        else:
            ids = self.encode(self.before + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


@cache
def _words(path: str) -> _Words:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return _Words(tokenizer, " ", _Words(tokenizer, ""))


def token_ids(text: str | None, path: str) -> bytes:
    """Ids of a text by the tokenizer file at ``path``, as little-endian 32-bit integers; null is empty.

    Both pre-tokenizers in use end a piece before a single space, so a text is
    encoded word by word and most words come from the cache.  Runs of spaces
    can form pieces of their own; a text that has them is encoded in one go.
    """
    words = _words(path)
    if not text or "  " in text:
        return words.encode(text or "")
    first, *rest = text.split(" ")
    return words.bare[first] + b"".join(map(words.__getitem__, rest))


def vocabulary_size(path: str) -> int:
    """One more than the highest id of the tokenizer file at ``path``."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1
