"""Encode texts with a public tokenizer, reusing the ids of repeated words.

Both supported tokenizers split a text into words before they merge pieces,
so a text's ids are the joined ids of its words.  A bounded memory of words
already encoded saves most of the work; ids are kept as little-endian
unsigned 32-bit bytes, which join and checksum without further conversion.
"""

from __future__ import annotations

import re
import sys
from array import array
from types import ModuleType

WORD_MEMORY = 1_000_000
LONGEST_KEPT = 64

_NEXT_WORD = re.compile(r" (?=\w)")
_SENTENCE_END = re.compile(r"(?<=[.!?]) |\n")


# Byte-level vocabularies write each byte as one character: printable ones as
# themselves, the others, in order, as the characters from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class _NotAWord(Exception):
    """A piece that has no ids of its own because white space around it matters."""


def _load(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
    return tokenizer


class _Words(dict):
    """Ids of each word, encoded on first use and forgotten all at once when full."""

    def __init__(self, tokenizer, prefix: str, strict: bool) -> None:
        super().__init__()
        self.tokenizer, self.prefix, self.strict = tokenizer, prefix, strict
        self.model, self.folds = tokenizer.model, tokenizer.normalizer is not None
        self.marks = {mark: self.encode(mark) for mark in ".,"}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_letters(self, word: str) -> bytes:
        """Ids of a word of Latin letters, straight from the merges: it is one piece."""
        if self.folds:
            word = word.lower()
        letters = (self.prefix + word).encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.strict and (not word or word[0].isspace()):
            raise _NotAWord
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():  # the mark is a piece of its own
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif word.isalpha() and max(word) <= "\u00ff":
            ids = self.encode_letters(word)
        else:
            ids = self.encode(self.prefix + word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORD_MEMORY:
                self.clear()
            self[word] = ids
        return ids


def _shared_words(path: str, prefix: str, strict: bool) -> _Words:
    """The one memory of this worker process for a tokenizer.

    Worker code travels with each task, so its own globals do not last; a module
    registered with the interpreter does.
    """
    store = sys.modules.setdefault("_ratingsmith_words", ModuleType("_ratingsmith_words")).__dict__
    if (path, strict) not in store:
        store[path, strict] = _Words(_load(path), prefix, strict)
    return store[path, strict]


class SpacedEncoder:
    """Byte-level tokenizers, where a space belongs to the word after it."""

    def __init__(self, path: str) -> None:
        self.words = _shared_words(path, " ", strict=True)

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest))
        except _NotAWord:  # runs of white space: cut only before a letter or digit
            first, *rest = _NEXT_WORD.split(text)
            return self.words.encode(first) + b"".join(self.words.encode(" " + x) for x in rest)


class SentenceEncoder:
    """Tokenizers that drop white space; returns the ids of each sentence."""

    def __init__(self, path: str) -> None:
        self.words = _shared_words(path, "", strict=False)

    def __call__(self, text: str) -> list[bytes]:
        ids = self.words.__getitem__
        return [b"".join(map(ids, sentence.split(" "))) for sentence in _SENTENCE_END.split(text)]
