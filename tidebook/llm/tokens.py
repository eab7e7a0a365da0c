"""Token ids of whole texts from a tokenizer file, for little more than a look-up per word.

Byte-pair tokenizers never merge across the space before a word, so a text's
ids are those of its words one after another.  A worker encodes a word with
the tokenizer once and remembers its ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice
from types import ModuleType

from tokenizers import Tokenizer

ID_BYTES = 4             # ids are little-endian unsigned 32-bit integers
_CACHED_WORDS = 600_000  # words in each of the cache's two generations
_KEPT_WORDS = 50_000     # words that a worker remembers between tasks; the first ones met are frequent
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r"\s\s")
_LINE_START = re.compile(r"(?<=\S\n)(?=\S)")
# Letters never share a token with punctuation after them, unless it is an apostrophe.
# In lower case a dotted capital I ends in a mark, which may.
_LETTERS_FIRST = re.compile(r"([^\W\d_\u0130]+)([!-&(-/:-@\[-`{-~\n].*)", re.DOTALL)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """How the tokenizer writes single letters before it merges them."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        written = self[letter] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return written


class _Words(dict):
    """Ids of words as bytes.  When full, words not met again since the last time are forgotten.

    ``alone`` has the ids of text that no space precedes; it is the cache itself if left out.
    """

    def __init__(self, tokenizer: Tokenizer, prefix: str, alone: _Words | None = None):
        super().__init__()
        self.tokenizer, self.prefix, self.older = tokenizer, prefix, {}
        self.model, self.letters = tokenizer.model, _Letters(tokenizer)
        self.alone = self if alone is None else alone

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isalpha():
                ids = self._letters_only(word)
            elif "\n" in word and len(lines := _LINE_START.split(word)) > 1:
                # Rarely met again, so not worth remembering.
                return self[lines[0]] + b"".join(map(self.alone.__getitem__, lines[1:]))
            elif parts := _LETTERS_FIRST.fullmatch(word):
                ids = self[parts[1]] + self.alone[parts[2]]
            else:
                ids = _encode(self.tokenizer, self.prefix + word)
        self[word] = ids
        return ids

    def _letters_only(self, word: str) -> bytes:
        if max(word) >= "\u0100":
            return _encode(self.tokenizer, self.prefix + word)
        # Latin letters are one unit to merge, so the steps before can be skipped.
        unit = "".join(map(self.letters.__getitem__, self.prefix + word))
        return _packed([token.id for token in self.model.tokenize(unit)])

    def trim(self) -> None:
        if len(self) > _CACHED_WORDS:
            self.older = dict(self)
            self.clear()

    def forget(self) -> None:
        """Keep a bounded part for the worker's next task."""
        self.older = dict(islice(self.items(), _KEPT_WORDS))
        self.clear()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _packed(tokenizer.encode(text, add_special_tokens=False).ids)


def _worker_words(definition: str) -> tuple[_Words, _Words]:
    """The caches of this process.  Worker processes outlive tasks, so they are kept as a module."""
    kept = sys.modules.setdefault("_tidebook_words", ModuleType("_tidebook_words")).__dict__
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in kept:
        tokenizer = Tokenizer.from_str(definition)
        alone = _Words(tokenizer, "")
        kept[key] = alone, _Words(tokenizer, " ", alone)
    return kept[key]


@contextmanager
def encoder(definition: str) -> Iterator[Callable[[str | None], bytes]]:
    """For a task, a function from a text to its ids as bytes; null is empty.

    ``definition`` is the content of a tokenizers JSON file.  No special
    tokens are added; where a text holds the name of one, the name is one id.
    """
    first, others = _worker_words(definition)
    names = [token.content for token in first.tokenizer.get_added_tokens_decoder().values()]

    def ids(text: str | None) -> bytes:
        if not text:
            return b""
        if any(name in text for name in names):
            return _encode(first.tokenizer, text)
        first.trim()
        others.trim()
        if _SPACES.search(text) or text[0] == " " or text[-1] == " ":
            start, *rest = _WORD_START.split(text)
        else:
            start, *rest = text.split(" ")
        return first[start] + b"".join(map(others.__getitem__, rest))

    try:
        yield ids
    finally:
        first.forget()
        others.forget()


def read_definition(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
