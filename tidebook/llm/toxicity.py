"""Toxicity of texts whose insults may be disguised.

A disguised word is read as the noisy output of a plain one: digits and
symbols stand for letters, letters are repeated or set apart by spaces or
dots.  Its possible readings form a character lattice, and Viterbi decoding
under a character language model finds the likeliest.  The language model is
counted over the whole corpus.  A sparse logistic regression over the
distinct restored words and their stems then scores the text.

Plain words have one reading only and skip the decoder, and each task
remembers the words it has restored, so the cost per word stays small.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.linear import BITS, SAMPLE_ROWS, Codes, Ftrl, fit, held_out, score_column

THRESHOLD = 0.5
SETTINGS = Ftrl(alpha=1.0, l1=5.0, passes=5, weight=3.0)
ORDER = 4                # the language model counts runs of four characters
STEM = 4                 # leading bytes of a word that stand for its inflected forms
SYMBOLS = 28             # word end, a to z, any other letter

# Letters that a digit or symbol may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
              "€": "e", "£": "l", "¥": "y"}
_LEET = re.escape("".join(STANDS_FOR))
_DISGUISED = re.compile(rf"[a-z][{_LEET}]+[a-z]|^[{_LEET}]+[a-z]|[a-z][0-9@$|+!]+$|([a-z])\1\1"
                        rf"|^[@$|+!]{{2,}}$|^@[{_LEET}]+$")
# Two symbols or more at the end, read backwards so that long words take one pass.
_SYMBOLS_LAST = re.compile(r"[@$|+!][^a-z0-9@$|+!]*[@$|+!]")
_EDGES = " \t.,;:?\"'`)]}>*%&#~^_-…«»“”„’"
# Letters set apart, between punctuation; a lone dash or star may stand among them.
_APART = re.compile(r"(?<!\S)[\"'`(\[{<«“„]*((?:[^\s.\-_*~][ .\-_*~]{1,2}|[.\-_*~] ){2,}\S)"
                    rf"[!$|+@{re.escape(_EDGES.strip())}]*+(?!\S)")
# Symbols that may also be punctuation at the end of a word, and how unlikely that is
# for one or two of them; for more it is as likely as for an exclamation mark.
_MARKS = {"!": -1.0, "$": -6.0, "|": -6.0, "+": -6.0, "@": -6.0}
_TAIL = "".join(_MARKS) + _EDGES
_UNDOUBLED = -6.0        # two equal characters seldom stand for one letter, more of them often do


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else SYMBOLS - 1


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each run of ``ORDER`` characters occurs in all texts of ``docs``.

    Every task counts its own texts into one fixed table, so what is
    shuffled and collected is bounded by the number of possible runs.
    """
    symbol = np.zeros(256, np.int32)
    symbol[ord("a"):ord("z") + 1] = symbol[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    symbol[128:] = SYMBOLS - 1
    size = SYMBOLS ** ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if not text.is_valid:
                    continue
                code = symbol[np.frombuffer(text.as_buffer(), np.uint8)]
                code = np.concatenate([np.zeros(ORDER - 1, np.int32), code, [0]])
                run = code[:-ORDER + 1].copy()
                for k in range(1, ORDER):
                    run *= SYMBOLS
                    run += code[k:len(code) - ORDER + 1 + k]
                if len(run) > size // 8:
                    total += np.bincount(run, minlength=size)
                else:
                    np.add.at(total, run, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "times"])

    found = (docs.select("text").mapInArrow(count, "run long, times long")
             .groupBy("run").agg(F.sum("times").alias("times")).toPandas())
    total = np.zeros(size)
    total[found["run"].to_numpy(np.int64)] = found["times"].to_numpy(np.float64)
    return total


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after the ones before it, smoothed by shorter runs."""
    shaped = counts.reshape((SYMBOLS,) * ORDER)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for k in reversed(range(ORDER)):
        times = shaped.sum(axis=tuple(range(k)))
        chance = (times + 5 * chance) / (times.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32).ravel()


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised word, by Viterbi over its lattice.

    Spaces and dots between letters may be dropped or end a word, so the
    reading can hold several words.  Symbols at the end are letters or
    punctuation, whichever is likelier.
    """
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    room = SYMBOLS ** (ORDER - 1)
    chance = model.data
    tail = len(word.rstrip(_TAIL))
    for run in re.finditer(r"(?s)(.)\1*", word):
        letter, times = run[1], len(run[0])
        if letter in " .-_*~":
            options = [("", 0.0), (" ", -2.0)]
        elif run.start() >= tail and letter in _EDGES:
            continue
        else:
            readings = STANDS_FOR.get(letter, letter)
            options = [(r * min(times, 2), 0.0) for r in readings]
            if times > 1:
                options += [(r, _UNDOUBLED if times == 2 else 0.0) for r in readings]
            if run.start() >= tail:
                options.append(("", _MARKS["!" if times > 2 else letter]))
        best: dict[int, tuple[float, tuple | None]] = {}
        for before, (score, text) in paths.items():
            for piece, cost in options:
                at, total = before, score + cost
                for c in piece:
                    at = at * SYMBOLS + _symbol(c)
                    total += chance[at]
                    at %= room
                if at not in best or best[at][0] < total:
                    best[at] = (total, (text, piece) if piece else text)
        paths = best
    text = max(paths.items(), key=lambda path: path[1][0] + chance[path[0] * SYMBOLS])[1][1]
    pieces = []
    while text:
        text, piece = text
        pieces.append(piece)
    return "".join(reversed(pieces))


def plain_word(word: str, model: np.ndarray) -> str:
    """A lower-case word without its punctuation and accents, restored if it is disguised."""
    word = word.strip(_EDGES)
    if not word.isascii():
        word = "".join(c for c in unicodedata.normalize("NFKD", word)
                       if unicodedata.category(c) not in ("Mn", "Cf"))
    if _DISGUISED.search(word) or _SYMBOLS_LAST.match(word[::-1]) or _APART.fullmatch(word):
        return restore(word, model)
    return word


def restored_words(model: np.ndarray, bits: int = BITS):
    """Returns, for a task, a function from a text to the numbers of its distinct restored words."""
    mask = (1 << bits) - 1

    def build():
        def code(word: str) -> tuple[int, int]:
            plain = plain_word(word, model).encode("utf-8", "surrogatepass")
            return crc32(plain) & mask, crc32(b"^" + plain[:STEM]) & mask

        codes = Codes(code)
        readings = Codes(lambda run: restore(run, model).split())

        def of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            codes.trim()
            readings.trim()
            text = (text or "").lower()
            words = set(text.split())
            for apart in _APART.finditer(text):
                # Long runs are read piece by piece, overlapping by half.
                run = apart[1]
                for at in range(0, len(run), 40):
                    words.update(readings[run[at:at + 80]])
            pairs = chain.from_iterable(map(codes.__getitem__, words))
            at = np.unique(np.fromiter(pairs, np.int64, 2 * len(words)))
            return at, np.ones(len(at))

        return of

    return build


def toxicity_column(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Column:
    """Expression giving the toxicity, 0 to 1, of a ``text`` column.

    The language model counts every text of ``docs``; the word weights are
    learned from those that ``labels`` (doc_id, label) marks, at most
    ``rows`` of them.  Null and empty texts get the model's bias; without
    labels every score is 0.5.
    """
    features = restored_words(language_model(count_characters(docs)))
    return score_column("text", fit(docs, labels, features, SETTINGS, rows), features)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1: toxic).

    ``labels`` (doc_id, toxic) teaches only through ids that are not held
    out.  Repeated rows stay repeated; other columns are ignored.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity_column(docs, known, rows).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
               rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents, all columns kept, whose toxicity stays below the threshold."""
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_column(docs, known, rows) < threshold)
