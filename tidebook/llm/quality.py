"""Text quality: logistic regression over hashed word n-grams.

The features are single words and word pairs, hashed; a feature's value is
its share of the text's n-grams.  Runs of symbols count as words, and a word
that repeats the one before it is written as a repeat mark, so that spam made
of one word looks alike whatever the word is.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.linear import BITS, SAMPLE_ROWS, Codes, Ftrl, fit, held_out, score_column

THRESHOLD = 0.3
SETTINGS = Ftrl(alpha=2.0, l1=0.0, passes=3)
_WORDS = re.compile(r"\w+|[^\w\s]+")
_REPEAT = 1
_PAIR = np.uint32(2654435761)
_SCALE = 30.0            # shares are small numbers; this brings them near one


def ngrams(bits: int = BITS):
    """A function from a text to its hashed n-grams and their shares."""
    codes, mask = Codes(), np.uint32((1 << bits) - 1)

    def of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = _WORDS.findall((text or "").lower())
        codes.trim()
        code = np.fromiter(map(codes.__getitem__, words), np.uint32, len(words))
        code[1:][code[1:] == code[:-1]] = _REPEAT
        code ^= code >> np.uint32(15)
        found = np.concatenate([code, code[:-1] * _PAIR ^ code[1:]]) & mask
        at, times = np.unique(found, return_counts=True)
        return at.astype(np.int64), times * (_SCALE / max(1, len(found)))

    return of


def quality_column(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Column:
    """Expression giving the quality, 0 to 1, of a ``text`` column.

    Learned from the documents of ``docs`` (doc_id, text) that ``labels``
    (doc_id, label) marks, at most ``rows`` of them.  Null and empty texts
    get the model's bias; without labels every score is 0.5.
    """
    return score_column("text", fit(docs, labels, ngrams, SETTINGS, rows), ngrams)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1: good text).

    ``labels`` (doc_id, quality) teaches only through ids that are not held
    out.  Repeated rows stay repeated; other columns are ignored.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       quality_column(docs, known, rows).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
              rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents, all columns kept, whose quality reaches the threshold."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_column(docs, known, rows) >= threshold)
