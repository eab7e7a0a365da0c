"""Logistic regression over hashed features, trained by follow the regularised leader.

Feature extraction runs on the executors; training is one pass over a
bounded sample inside one task; the model is a plain weight vector of
``1 << bits`` numbers that travels to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18                # the model has 2**BITS weights
SAMPLE_ROWS = 20_000     # most labelled documents a model is trained on
_CACHED_WORDS = 100_000  # words whose codes a task remembers


@dataclass(frozen=True)
class Ftrl:
    """Settings of the per-coordinate update."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    passes: int = 2
    weight: float = 1.0      # how many times an example of label 1 counts


class Codes(dict):
    """Word to number, computed at first sight; ``trim`` keeps the memory bounded."""

    def __init__(self, code: Callable = lambda word: crc32(word.encode("utf-8", "surrogatepass"))):
        super().__init__()
        self.code = code

    def __missing__(self, word: str):
        value = self[word] = self.code(word)
        return value

    def trim(self) -> None:
        if len(self) > _CACHED_WORDS:
            self.clear()


class _Lists:
    """Lists of numbers taken from columns of bytes, end to end in one array."""

    def __init__(self, kind: str):
        self.kind, self.parts, self.sizes = np.dtype(kind), [], []

    def add(self, column: pa.BinaryArray) -> None:
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        self.sizes.append(np.diff(ends) // self.kind.itemsize)
        self.parts.append(np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]].copy().view(self.kind))

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All numbers, and where each list ends."""
        return np.concatenate(self.parts), np.cumsum(np.concatenate(self.sizes), dtype=np.int64)


class _Examples:
    """Training examples in a given order; values that were left out are ones."""

    def __init__(self, places, values, marks: np.ndarray, order: np.ndarray):
        self.places, self.values, self.marks, self.order = places, values, marks, order.tolist()

    def __iter__(self):
        part = lambda lists, i: lists[0][lists[1][i - 1] if i else 0:lists[1][i]]
        for i in self.order:
            at, x = part(self.places, i), part(self.values, i)
            yield at, x if len(x) else np.ones(len(at), np.float32), self.marks[i]


def train(examples: Iterator[tuple[np.ndarray, np.ndarray, int]] | list, ftrl: Ftrl,
          bits: int = BITS) -> np.ndarray:
    """Weights from (distinct feature numbers, values, 0 or 1) examples; the last weight is the bias."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        part = z[at]
        shrunk = np.sign(part) * np.maximum(np.abs(part) - ftrl.l1, 0)
        return -shrunk / ((ftrl.beta + np.sqrt(n[at])) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.passes):
        for at, x, y in examples:
            at, x = np.append(at, size - 1), np.append(x, 1.0)
            w = weights(at)
            miss = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y
            g = miss * (ftrl.weight if y else 1.0) * x
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ftrl.alpha
            z[at] += g - sigma * w
            n[at] += g * g
    return weights(np.arange(size)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, features: Callable, ftrl: Ftrl,
        rows: int = SAMPLE_ROWS, bits: int = BITS) -> np.ndarray:
    """Train on documents (doc_id, text) that ``labels`` (doc_id, label 0/1) marks.

    At most ``rows`` labelled documents are used, drawn by a hash of doc_id;
    null labels and ids are left out.  ``features`` is called once in each
    task and returns a function from a text to (feature numbers, values).
    Without any labelled row all weights are zero.
    """
    drawn = (labels.where("label is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(rows))
    # At most ``rows`` ids go to every task, so the texts stay where they are.
    marked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = features()
        for batch in batches:
            found = [(at.astype("<i4").tobytes(), b"" if (x == 1).all() else x.astype("<f4").tobytes())
                     for at, x in map(of, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "at": [at for at, _ in found], "x": [x for _, x in found]})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few large arrays, as many small ones would leave the worker's memory in pieces.
        ids, marks, places, values = [], [], _Lists("<i4"), _Lists("<f4")
        for batch in filter(len, batches):
            ids.append(batch.column("doc_id").to_numpy())
            marks.append(batch.column("label").to_numpy())
            places.add(batch.column("at"))
            values.add(batch.column("x"))
        if ids:
            known, order = np.unique(np.concatenate(ids), return_index=True)    # one text per id, should a document be repeated
            order = order[np.random.default_rng(1).permutation(len(known))]
            weights = train(_Examples(places.joined(), values.joined(), np.concatenate(marks), order), ftrl, bits)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    found = (marked.mapInPandas(extract, "doc_id long, label int, at binary, x binary")
             .repartition(1).mapInArrow(learn, "weights binary").collect())
    if not found:
        return np.zeros((1 << bits) + 1, np.float32)
    return np.frombuffer(bytes(found[0]["weights"]), np.float32)


def score_column(text: Column | str, weights: np.ndarray, features: Callable) -> Column:
    """The probability of label 1 for each text: a sparse dot product through the logistic function."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = features()
        for texts in batches:
            margin = np.empty(len(texts))
            for i, text in enumerate(texts):
                at, x = of(text)
                margin[i] = weights[at] @ x + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the ids never used to learn labels; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
