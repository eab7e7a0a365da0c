"""Periodic runs of words: found by dyadic square catching, and collapsed to one period.

A run is a stretch of at least three periods that no neighbouring word
extends.  Every completed block of 2**k words is a catcher: it looks for its
own words again at distances from 2**k to 2**(k+1), and each find is a square
in the making.  A run of three periods holds such a block within its first
period, so none is missed.  Finds are extended word by word as far as they
go, and those of one run merge into it.

The catchers of one size watch the same number of words each, so together they
compare a text once for each power of two: the work grows as n log n with the
number of words.  Comparisons are made on hashes of blocks, all catchers of a
size at once; extensions compare the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24         # shorter runs are left alone
_CHUNK = 64              # words first compared when a find is extended
_MIXERS = np.random.default_rng(23).integers(2**62, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def word_codes(words: list) -> np.ndarray:
    """Words as numbers that are equal exactly where the words are."""
    codes: defaultdict = defaultdict()
    codes.default_factory = codes.__len__
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def _extend(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    start, size = at, _CHUNK
    while start:
        low = max(0, start - size)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, size = low, 2 * size
    end, size = at, _CHUNK
    while end + period < len(codes):
        high = min(len(codes) - period, end + size)
        differ = np.flatnonzero(codes[end:high] != codes[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, size = high, 2 * size
    return start, end + period


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words and three periods, as (start, length, period), sorted by start, then period."""
    n = len(codes)
    found: dict[tuple[int, int], int] = {}
    owner, runs = None, []               # for each word the run that was last found over it
    # The largest blocks of which a shortest run holds one and its repetition.
    size = 1 << max(0, (least // 3).bit_length() - 1)
    level, width = 0, 1
    blocks = codes.astype(np.uint64) * _MIXERS[-1]
    shortest = True
    while n >= max(least, 3 * size):
        while width < size:
            blocks = blocks[:-width] * _MIXERS[level] + blocks[width:]
            level, width = level + 1, 2 * width
        starts, periods = [], []
        # Seen from their block, words size to 2 * size away are the next row; the first level has shorter periods too.
        for ahead in ((0, 1) if shortest else (1,)):
            rows = (len(blocks) - ahead * size) // size
            if rows > 0:
                watched = blocks[ahead * size:(ahead + rows) * size].reshape(rows, size)
                row, column = np.nonzero(watched == blocks[:rows * size:size, None])
                starts.append(row * size)
                periods.append(column + ahead * size)
            # What is left of the last row.
            left = blocks[(ahead + max(rows, 0)) * size:]
            if len(left) and max(rows, 0) * size < len(blocks):
                column = np.flatnonzero(left == blocks[max(rows, 0) * size])
                starts.append(np.full(len(column), max(rows, 0) * size))
                periods.append(column + ahead * size)
        start, period = np.concatenate(starts), np.concatenate(periods)
        real = period > 0
        start, period = start[real], period[real]
        if len(start) and owner is not None:
            # Within a run, its periods' multiples tell nothing new.
            begin, end, unit = np.array(runs)[owner[start]].T
            start, period = (a[(start < begin) | (start + period + size > end) | (period % unit > 0)]
                             for a in (start, period))
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        place = period * n + start
        at = 0
        while at < len(place):
            q = int(period[at])
            begin, end = _extend(codes, int(start[at]), q)
            if end - begin >= max(least, 3 * q) and (begin, end) not in found:
                found[begin, end] = q
                if owner is None:
                    owner, runs = np.zeros(n, np.int64), [(0, 0, 1)]
                owner[begin:end] = len(runs)
                runs.append((begin, end, q))
            # The other finds in the same stretch are part of it.
            at = max(at + 1, int(np.searchsorted(place, q * n + end - q - size, side="right")))
        size, shortest = 2 * size, False
    return sorted(((begin, end - begin, q) for (begin, end), q in found.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every document's runs, and its text with each run cut to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are separated by ASCII white space.  Returns doc_id, ``runs`` (an array of
    start, length and period in words, sorted by start, then period) and ``text`` (the words left,
    joined by single spaces).  A word goes if any run holds it after that
    run's first period.  Null and blank texts have no run and become empty;
    null ids and repeated rows are kept as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                found = find_runs(word_codes(words), least) if len(words) >= least else []
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: how many runs, the most repetitive one, and digests.

    The most repetitive run has the greatest length / period, compared
    exactly; of equal ones the first, then that of the shorter period.  Its
    columns are null without a run.
    """
    def more(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
