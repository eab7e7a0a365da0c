"""Removal of every passage that occurs more than once, by prefix-free parsing.

Two occurrences of a string of ``length`` bytes lie next to each other in the
order of all the corpus' suffixes.  That order is not built over the corpus,
but over its phrases:

* **Triggers.**  Of the rolling hashes inside a string the smallest is its
  trigger, wherever the string occurs.  The strings that share a trigger make
  up a phrase, and every string belongs to exactly one.
* **Parse and dictionary.**  The parse lists each text's phrases by name; the
  dictionary holds every distinct phrase once.  Phrases whose trigger occurs
  once in the corpus are dropped at once, as most are in texts of their own.
  A phrase that the parse names twice is repeated from end to end.
* **Order.**  What is left are different phrases with a common trigger, as at
  the ends of a shared passage.  Their suffixes are sorted, and neighbours
  that agree in ``length`` bytes are repetitions.

So bytes are compared only around the ends of repeated passages, and copies of
a text cost no more than names.  A trigger shared by many different phrases,
such as a common line's, is not sorted in one task: there the strings are
grouped by hashes of 128 bits over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.groups import whole_groups
from tidebook.session import materialize

LENGTH = 200             # bytes of a string that may occur once only
SORTED_TOGETHER = 16     # most phrases of one trigger that one task sorts
_TRIGGER = 50            # bytes under a rolling hash, at most
_PART = 1 << 20          # strings of a text parsed at once
_STRINGS = 50_000        # strings sorted at once, about
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(31).integers(0, 2**64, (2, 256), dtype=np.uint64)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _powers(factor: int, n: int) -> np.ndarray:
    found = np.full(n, factor, np.uint64)
    found[0] = 1
    return np.cumprod(found)


class _Hashes:
    """Hashes of any stretches of a text, from sums over its beginnings."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, kind: int = 0):
        if len(self.up) <= len(data):
            _Hashes.up = _powers(_FACTOR, 2 * len(data) + 1)
            _Hashes.down = _powers(pow(_FACTOR, -1, 2**64), 2 * len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[kind][data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64)
        found ^= found >> _HALF
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> _HALF


def parse(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """A text's phrases: where their strings first and last start, their triggers' hashes and their names."""
    width = min(_TRIGGER, length)
    phrases = []
    for at in range(0, len(text) - length + 1, _PART):
        data = np.frombuffer(text, np.uint8, min(_PART + length - 1, len(text) - at), at)
        hashes, places = _Hashes(data), np.arange(len(data) - width + 1)
        rolling = hashes.of(places, places + width)
        # The smallest hash of each string; its place follows in the lower half, so the first of equals counts.
        least, reach = rolling & ~_LOW | places.astype(np.uint64), 1
        while reach < length - width + 1:
            step = min(reach, length - width + 1 - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        trigger = (least & _LOW).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(trigger[1:] != trigger[:-1]) + 1])
        last = np.concatenate([first[1:], [len(trigger)]]) - 1
        phrases.append((first + at, last + at, rolling[trigger[first]], hashes.of(first, last + length)))
    return tuple(np.concatenate(column) for column in zip(*phrases))


def repeated_strings(phrases: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each phrase, which of its strings occur again in any of them: neighbours in sorted order."""
    counts = np.array([len(p) - length + 1 for p in phrases])
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(p, np.uint8), length)
                              for p in phrases])
    order = np.argsort(strings.view(f"V{length}").ravel())
    ranked = strings[order]
    equal = (ranked[1:] == ranked[:-1]).all(axis=1)
    again = np.zeros(len(order), bool)
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    return np.split(again, np.cumsum(counts)[:-1])


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


_PLACE = "row long, tie int, first long, last long"


def _parsed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tie, text in zip(*(batch.column(c) for c in ("row", "tie", "text"))):
                data = text.as_buffer() if text.is_valid else b""
                if len(data) < length:
                    continue
                first, last, trigger, name = parse(data, length)
                same = lambda value, kind: pa.array(np.full(len(first), value.as_py(), kind))
                yield pa.RecordBatch.from_arrays(
                    [same(row, np.int64), same(tie, np.int32), pa.array(first), pa.array(last),
                     pa.array(trigger.view(np.int64)), pa.array(name.view(np.int64))],
                    ["row", "tie", "first", "last", "trigger", "name"])

    return run


def _cut(length: int):
    """The bytes of the phrases listed for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tie, text, phrases in zip(*(batch.column(c) for c in ("row", "tie", "text", "phrases"))):
                data, phrases = text.as_buffer().to_pybytes(), phrases.values
                first, last = phrases.field("first"), phrases.field("last")
                cut = [data[a:b + length] for a, b in zip(first.to_pylist(), last.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [phrases.field("trigger"), phrases.field("kinds"), pa.array([row.as_py()] * len(cut), pa.int64()),
                     pa.array([tie.as_py()] * len(cut), pa.int32()), first, pa.array(cut, pa.binary())],
                    ["trigger", "kinds", "row", "tie", "first", "phrase"])

    return run


def _sorted(length: int):
    """Repeated strings of phrases, whole triggers at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "trigger"):
            trigger = table["trigger"].to_numpy()
            ends = np.flatnonzero(np.append(trigger[1:] != trigger[:-1], True)) + 1
            strings = np.cumsum(pc.binary_length(table["phrase"]).to_numpy().astype(np.int64) - length + 1)
            start = 0
            while start < len(trigger):
                # Whole triggers, up to the one that makes the strings enough.
                enough = np.searchsorted(strings, (strings[start - 1] if start else 0) + _STRINGS) + 1
                end = int(ends[min(len(ends) - 1, np.searchsorted(ends, enough))])
                part = table.slice(start, end - start)
                start = end
                found = [_stretches(flags) for flags in repeated_strings(part["phrase"].to_pylist(), length)]
                each = pa.array(np.repeat(np.arange(len(found)), [len(a) for a, _ in found]))
                at = part["first"].combine_chunks().take(each).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part["row"].combine_chunks().take(each), part["tie"].combine_chunks().take(each),
                     pa.array(at + np.concatenate([a for a, _ in found])),
                     pa.array(at + np.concatenate([b for _, b in found]))], ["row", "tie", "first", "last"])

    return run


def _named(length: int):
    """Each string of phrases, by hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tie, first, phrase in zip(*(batch.column(c) for c in ("row", "tie", "first", "phrase"))):
                data = np.frombuffer(phrase.as_buffer(), np.uint8)
                at = np.arange(len(data) - length + 1)
                one, two = (_Hashes(data, kind).of(at, at + length).view(np.int64) for kind in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(at), pa.int64()), pa.array([tie.as_py()] * len(at), pa.int32()),
                     pa.array(at + first.as_py()), pa.array(one), pa.array(two)], ["row", "tie", "first", "one", "two"])

    return run


def _removed(length: int):
    """Each text without the strings that start in its stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, stretches in zip(batch.column("text"), batch.column("stretches")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                sizes.append(len(data))
                merged: list[list[int]] = []
                for first, last in sorted((s["first"], s["last"]) for s in stretches.as_py() or []):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last + length)
                    else:
                        merged.append([first, last + length])
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of any string of ``length`` bytes that starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Strings are taken from single texts as given, in UTF-8, overlapping ones
    too; every occurrence is removed, the first as well.  Returns doc_id,
    n_bytes (of the text), ``removed`` (the removed stretches, sorted, as
    start and end in bytes) and ``kept`` (the bytes left, in order; cuts may
    fall inside a character).  Null texts are empty.  Repeated rows are copies
    of each other, so long ones lose all their text.
    """
    # Copies of a text are told apart by their ids, so that they spread over tasks.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        F.coalesce("doc_id", F.xxhash64("text")).alias("row"), F.hash("text").alias("tie"), "doc_id", "text")
    parsed = texts.mapInArrow(_parsed(length), f"{_PLACE}, trigger long, name long")
    # Written tables, as joins with them can split a trigger that very many phrases have.
    shared = materialize(parsed.groupBy("trigger").count().where("count > 1").select("trigger"))
    parsed = materialize(parsed.join(shared, "trigger", "left_semi"))

    place = F.struct("row", "tie", "first", "last")
    dictionary = materialize(parsed.groupBy("trigger", "name").agg(F.count("*").alias("times"), F.min(place).alias("at")))
    whole = parsed.join(dictionary.where("times > 1"), ["trigger", "name"], "left_semi")
    kinds = materialize(dictionary.groupBy("trigger").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    listed = (dictionary.join(kinds, "trigger").groupBy("at.row", "at.tie")
              .agg(F.collect_list(F.struct("at.first", "at.last", "trigger", "kinds")).alias("phrases")))
    cut = materialize(texts.join(listed, ["row", "tie"]).select("row", "tie", "text", "phrases").mapInArrow(
        _cut(length), "trigger long, kinds long, row long, tie int, first long, phrase binary"))

    few, many = cut.where(F.col("kinds") <= SORTED_TOGETHER), cut.where(F.col("kinds") > SORTED_TOGETHER)
    ordered = few.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_sorted(length), _PLACE)
    named = many.mapInArrow(_named(length), "row long, tie int, first long, one long, two long")
    again = named.groupBy("one", "two").count().where("count > 1")
    grouped = named.join(again, ["one", "two"], "left_semi").withColumn("last", F.col("first"))

    stretches = (whole.select("row", "tie", "first", "last").unionByName(ordered)
                 .unionByName(grouped.select("row", "tie", "first", "last"))
                 .groupBy("row", "tie").agg(F.collect_list(F.struct("first", "last")).alias("stretches")))
    return texts.join(stretches, ["row", "tie"], "left").select("doc_id", "text", "stretches").mapInArrow(
        _removed(length), "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
