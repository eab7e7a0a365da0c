"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set.  Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Candidates come from an exact rule: cut the 64 bits into ``max_bits + 2``
strips and two fingerprints that close agree on at least two whole strips,
so they meet in the bucket of those strips.  Inside a bucket a table of
Hamming distances to many reference fingerprints decides first: by the
triangle inequality the distances of close fingerprints to any reference
differ by at most ``max_bits``.  Survivors are verified bit by bit.  No link
is missed, and equal fingerprints are compared once however many documents
share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.groups import deal_pairs, merge_labels, name_components, whole_groups
from tidebook.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
REFERENCES = 24        # fingerprints in the distance table
BLOCK = 1024           # members of a bucket compared in one group
_PIECE = 1 << 16       # shingles whose bits are counted at once


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; zero when it has no word."""
    # On bytes, lower() changes A-Z only and split() cuts at space and 0x09-0x0D.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[words - 1:] or ends[-1:]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _PIECE):
        hashes = np.array([digest(joined[s:e], seed)
                           for s, e in zip(starts[at:at + _PIECE], last[at:at + _PIECE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a column expression over a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _strips(max_bits: int) -> list[int]:
    """Signed bit masks of every pair of strips."""
    n = max_bits + 2
    cuts = [round(64 * i / n) for i in range(n + 1)]
    strips = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(strips, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_links(max_bits: int):
    references = np.random.default_rng(11).integers(0, 2**64, REFERENCES, dtype=np.uint64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            group = rows["group"].to_numpy()
            left, right = (rows[c].to_numpy() for c in ("left", "right"))
            prints = rows["print"].to_numpy().view(np.uint64)
            table = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)
            label = np.arange(len(group))
            at, step = np.arange(len(group)), 0
            while True:
                step += 1
                at = at[at + step < len(group)]
                at = at[group[at] == group[at + step]]
                if not len(at):
                    break
                a, b = at, at + step
                meet = (left[a] & right[b] | right[a] & left[b]) & (label[a] != label[b])
                a, b = a[meet], b[meet]
                near = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
                a, b = a[near], b[near]
                near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
                label = merge_labels(label, a[near], b[near])
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[moved].view(np.int64)),
                 pa.array(prints[label[moved]].view(np.int64))], ["a", "b"])

    return find


def _grouped(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every document's (doc_id, print), and every fingerprint's (print, component_id, root)."""
    prints = materialize(docs.select("doc_id", fingerprint_column("text", words).alias("print")))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    keys = F.array(*(F.struct(F.lit(i).alias("strips"),
                              F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(_strips(max_bits))))
    members = first.select("print", F.inline(keys))
    links = (deal_pairs(members, ["strips", "bits"], "print", BLOCK)
             .select("group", "left", "right", "print")
             .mapInArrow(_close_links(max_bits), "a long, b long"))
    component = name_components(first.withColumnRenamed("print", "id"), links)
    return prints, component.withColumnRenamed("id", "print")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Null and blank texts have fingerprint zero and
    link like any other.  Rows without doc_id keep a row; they link
    documents but never name a component, so theirs may be null.  Repeated
    rows stay repeated.  An empty table gives an empty result.
    """
    prints, component = _grouped(docs, words, max_bits)
    return prints.join(component, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one left of each group: that with the smallest doc_id.

    All columns are kept.  Of rows repeated under one doc_id one stays.  A row
    without doc_id stays only where no document of its group has one, and then
    as the only one.
    """
    prints, component = _grouped(docs, words, max_bits)
    kept = prints.join(component, "print").where("doc_id = component_id").select("doc_id").distinct()
    unnamed = component.where("component_id is null").groupBy("root").agg(F.min("print").alias("print"))
    rows = docs.where("doc_id is null").select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        fingerprint_column("text", words).alias("print"))
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(
        rows.join(unnamed, "print", "left_semi").dropDuplicates(["print"]).select("row.*")))
