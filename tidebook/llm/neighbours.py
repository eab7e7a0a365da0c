"""Nearest neighbours by inner product with multiprobe p-stable hashing.

The vectors get one more component that makes them all equally long; then the
largest inner product with a query is the smallest distance to it.  Each of
several tables projects the vectors on random Gaussian (2-stable) directions
and cuts every projection into cells; the cells of a vector are its bucket.
A query visits the buckets in order of estimated success, which falls with the
squared distance from its projections to the bucket's cells.  The best rows of
all visited buckets are merged and ranked by the exact inner product.

The defaults find nine in ten of the true neighbours even among vectors
without any structure, which takes looking at most of the table.  Vectors that
form clusters allow more ``projections`` and far fewer rows looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidebook.llm.groups import whole_groups
from tidebook.llm.vectors import group_bounds, matrix, usable
from tidebook.session import materialize

NEIGHBOURS = 20
TABLES = 4
PROJECTIONS = 6
PROBES = 16              # buckets a query visits in each table
WIDTH = 9.0              # of a cell, in standard deviations of a projection
CELLS = 2                # cells per projection; the outermost are open
BLOCK = 2048
_EQUAL = 1e-12           # sums in another order differ by less


class _Table:
    """One hash table's directions, and its buckets as rows of cell numbers."""

    def __init__(self, number: int, length: int, projections: int):
        random = np.random.default_rng([number, length, projections])
        self.directions = random.normal(size=(length + 1, projections))
        self.shift = random.uniform(-0.3, 0.3, projections)
        self.buckets = np.array(list(product(range(-(CELLS // 2), CELLS - CELLS // 2),
                                             repeat=projections)))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.shift) / WIDTH

    def bucket(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.floor(self.project(vectors)).astype(int) + CELLS // 2
        return np.clip(cells, 0, CELLS - 1) @ CELLS ** np.arange(cells.shape[1])[::-1]

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` buckets with the best chances for each query, best first."""
        at = self.project(vectors)[:, None]
        low = np.where(self.buckets == self.buckets.min(), -np.inf, self.buckets)
        high = np.where(self.buckets == self.buckets.max(), np.inf, self.buckets + 1)
        away = np.maximum(0, np.maximum(low - at, at - high))
        return np.argsort((away ** 2).sum(axis=2), axis=1, kind="stable")[:, :count]


def _hash(longest: float, tables: int, projections: int, probes: int | None):
    """Rows (id, embedding) with an array of the buckets they lie in, or visit if ``probes`` is set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                vectors = matrix(rows.column("embedding"))
                norm = np.linalg.norm(vectors, axis=1)
                if probes:
                    vectors, rest = vectors / norm[:, None], np.zeros(len(norm))
                else:
                    vectors, rest = vectors / longest, np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))
                vectors = np.column_stack([vectors, rest])
                places = []
                for number in range(tables):
                    table = _Table(number, length, projections)
                    own = table.probes(vectors, probes) if probes else table.bucket(vectors)[:, None]
                    places.append(own + number * len(table.buckets))
                places = np.hstack(places)
                flat = pa.array(places.ravel().astype(np.int32))
                starts = pa.array(np.arange(0, places.size + 1, places.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(starts, flat)],
                                                 [*rows.schema.names, "buckets"])

    return run


def _best(neighbours: int):
    """The best rows of each group for each of its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
            vectors = rows["embedding"].combine_chunks()
            for start, end in group_bounds(rows["group"].to_numpy()):
                order = np.argsort(ids[start:end], kind="stable")
                part, ask = matrix(vectors[start:end])[order], asks[start:end][order]
                own = ids[start:end][order]
                query, stored, query_id, stored_id = part[ask], part[~ask], own[ask], own[~ask]
                if not len(query) or not len(stored):
                    continue
                score = query @ stored.T
                score[query_id[:, None] == stored_id] = -np.inf
                if len(stored) > neighbours:
                    last = -np.partition(-score, neighbours - 1, axis=1)[:, neighbours - 1, None]
                    slack = _EQUAL * np.maximum(1, np.abs(last))
                    better, equal = score > last + slack, np.abs(score - last) <= slack
                    room = neighbours - better.sum(axis=1, keepdims=True)
                    keep = better | equal & (np.cumsum(equal, axis=1) <= room)
                else:
                    keep = np.ones(score.shape, bool)
                i, j = np.nonzero(keep & (score > -np.inf))
                exact = (query[i] * stored[j]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_id[i]), pa.array(stored_id[j]), pa.array(exact)],
                    ["query_id", "vec_id", "score"])

    return run


def _search(queries: DataFrame, stored: DataFrame, neighbours: int) -> DataFrame:
    """Best pairs of queries and stored vectors that have a bucket in common."""
    sides = []
    for rows in (queries, stored):
        sides.append(rows.select("id", "length", "embedding", F.explode("buckets").alias("bucket")))
    blocks = [side.groupBy("length", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
              for side, name in zip(sides, ("query_blocks", "stored_blocks"))]
    blocks = materialize(blocks[0].join(blocks[1], ["length", "bucket"]))
    dealt = []
    for side, own, other in zip(sides, ("query_blocks", "stored_blocks"), ("stored_blocks", "query_blocks")):
        asks = own == "query_blocks"
        mine = F.pmod(F.xxhash64(F.lit(7), "id"), F.col(own)).cast("int")
        block = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = side.join(blocks, ["length", "bucket"]).select(
            "id", "embedding", "length", "bucket", mine.alias("mine"), block.alias("theirs"))
        pair = ("mine", "theirs") if asks else ("theirs", "mine")
        dealt.append(rows.select(F.xxhash64("length", "bucket", *pair).alias("group"),
                                 F.lit(asks).alias("asks"), "id", "embedding"))
    return (dealt[0].union(dealt[1]).repartition("group").sortWithinPartitions("group")
            .mapInArrow(_best(neighbours), "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))


def nearest(queries: DataFrame, vectors: DataFrame, neighbours: int = NEIGHBOURS,
            tables: int = TABLES, projections: int = PROJECTIONS, probes: int = PROBES) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` with the largest inner product for each query.

    Both tables need vec_id and embedding; a row is no neighbour of a query
    with its own vec_id.  Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id.  Vectors that are null, zero or hold null or
    non-finite components, and rows without vec_id, take no part; lengths must
    match.  Of repeated rows of one vec_id one counts.  A query that finds too few
    rows in its buckets visits all of them.
    """
    def rows(table: DataFrame) -> DataFrame:
        return (table.where(usable("embedding") & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").alias("id"), F.size("embedding").alias("length"),
                        F.col("embedding").cast("array<double>").alias("embedding"))
                .dropDuplicates(["id"]))

    stored, asked = materialize(rows(vectors)), materialize(rows(queries))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = stored.agg(F.count("*"), F.sqrt(F.max(square))).first()
    schema = "id long, length int, embedding array<double>, buckets array<int>"
    hashed = stored.mapInArrow(_hash(longest or 1.0, tables, projections, None), schema)
    probing = lambda some, n, count: some.mapInArrow(_hash(1.0, n, projections, count), schema)

    found = materialize(_search(probing(asked, tables, probes), hashed, neighbours))
    enough = (found.groupBy("query_id").count().where(F.col("count") >= min(neighbours, total - 1))
              .select(F.col("query_id").alias("id")))
    short = materialize(asked.join(enough, "id", "left_anti"))
    if not short.isEmpty():
        every = probing(short, 1, CELLS ** projections)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(
            _search(every, stored.mapInArrow(_hash(longest or 1.0, 1, projections, None), schema), neighbours))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
