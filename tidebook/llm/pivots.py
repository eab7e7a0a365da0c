"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by the reference points (pivots) nearest to it.
Near-duplicates see the pivots in almost the same order, so the inverted list
of a pivot, which holds the vectors that have it among their nearest, brings
them together.  Vectors of one list that share enough pivots are verified by
their exact cosine.  A pair is judged only in the list of the first pivot it
shares, so links are counted once.

The number of pivots grows with the square root of the number of vectors and
so do the lists.  Long lists are cut into blocks that meet pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.groups import deal_pairs, merge_labels, name_components, whole_groups
from tidebook.llm.vectors import group_bounds, matrix, usable
from tidebook.session import materialize

MIN_COSINE = 0.93
NEAREST = 8              # pivots that describe a vector
SHARED = 2               # pivots two vectors must share to be compared
LEAST_PIVOTS = 64
BLOCK = 1024


def _pivots(count: int, length: int) -> np.ndarray:
    """Reference points spread evenly over all directions, the same in every task."""
    points = np.random.default_rng(count * 10_007 + length).normal(size=(count, length))
    return points / np.linalg.norm(points, axis=1)[:, None]


def _describe(count: int, nearest: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                points = matrix(rows.column("embedding")) @ _pivots(count, length).T
                order = np.argpartition(-points, nearest - 1, axis=1)[:, :nearest].astype(np.int32)
                flat = pa.array(np.sort(order, axis=1).ravel())
                starts = pa.array(np.arange(0, flat.__len__() + 1, nearest, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(starts, flat)],
                    [*rows.schema.names, "nearest"])

    return describe


def _verify(min_cosine: float, shared: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            lists = matrix(rows["nearest"]).astype(np.int64)
            pivot, left, right = (rows[c].to_numpy() for c in ("pivot", "left", "right"))
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            vectors = rows["embedding"].combine_chunks()
            for start, end in group_bounds(rows["group"].to_numpy()):
                unit = matrix(vectors[start:end])
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                seen, at = np.unique(lists[start:end], return_inverse=True)
                has = np.zeros((end - start, len(seen)), np.float32)
                np.put_along_axis(has, at.reshape(end - start, -1), 1, axis=1)
                a, b = np.flatnonzero(left[start:end]), np.flatnonzero(right[start:end])
                earlier = seen < pivot[start]
                linked = ((has[a] @ has[b].T >= shared)
                          & (has[a][:, earlier] @ has[b][:, earlier].T == 0)
                          & (unit[a] @ unit[b].T >= min_cosine) & (a[:, None] != b))
                a, b = a + start, b + start
                links[a] += linked @ copies[b]
                if not np.array_equal(a, b):
                    links[b] += copies[a] @ linked
                first = linked.argmax(axis=1)
                some = linked[np.arange(len(a)), first]
                label = merge_labels(label, a[some], b[first[some]])
                i, j = np.nonzero(linked & (label[a][:, None] != label[b]))
                label = merge_labels(label, a[i], b[j])
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[label[found]])],
                ["id", "links", "other"])

    return verify


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, nearest: int = NEAREST,
                    shared: int = SHARED) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``min_cosine``.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Returns, per row, vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included) and kept
    (vec_id = component_id).  Vectors that are null, zero or hold null or
    non-finite components, vectors of different lengths and rows without
    label or vec_id link with nothing.  Repeated rows of one vec_id count as
    one vector and stay repeated.
    """
    code = lambda seed: F.xxhash64(F.lit(seed), "embedding")
    same = ["label", "code", "check"]       # 128 bits stand for the vector
    good = vectors.where(usable("embedding") & F.expr("label is not null and vec_id is not null"))
    coded = materialize(good.select("vec_id", "label", code(1).alias("code"), code(2).alias("check"))
                        .distinct())
    groups = coded.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    groups = materialize(groups)
    single = (good.select(F.col("vec_id").alias("id"), "embedding", code(1).alias("code"), "label")
              .join(groups.drop("check"), ["id", "code", "label"]).dropDuplicates(["id"]))

    count = max(LEAST_PIVOTS, nearest, 1 << math.ceil(math.log2(max(1, groups.count())) / 2))
    schema = "id long, copies long, label string, length int, embedding array<double>, "
    lists = (single.select("id", "copies", F.col("label").cast("string").alias("label"),
                           F.size("embedding").alias("length"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
             .mapInArrow(_describe(count, nearest), schema + "nearest array<int>")
             .withColumn("embedding", F.col("embedding").cast("array<float>"))
             .withColumn("pivot", F.explode("nearest")))
    found = materialize(deal_pairs(lists, ["label", "length", "pivot"], "id", BLOCK)
                        .select("group", "left", "right", "id", "copies", "pivot", "nearest", "embedding")
                        .mapInArrow(_verify(min_cosine, shared), "id long, links long, other long"))

    edges = found.select(F.col("id").alias("a"), F.col("other").alias("b"))
    component = name_components(groups.select("id", F.col("id").alias("first_id")), edges)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (coded.join(groups, same).join(component, "id").join(links, "id", "left")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      "component_id"))
    # A vec_id may come back with another vector: its links add up.
    result = result.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"),
                                          F.min("component_id").alias("component_id"))
    return (vectors.select("vec_id").join(result, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
