"""Comparing the members of buckets, and joining links to components.

Bucket-based searches all need the same three things: buckets cut into
blocks so that no task ever holds an unbounded one, groups read back whole
from sorted Arrow batches, and the connected components of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.components import components


def deal_pairs(rows: DataFrame, bucket: list[str], member: str, block: int) -> DataFrame:
    """Deal each bucket's rows out so that every pair of them meets exactly once.

    A bucket of up to ``block`` rows is one group.  A larger one is cut into
    blocks by a hash of ``member`` and every pair of blocks becomes a group,
    so one hot bucket spreads over many tasks.  Buckets of one row are left
    out: they hold no pair.

    Adds ``group`` (long, the sort key), ``left`` and ``right`` (booleans:
    compare the group's left rows with its right rows; in a group made of a
    single block every row is both).  The result is sorted by group within
    partitions, ready for ``whole_groups``.
    """
    sizes = (rows.groupBy(*bucket).count().where(F.col("count") > 1)
             .select(*bucket, F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, bucket).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("group", F.xxhash64(*bucket, F.least("own", "other"),
                                             F.greatest("own", "other")))
             .withColumn("left", F.col("own") <= F.col("other"))
             .withColumn("right", F.col("own") >= F.col("other"))
             .drop("own", "other", "blocks"))
    return dealt.repartition("group").sortWithinPartitions("group")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "group") -> Iterator[pa.Table]:
    """Sorted Arrow batches recut so that no group is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; every set is labelled by its smallest position."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label = up


def name_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Name each component after its smallest ``first_id``.

    ``members`` has one row (id, first_id) per vertex and ``links`` (a, b)
    joins ids; returns (id, component_id, root) for every member, where root
    is one member's id and tells components without any ``first_id`` apart.
    """
    rooted = members.join(components(links), "id", "left").select(
        "id", "first_id", F.coalesce("root", "id").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("id", "component_id", "root")
