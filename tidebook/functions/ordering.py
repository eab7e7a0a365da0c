"""Positions and running maxima over whole results, by one method at every size.

``row_number()`` over an unpartitioned window, or over one group that holds
much of a table, moves all those rows into one task.  Here the rows are sorted
over all tasks instead: Spark cuts them into ranges of the full sort key, so
neither a large group nor many equal leading keys end up together.  The sorted
rows are stored once with their place in their range.  What lies in earlier
ranges is then added from a small table with a row per range (and group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidebook.session import materialize

_PLACE_BITS = 33         # how many low bits of Spark's increasing ids count within a task


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows stored in sorted order, with the ``_range`` each lies in and its ``_place`` there, from 0."""
    stored = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    found = F.shiftright("_place", _PLACE_BITS)
    return stored.withColumn("_range", found).withColumn("_place", F.col("_place") - F.shiftleft(found, _PLACE_BITS))


def _join_groups(df: DataFrame, facts: DataFrame, groups: list[str]) -> DataFrame:
    """Add the facts known of each row's group; null is a group like any other."""
    facts = facts.select(*(F.col(g).alias(f"_of_{g}") if g in groups else F.col(g) for g in facts.columns))
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups))
    return df.join(facts, same).drop(*(f"_of_{g}" for g in groups))


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, a BIGINT that numbers all rows from 1 in the given order."""
    rows = _in_ranges(df, order)
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    return (rows.join(starts, "_range").withColumn(name, F.col("_start") + F.col("_place") + 1)
            .drop("_range", "_place", "_start"))


def number_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, a BIGINT that numbers each group's rows from 1 in the given order."""
    ranked = global_position(df, [*map(F.col, groups), *order], "_rank")
    firsts = ranked.groupBy(*groups).agg(F.min("_rank").alias("_first"))
    return (_join_groups(ranked, firsts, groups).withColumn(name, F.col("_rank") - F.col("_first") + 1)
            .drop("_rank", "_first"))


def max_before(df: DataFrame, groups: list[str], at: str, value: str, name: str,
               inclusive: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` in the group at a strictly earlier ``at``.

    ``at`` is a numeric column (a time in microseconds, say).  Rows at the
    same instant never see each other, unless ``inclusive``, when they do.
    """
    rows = _in_ranges(df, [*map(F.col, groups), F.col(at)])     # equal instants share a range
    near = (Window.partitionBy("_range", *groups).orderBy(at)
            .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_range", *groups).agg(F.max(value).alias("_top"))
               .select("_range", *groups, F.max("_top").over(earlier).alias("_carried")))
    return (_join_groups(rows.withColumn("_near", F.max(value).over(near)), carried, ["_range", *groups])
            .withColumn(name, F.greatest("_near", "_carried")).drop("_range", "_place", "_near", "_carried"))
