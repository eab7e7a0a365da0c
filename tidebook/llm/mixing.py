"""Mixing sources to target weights by proportionate fair scheduling.

A cycle is as many blocks as the weights' sum; a source of weight ``w`` has
``w`` blocks in it.  Its k-th block may not come before slot
``floor((k - 1) * cycle / w)`` and must come before ``ceil(k * cycle / w)``.
Filling each slot with the released block whose deadline is earliest meets
every deadline, so after any number of blocks each source is less than one
block away from its share.

The schedule repeats, so it is worked out once for each distinct cycle, of
which there are at most two more for each source that runs dry, and every
block finds its slot by arithmetic and one join.  Everything here is a
DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 1           # documents in a block
GROUP_ROWS = 2_000       # documents ranked together in one window, about
TEMPER = 0.5             # default weights are shares of documents to this power
LARGEST_WEIGHT = 20      # and the largest source gets this one


def earliest_deadline_first(shares: Column) -> Column:
    """The schedule of one cycle: an array of (slot, source, k, release, deadline).

    ``shares`` is an array of structs (source, blocks); the cycle is as long
    as their sum.  A fold over the slots keeps, for each source, the blocks
    placed so far.
    """
    length = F.aggregate(shares, F.lit(0).cast("long"), lambda n, s: n + s["blocks"])
    long = lambda c: c.cast("long")

    def waiting(state, slot):
        """Each source's next block, if released; ordered by deadline, then by place in the list."""
        both = F.arrays_zip(shares.alias("share"), state["placed"].alias("placed"),
                            F.sequence(F.lit(0), F.size(shares) - 1).alias("at"))
        jobs = F.transform(both, lambda x: F.struct(
            long(F.ceil((x["placed"] + 1) * length / x["share"]["blocks"])).alias("deadline"),
            x["at"].alias("at"),
            long(F.floor(x["placed"] * length / x["share"]["blocks"])).alias("release"),
            x["share"]["source"].alias("source"), (x["placed"] + 1).alias("k"),
            (x["placed"] < x["share"]["blocks"]).alias("left")))
        return F.array_min(F.filter(jobs, lambda j: j["left"] & (j["release"] <= slot)))

    def place(state, slot):
        job = waiting(state, slot)
        return F.struct(
            F.transform(state["placed"],
                        lambda n, i: n + F.when(i == job["at"], 1).otherwise(0)).alias("placed"),
            F.concat(state["done"], F.array(F.struct(
                long(slot).alias("slot"), job["source"].alias("source"), long(job["k"]).alias("k"),
                job["release"].alias("release"), job["deadline"].alias("deadline")))).alias("done"))

    start = F.struct(F.transform(shares, lambda s: F.lit(0).cast("long")).alias("placed"),
                     F.expr("cast(array() as array<struct<slot:bigint,source:string,k:bigint,"
                            "release:bigint,deadline:bigint>>)").alias("done"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), length - 1), start, place,
                       lambda state: state["done"])


def tempered_weights(docs: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Weights (source, weight) that favour small sources: document counts to a power below one."""
    counts = docs.groupBy("source").count()
    most = F.max("count").over(Window.partitionBy(F.lit(0)))
    weight = F.greatest(F.lit(1), F.round(LARGEST_WEIGHT * F.pow(F.col("count") / most, F.lit(temper))))
    return counts.select("source", weight.cast("long").alias("weight"))


def _key(source: str) -> Column:
    """A source's name as a join key that null has too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _plan(counts: DataFrame, block_rows: int) -> DataFrame:
    """One row: every source (key, weight, rows, full cycles, blocks left over) and the cycles
    at which some source's number of blocks changes."""
    blocks = F.ceil(F.col("rows") / block_rows)
    source = F.struct("key", "weight", "rows", F.floor(blocks / F.col("weight")).alias("full"),
                      (blocks % F.col("weight")).alias("rest"))
    full = F.transform("sources", lambda s: s["full"])
    changes = F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0).cast("long")), full, F.transform(full, lambda c: c + 1))))
    return (counts.agg(F.array_sort(F.collect_list(source)).alias("sources"))
            .withColumn("changes", changes))


def _schedule(plan: DataFrame) -> DataFrame:
    """Slots of every distinct cycle: (change, key, k, slot, release, deadline, length, before)."""
    blocks = lambda s: (F.when(F.col("change") < s["full"], s["weight"])
                        .when(F.col("change") == s["full"], s["rest"]).otherwise(0).cast("long"))
    shares = F.filter(F.transform("sources", lambda s: F.struct(
        s["key"].alias("source"), blocks(s).alias("blocks"))), lambda s: s["blocks"] > 0)
    cycles = (plan.select("sources", F.posexplode("changes").alias("at", "change"), "changes")
              .withColumn("next", F.try_element_at("changes", F.col("at") + 2))
              .withColumn("shares", shares).where(F.size("shares") > 0)
              .withColumn("length", F.aggregate("shares", F.lit(0).cast("long"),
                                                lambda n, s: n + s["blocks"])))
    earlier = Window.partitionBy(F.lit(0)).orderBy("change").rowsBetween(
        Window.unboundedPreceding, -1)
    run = (F.col("next") - F.col("change")) * F.col("length")
    return (cycles.withColumn("before", F.coalesce(F.sum(run).over(earlier), F.lit(0)))
            .select("change", "length", "before", "shares").repartition("change")
            .select("change", "length", "before",
                    F.inline(earliest_deadline_first(F.col("shares"))))
            .withColumnRenamed("source", "key"))


def mix(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place every document in one sequence that interleaves the sources by weight.

    ``docs`` needs ``doc_id`` and ``source``; ``weights`` has (source, weight)
    with positive whole weights, 1 for sources it leaves out, and defaults to
    ``tempered_weights``.  While all sources last, each is less than one block
    from its share of any beginning of the sequence; when one runs out, the
    others go on in the proportions of their weights.

    Returns ``row`` (a struct of all columns of ``docs``), ``position`` (from
    0, unique; gaps only where a source's last block is short), and the
    block's ``release`` and ``deadline`` in blocks.  Every row is placed once,
    repeated rows and null ids too; null is a source of its own.  Within a
    source the order is that of a hash of doc_id.
    """
    weights = tempered_weights(docs) if weights is None else weights
    chosen = weights.select(_key("source").alias("key"), F.col("weight").cast("long").alias("weight"))
    chosen = chosen.groupBy("key").agg(F.max("weight").alias("weight"))
    counts = (docs.groupBy(_key("source").alias("key")).agg(F.count("*").alias("rows"))
              .join(chosen, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(1))))
    plan = _plan(counts, block_rows)
    sources = (plan.select("changes", F.inline("sources"))
               .withColumn("groups", F.ceil(F.col("rows") / GROUP_ROWS))
               .select("key", "weight", "changes", "groups"))

    order = F.xxhash64(F.lit(17), "doc_id")
    rows = (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        _key("source").alias("key"), order.alias("order"))
            .join(sources, "key").withColumn("group", F.pmod("order", "groups")))
    sizes = (docs.select(_key("source").alias("key"), order.alias("order"))
             .join(sources, "key").groupBy("key", F.pmod("order", "groups").alias("group")).count())
    above = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("key", "group", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    within = Window.partitionBy("key", "group").orderBy("order")
    rank = F.col("above") + F.row_number().over(within) - 1
    placed = (rows.join(sizes, ["key", "group"]).withColumn("rank", rank)
              .withColumn("block", F.floor(F.col("rank") / block_rows))
              .withColumn("cycle", F.floor(F.col("block") / F.col("weight")))
              .withColumn("k", F.col("block") % F.col("weight") + 1)
              .withColumn("change", F.array_max(F.filter("changes", lambda c: c <= F.col("cycle")))))
    first = F.col("before") + (F.col("cycle") - F.col("change")) * F.col("length")
    return placed.join(_schedule(plan), ["change", "key", "k"]).select(
        "row", ((first + F.col("slot")) * block_rows + F.col("rank") % block_rows).alias("position"),
        (first + F.col("release")).alias("release"), (first + F.col("deadline")).alias("deadline"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents, all columns kept, sorted so that files read in order hold the mixture."""
    return (mix(docs, weights).select("row", "position").repartitionByRange("position")
            .sortWithinPartitions("position").select("row.*"))


def stored_order(docs: DataFrame) -> DataFrame:
    """Documents read from files that ``mix_documents`` filled, in the order of the mixture.

    Spark deals files to tasks by size, so reading alone does not keep it.
    ``docs`` must come straight from the files.
    """
    name = F.col("_metadata.file_name")
    # Names are numbered; where the number outgrows its padding, longer names come later.
    place = {"length": F.length(name), "name": name, "at": F.col("_metadata.row_index")}
    return (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        *(c.alias(k) for k, c in place.items()))
            .repartitionByRange(*place).sortWithinPartitions(*place).select("row.*"))
