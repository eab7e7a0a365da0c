"""Late arrivals in the command log.

A command is *late* when another command of the same sailing with a higher
seq was received strictly earlier: the ledger has then already moved past
it.  ``late_arrivals`` states the result over the whole log; the streaming
job flags commands as their files arrive, against the highest seq and the
latest instant known of each sailing.

Files may come in any order.  A command received no later than what is
already known of its sailing is marked ``unordered``, as an earlier flag may
have been wrong without it; :func:`read_arrivals` judges such sailings again
from all their commands, and drops redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StructField, StructType, TimestampType,
)

from tidebook.functions.ordering import max_before
from tidebook.sources import schemas
from tidebook.streaming.common import file_stream, load_state, save_state

OUTPUT = StructType([StructField("seq", LongType()), StructField("trip_id", LongType()),
                     StructField("ts", TimestampType()), StructField("received_at", TimestampType()),
                     StructField("delay_us", LongType()), StructField("late", BooleanType())])
SINK = StructType(OUTPUT.fields + [StructField("unordered", BooleanType())])


def late_arrivals(ledger_commands: DataFrame) -> DataFrame:
    """Batch definition: one row per distinct seq with its lateness."""
    cmds = (ledger_commands.select("seq", "trip_id", "ts", "received_at").dropDuplicates(["seq"])
            .withColumn("_at", F.unix_micros("received_at")))
    flagged = max_before(cmds, ["trip_id"], "_at", "seq", "_prior")
    return flagged.select(
        "seq", "trip_id", "ts", "received_at",
        (F.col("_at") - F.unix_micros("ts")).alias("delay_us"),
        F.coalesce(F.col("_prior") > F.col("seq"), F.lit(False)).alias("late"))


def _flag(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """A batch's commands flagged against each other and what is known of their sailings."""
    flagged = late_arrivals(batch)
    if known is None:
        return flagged.withColumn("unordered", F.lit(False))
    overtaken = F.coalesce(F.col("highest") > F.col("seq"), F.lit(False))
    return flagged.join(known, "trip_id", "left").select(
        "seq", "trip_id", "ts", "received_at", "delay_us", (F.col("late") | overtaken).alias("late"),
        F.coalesce(F.col("received_at") <= F.col("latest"), F.lit(False)).alias("unordered"))


def _sailings(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The highest seq and the latest instant known of each sailing after a batch."""
    seen = batch.select("trip_id", F.col("seq").alias("highest"), F.col("received_at").alias("latest"))
    return ((seen if known is None else seen.unionByName(known))
            .groupBy("trip_id").agg(F.max("highest").alias("highest"), F.max("latest").alias("latest")))


def run_late_arrivals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Process every command file available now into ``sink``; resumable."""
    spark.createDataFrame([], SINK).write.mode("append").parquet(sink)

    def flag(batch: DataFrame, batch_id: int) -> None:
        known = load_state(batch.sparkSession, checkpoint, batch_id)
        save_state(_sailings(batch, known), checkpoint, batch_id)
        _flag(batch, known).write.mode("append").parquet(sink)

    return (file_stream(spark, schemas.LEDGER_COMMANDS, source, files_per_batch).writeStream.foreachBatch(flag)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    """Every command once with its lateness, whatever the order its file came in."""
    found = spark.read.schema(SINK).parquet(sink)
    again = found.where("unordered").select("trip_id").distinct()
    if again.isEmpty():
        return found.drop("unordered").dropDuplicates(["seq"])
    settled = found.join(again, "trip_id", "left_anti").select(*OUTPUT.names).dropDuplicates(["seq"])
    return settled.unionByName(late_arrivals(found.join(again, "trip_id", "left_semi")))


LATE_ARRIVALS_SQL = """
WITH c AS (SELECT DISTINCT seq, trip_id, ts, received_at FROM ledger_commands)
SELECT seq, trip_id, ts, received_at, epoch_us(received_at) - epoch_us(ts) AS delay_us,
       EXISTS (SELECT 1 FROM c o WHERE o.trip_id = c.trip_id AND o.seq > c.seq
               AND o.received_at < c.received_at) AS late
FROM c
"""
