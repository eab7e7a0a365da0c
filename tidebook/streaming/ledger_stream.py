"""The seat ledger over the command log read as a stream.

Each micro-batch is one pass of the batch fold
(:func:`tidebook.operators.ledger.fold`) over the sailings and bookings as
the batches before it left them.  What a batch leaves is kept beside the
checkpoint: the seats and status of every sailing, its bookings, and the seq
of the last command applied to it.  Nothing is ever expired, since a closed
sailing may reopen at any time.

Within a micro-batch each sailing's commands are applied in seq order; a
command below the sailing's last applied seq is reported ``late`` and not
applied.  On a log delivered in seq order the outcomes equal those of the
batch replay (:func:`tidebook.operators.ledger.replay`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from tidebook.operators.commands import typed_commands
from tidebook.operators.ledger import (
    FOLD_INPUT, FOLD_OUTPUT, KIND_BOOKING, KIND_COMMAND, KIND_UNNAMED, OUTCOME_FIELDS, fold, fold_input,
    outcomes_of, trips_of,
)
from tidebook.session import materialize
from tidebook.sources import schemas
from tidebook.streaming.common import file_stream, load_state, save_state

OUTPUT = StructType([StructField(n, t) for n, t in OUTCOME_FIELDS])


def apply_batch(commands: DataFrame, known: DataFrame | None, trips: DataFrame, boats: DataFrame,
                bookings: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One batch of raw command rows: its outcomes, and what is known after it."""
    trips = trips.select("id", "boat_id", "available_seats", "status")
    if known is None:
        known = commands.sparkSession.createDataFrame([], FOLD_OUTPUT)
    else:
        trips = trips_of(known, trips)
        bookings = known.where("rec = 'booking'").select(
            F.col("booking_id").alias("id"), "trip_id", "angler_id", "seats_booked",
            F.col("booking_status").alias("status"))
    last = known.where("rec = 'last'").select(F.col("trip_id").alias("key"), F.col("seq").alias("last_seq"))
    unnamed = (F.col("kind") == KIND_BOOKING) & F.col("b_id").isNull()
    rows = materialize(
        fold_input(trips, boats, bookings, users, typed_commands(commands))
        .withColumn("kind", F.when(unnamed, KIND_UNNAMED).otherwise(F.col("kind")))
        .join(last, "key", "left")
        .withColumn("late", F.coalesce((F.col("kind") == KIND_COMMAND) & (F.col("seq") <= F.col("last_seq")), F.lit(False))))
    folded = materialize(fold(rows.where("not late").select(*FOLD_INPUT.names)))
    late = rows.where("late").select(
        "seq", F.col("c_action").alias("action"), F.col("c_trip_id").alias("trip_id"),
        F.col("c_booking_id").alias("booking_id"), F.lit("late").alias("outcome"))
    applied = rows.where(F.col("kind") == KIND_COMMAND).select("key", F.col("seq").alias("last_seq")).unionByName(last)
    after = applied.groupBy(F.col("key").alias("trip_id")).agg(F.max("last_seq").alias("seq")).withColumn("rec", F.lit("last"))
    return (outcomes_of(folded).unionByName(late, allowMissingColumns=True),
            folded.where("rec <> 'outcome'").unionByName(after, allowMissingColumns=True))


def run_ledger_stream(spark: SparkSession, source: str, tables, sink: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Apply every command file available now and append outcomes to ``sink``; resumable."""
    spark.createDataFrame([], OUTPUT).write.mode("append").parquet(sink)

    def replay(batch: DataFrame, batch_id: int) -> None:
        outcomes, state = apply_batch(
            batch, load_state(batch.sparkSession, checkpoint, batch_id),
            tables.trips, tables.boats, tables.bookings, tables.users)
        save_state(state, checkpoint, batch_id)
        outcomes.write.mode("append").parquet(sink)

    return (file_stream(spark, schemas.LEDGER_COMMANDS, source, files_per_batch).writeStream.foreachBatch(replay)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """One outcome per command: a redelivered copy that came late never hides the first."""
    found = spark.read.schema(OUTPUT).parquet(sink)
    applied = found.where("outcome <> 'late'").dropDuplicates(["seq"])
    late = found.where("outcome = 'late'").dropDuplicates(["seq"]).join(applied.select("seq"), "seq", "left_anti")
    return applied.unionByName(late)
