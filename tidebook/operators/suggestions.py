"""Other boats to suggest next to a boat: those its anglers book too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_SUGGESTIONS = 5


def also_booked(bookings: DataFrame, trips: DataFrame, boats: DataFrame, k: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """The ``k`` boats that share most anglers with each boat: boat_id, position, other_boat_id, shared_anglers.

    Cancelled bookings don't count, and an angler counts once per boat.  Ties
    go to the lower boat id.  Each pair of boats is counted once, from its
    lower id, and then shown from both sides.
    """
    sailings = (trips.select(F.col("id").alias("trip_id"), "boat_id")
                .join(boats.select(F.col("id").alias("boat_id")), "boat_id", "left_semi"))
    booked = (bookings.where("status <> 'cancelled'").select("angler_id", "trip_id").distinct()
              .join(sailings, "trip_id").select("angler_id", "boat_id").distinct())
    others = booked.withColumnRenamed("boat_id", "other_boat_id")
    pairs = (booked.join(others, "angler_id").where("boat_id < other_boat_id")
             .groupBy("boat_id", "other_boat_id").agg(F.count("*").alias("shared_anglers")))
    sides = F.array(F.struct("boat_id", "other_boat_id"),
                    F.struct(F.col("other_boat_id").alias("boat_id"), F.col("boat_id").alias("other_boat_id")))
    best = Window.partitionBy("boat_id").orderBy(F.desc("shared_anglers"), "other_boat_id")
    return (pairs.select(F.explode(sides).alias("side"), "shared_anglers").select("side.*", "shared_anglers")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("boat_id", "position", "other_boat_id", "shared_anglers"))


# Reference SQL (DuckDB), used by the tests.
ALSO_BOOKED_SQL = f"""
WITH booked AS (
  SELECT DISTINCT k.angler_id, t.boat_id
  FROM bookings k JOIN trips t ON t.id = k.trip_id JOIN boats b ON b.id = t.boat_id
  WHERE k.status <> 'cancelled'
), shared AS (
  SELECT x.boat_id, y.boat_id AS other_boat_id, count(DISTINCT x.angler_id) AS shared_anglers
  FROM booked x JOIN booked y ON x.angler_id = y.angler_id AND x.boat_id <> y.boat_id GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY boat_id ORDER BY shared_anglers DESC, other_boat_id) AS INTEGER)
  AS position
FROM shared QUALIFY position <= {DEFAULT_SUGGESTIONS}
"""
