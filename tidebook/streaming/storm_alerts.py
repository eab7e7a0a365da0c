"""Warnings to anglers whose sailing leaves for rough waters.

Weather observations are read as they arrive.  Each batch is reduced to the
first strong wind per place and day, and only those that are news, or earlier
than what was known, meet the sailings.  Their alerts are appended to the sink.  A booking's alert is the earliest one stored
for it, so a batch that is repeated after a stop, or arrives in another order,
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.functions.dates import strict_date
from tidebook.operators.reports import ACTIVE_BOOKING
from tidebook.operators.weather import wind_number
from tidebook.session import materialize
from tidebook.sources import schemas
from tidebook.streaming.common import file_stream, load_state, save_state

MIN_WIND = 10.7          # metres a second: Beaufort 6
OUTPUT = ("booking_id long, angler_id long, trip_id long, depart_date string, alerted_at timestamp, "
          "wind_speed double")


def _first(alert: str = "alert"):
    """The earliest alert, and the strongest wind of that instant."""
    return F.min(alert).alias("alert")


def rough_winds(observations: DataFrame, min_wind: float = MIN_WIND) -> DataFrame:
    """The first wind of ``min_wind`` or more that matters to each place and day of departure."""
    wind = wind_number(F.col("forecast_json"))
    day = F.to_date("fetched_at")
    return (observations.select("latitude", "longitude", "fetched_at", wind.alias("wind"))
            .where(F.col("wind") >= min_wind)
            .select("latitude", "longitude", F.explode(F.array(day, F.date_add(day, 1))).alias("day"),
                    F.struct("fetched_at", (-F.col("wind")).alias("calm")).alias("alert"))
            .groupBy("latitude", "longitude", "day").agg(_first()))


def storm_alerts(observations: DataFrame, boat_areas: DataFrame, trips: DataFrame, bookings: DataFrame,
                 min_wind: float = MIN_WIND) -> DataFrame:
    """One alert per active booking on a sailing for which rough weather was observed.

    Rough is a wind of ``min_wind`` or more at exactly the coordinates of one
    of the boat's fishing grounds, on the day of departure or the day before.
    Closed sailings and those without a real date raise none.
    """
    return warn_anglers(rough_winds(observations, min_wind), boat_areas, trips, bookings)


def warn_anglers(rough: DataFrame, boat_areas: DataFrame, trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """The alerts that rough winds raise for active bookings."""
    dated = (trips.where("status <> 'closed'").withColumn("day", strict_date(F.col("depart_date")))
             .where("day is not null").select(F.col("id").alias("trip_id"), "boat_id", "depart_date", "day"))
    grounds = boat_areas.select("boat_id", "latitude", "longitude").distinct()
    warned = (dated.select("boat_id", "day").distinct().join(grounds, "boat_id")
              .join(rough, ["latitude", "longitude", "day"]).groupBy("boat_id", "day").agg(_first()))
    booked = (bookings.where(F.col("status").isin(*ACTIVE_BOOKING))
              .select(F.col("id").alias("booking_id"), "angler_id", "trip_id"))
    return booked.join(dated.join(warned, ["boat_id", "day"]), "trip_id").select(
        "booking_id", "angler_id", "trip_id", "depart_date", F.col("alert.fetched_at").alias("alerted_at"),
        (-F.col("alert.calm")).alias("wind_speed"))


def run_storm_alerts(spark: SparkSession, source: str, boat_areas: DataFrame, trips: DataFrame,
                     bookings: DataFrame, sink: str, checkpoint: str, min_wind: float = MIN_WIND,
                     files_per_batch: int | None = None):
    """Append the alerts of every observation file available now to ``sink``; resumable."""
    spark.createDataFrame([], OUTPUT).write.mode("append").parquet(sink)

    def warn(batch: DataFrame, batch_id: int) -> None:
        known = load_state(batch.sparkSession, checkpoint, batch_id)
        news = winds = materialize(rough_winds(batch, min_wind))
        if known is not None:
            winds = winds.unionByName(known).groupBy("latitude", "longitude", "day").agg(_first())
            news = winds.join(known, winds.columns, "left_anti")
        save_state(winds, checkpoint, batch_id)
        warn_anglers(news, boat_areas, trips, bookings).write.mode("append").parquet(sink)

    return (file_stream(spark, schemas.OBSERVATIONS, source, files_per_batch).writeStream.foreachBatch(warn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Each warned booking with its earliest alert."""
    found = spark.read.schema(OUTPUT).parquet(sink)
    return (found.withColumn("alert", F.struct("alerted_at", (-F.col("wind_speed")).alias("calm")))
            .groupBy("booking_id", "angler_id", "trip_id", "depart_date").agg(_first())
            .select("booking_id", "angler_id", "trip_id", "depart_date", "alert.alerted_at",
                    (-F.col("alert.calm")).alias("wind_speed")))


# Reference SQL (DuckDB), used by the tests: every booking against every rough observation.
STORM_ALERTS_SQL = f"""
WITH winds AS (
  SELECT latitude, longitude, fetched_at, json_extract(try_cast(forecast_json AS JSON), '$.current.wind_speed_10m') AS w
  FROM observations
), rough AS (
  SELECT *, CAST(w AS DOUBLE) AS wind FROM winds
  WHERE json_type(w) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND CAST(w AS DOUBLE) >= {MIN_WIND}
), sailings AS (
  SELECT *, CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS day FROM trips
  WHERE status <> 'closed' AND regexp_full_match(depart_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), alerts AS (
  SELECT k.id AS booking_id, k.angler_id, k.trip_id, s.depart_date, r.fetched_at AS alerted_at, r.wind AS wind_speed
  FROM bookings k JOIN sailings s ON s.id = k.trip_id JOIN boat_areas a ON a.boat_id = s.boat_id
  JOIN rough r ON r.latitude = a.latitude AND r.longitude = a.longitude
    AND CAST(r.fetched_at AS DATE) IN (s.day, s.day - INTERVAL 1 DAY)
  WHERE k.status IN ('pending', 'confirmed')
)
SELECT * FROM alerts
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY alerted_at, wind_speed DESC) = 1
"""
