"""Other sailings for anglers whose sailing was closed.

Bookings never meet sailings one by one.  Both sides are first reduced to
waters, seats and day, of which there are few however many rows there are;
the nearest day with enough seats is then found along each such calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from tidebook.functions.dates import strict_date
from tidebook.operators.reports import ACTIVE_BOOKING
from tidebook.operators.search import DEFAULT_AS_OF, open_trip_rows


def rebook_offers(bookings: DataFrame, trips: DataFrame, boats: DataFrame, boat_areas: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """The nearest bookable sailing in the same waters for each active booking on a closed one.

    Closed sailings count if they have a real date on or after ``as_of``.  An
    offer has enough free seats and its boat shares a sea area with the closed
    sailing's boat.  Fewest days apart wins, then the earlier date, the lower
    price and the lower id.  Offers reserve no seats.  Bookings without an
    offer stay, with nulls.
    """
    closed = (trips.where("status = 'closed'").withColumn("day", strict_date(F.col("depart_date")))
              .where(F.col("day") >= F.lit(as_of).cast("date"))
              .select(F.col("id").alias("trip_id"), "boat_id", "day"))
    stranded = (bookings.where(F.col("status").isin(*ACTIVE_BOOKING))
                .select(F.col("id").alias("booking_id"), "angler_id", "trip_id", "seats_booked")
                .join(closed, "trip_id"))
    waters = boat_areas.where("sea_area is not null").select("boat_id", "sea_area").distinct()
    need = ["boat_id", "day", "seats_booked"]
    needs = stranded.select(*need).distinct().join(waters, "boat_id")
    asked = needs.select("sea_area", "seats_booked", "day").distinct()

    best = F.min(F.struct(F.col("price").alias("price"), F.col("id").alias("id"))).alias("best")
    free = (open_trip_rows(trips, as_of).where("available_seats > 0")
            .join(boats.select(F.col("id").alias("boat_id")), "boat_id", "left_semi")
            .select("boat_id", "id", "available_seats", F.col("depart_day").alias("day"),
                    F.col("price_per_seat").alias("price"))
            .join(waters, "boat_id").groupBy("sea_area", "available_seats", "day").agg(best))
    offers = (free.join(asked.select("sea_area", "seats_booked").distinct(), "sea_area")
              .where("available_seats >= seats_booked")
              .groupBy("sea_area", "seats_booked", "day").agg(F.min("best").alias("best")))

    calendar = Window.partitionBy("sea_area", "seats_booked").orderBy("day")
    offer = F.when(F.col("best").isNotNull(), F.struct("day", "best.price", "best.id"))
    before = F.last(offer, ignorenulls=True).over(
        calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(offer, ignorenulls=True).over(
        calendar.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    away = lambda o: F.when(o.isNotNull(), F.struct(
        F.abs(F.datediff(o["day"], "day")).alias("days"), o.alias("offer")))
    nearest = (asked.join(offers, ["sea_area", "seats_booked", "day"], "full")
               .withColumns({"before": before, "after": after})
               .select("sea_area", "seats_booked", "day",
                       F.least(away(F.col("before")), away(F.col("after"))).alias("nearest")))
    chosen = (needs.join(nearest, ["sea_area", "seats_booked", "day"])
              .groupBy(*need).agg(F.min("nearest").alias("nearest")))
    return stranded.join(chosen, need, "left").select(
        "booking_id", "angler_id", "trip_id", F.col("nearest.offer.id").alias("offer_trip_id"),
        F.col("nearest.offer.day").cast("string").alias("offer_date"),
        F.col("nearest.offer.price").alias("offer_price"))


# Reference SQL (DuckDB), used by the tests: every booking against every sailing.
REBOOK_OFFERS_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS day FROM trips
  WHERE regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) >= DATE '2026-06-01'
), stranded AS (
  SELECT b.id AS booking_id, b.angler_id, b.trip_id, b.seats_booked, t.boat_id, t.day
  FROM bookings b JOIN dated t ON t.id = b.trip_id
  WHERE b.status IN ('pending', 'confirmed') AND t.status = 'closed'
), near AS (
  SELECT DISTINCT x.boat_id AS a, y.boat_id AS b
  FROM boat_areas x JOIN boat_areas y ON x.sea_area = y.sea_area
), ranked AS (
  SELECT s.booking_id, o.id, o.depart_date, o.price_per_seat,
         row_number() OVER (PARTITION BY s.booking_id
           ORDER BY abs(date_diff('day', s.day, o.day)), o.day, o.price_per_seat, o.id) AS n
  FROM stranded s JOIN near ON near.a = s.boat_id JOIN dated o ON o.boat_id = near.b
  WHERE o.status IN ('recruiting', 'confirmed') AND o.available_seats > 0
    AND o.available_seats >= s.seats_booked AND o.boat_id IN (SELECT id FROM boats)
)
SELECT s.booking_id, s.angler_id, s.trip_id, r.id AS offer_trip_id, r.depart_date AS offer_date,
       r.price_per_seat AS offer_price
FROM stranded s LEFT JOIN ranked r ON r.booking_id = s.booking_id AND r.n = 1
"""
