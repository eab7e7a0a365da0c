"""The boat detail record: everything the detail page shows, for every boat.

One nested row per boat: its profile and captain, the four ordered child
lists, its fishing grounds with current weather, its open sailings and the
offers each angler who has booked with it would see.  Every child table is
reduced to one row per boat (an ordered array) before the joins, so the
joins are one-to-one on the boat id and all children are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.labels import WEATHER_CODE_LABELS, lookup
from tidebook.operators import reports, search, weather


def _ordered(df: DataFrame, key_cols: list, value_cols: list, name: str) -> DataFrame:
    """One row per boat: array of value structs sorted by the key columns."""
    entry = F.struct(F.struct(*key_cols).alias("k"), F.struct(*value_cols).alias("v"))
    return (df.groupBy("boat_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("_e"))
            .select("boat_id", F.transform("_e", lambda e: e["v"]).alias(name)))


def _desc(col: str) -> Column:
    """A key that sorts a BIGINT descending inside an ascending array sort."""
    return (-F.col(col)).alias(f"neg_{col}")


def boat_details(t, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """One nested detail record per boat with a captain (see the module notes)."""
    profile = reports.boat_profiles(t.boats, t.users)
    images = _ordered(t.boat_images, [_desc("id")], [F.col("id"), F.col("filename")], "images")
    points = _ordered(t.boarding_points, [F.col("sort_order"), F.col("id")],
                      [F.col("id"), F.col("name"), F.col("depart_time"), F.col("map_link")],
                      "boarding_points")
    # Catches: shot date text descending with undated last, then id descending.
    catches = (t.catches.groupBy("boat_id")
               .agg(F.collect_list(F.struct("id", "photo", "fish_species", "shot_date"))
                    .alias("_c"))
               .select("boat_id", F.array_sort("_c", _catch_order).alias("catches")))
    ground = weather.area_weather(t.boat_areas, t.observations).join(
        t.boat_areas.select(F.col("id").alias("area_id"), "name", "sea_area", "description"),
        "area_id")
    areas = _ordered(ground, [F.col("area_id")],
                     [F.col("area_id").alias("id"), "name", "longitude", "latitude", "sea_area",
                      "description", "ok", "wind_speed", "wind_level", "precipitation", "weather_code",
                      lookup(WEATHER_CODE_LABELS, F.col("weather_code")).alias("label"),
                      "wave_height", "sea_temperature"], "areas")
    trips = _ordered(search.open_trip_rows(t.trips, as_of),
                     [F.col("depart_day"), F.col("id")],
                     [F.col("id"), F.col("depart_day").alias("depart_date"), "depart_time",
                      "return_time", "available_seats", "price_per_seat", "status",
                      "min_people", "note"], "open_trips")
    # Per angler who has booked with the boat: the open sailings they hold an
    # active booking on.  Every other open sailing is bookable for them when
    # it has free seats and sold out otherwise, which the open_trips list
    # already shows, so the per-viewer part stays as small as the bookings.
    open_ids = search.open_trip_rows(t.trips, as_of).select(F.col("id").alias("trip_id"), "boat_id")
    anglers = t.users.filter(F.col("role") == "angler").select(F.col("id").alias("angler_id"))
    viewers = (t.bookings.join(anglers, "angler_id", "left_semi")
               .join(t.trips.select(F.col("id").alias("trip_id"), "boat_id"), "trip_id")
               .groupBy("boat_id", "angler_id")
               .agg(F.array_sort(F.collect_set(F.when(
                   F.col("status").isin(*reports.ACTIVE_BOOKING), F.col("trip_id")))).alias("_held")))
    open_sets = open_ids.groupBy("boat_id").agg(F.collect_set("trip_id").alias("_open"))
    viewers = (viewers.join(open_sets, "boat_id", "left")
               .select("boat_id", "angler_id", F.array_intersect(
                   "_held", F.coalesce("_open", F.array().cast("array<bigint>"))).alias("booked")))
    viewers = _ordered(viewers, [F.col("angler_id")], [F.col("angler_id"), F.col("booked")],
                       "offers")
    out = profile.withColumnRenamed("id", "boat_id")
    for part, name in ((images, "images"), (points, "boarding_points"), (areas, "areas"),
                       (catches, "catches"), (trips, "open_trips"), (viewers, "offers")):
        out = out.join(part, "boat_id", "left")
    cols = []
    for c in out.columns:
        if c in ("images", "boarding_points", "areas", "catches", "open_trips", "offers"):
            cols.append(F.coalesce(F.col(c), F.array().cast(out.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def _catch_order(a: Column, b: Column) -> Column:
    """Comparator: dated before undated, later date first, then higher id first."""
    a_null, b_null = a["shot_date"].isNull(), b["shot_date"].isNull()
    by_date = (F.when(a_null & ~b_null, 1).when(~a_null & b_null, -1)
               .when(a["shot_date"] > b["shot_date"], -1).when(a["shot_date"] < b["shot_date"], 1)
               .otherwise(0))
    by_id = F.when(a["id"] > b["id"], -1).when(a["id"] < b["id"], 1).otherwise(0)
    return F.when(by_date != 0, by_date).otherwise(by_id)
