"""Listing, schedule and booking reports for captains and anglers.

Children are aggregated to one row per parent before any join, so counts
never multiply and every join input is already reduced.  Per-user lists
are numbered with windows partitioned by that user; lists over everyone
use :func:`tidebook.functions.ordering.global_position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.body import fields
from tidebook.functions.dates import strict_date
from tidebook.functions.labels import (
    ANGLER_LABEL, BOOKING_STATUS_LABELS, CAPTAIN_LABEL, MIXED_FISH, PORT_TBD,
    TRIP_STATUS_LABELS, boat_code, lookup,
)
from tidebook.functions.ordering import global_position, number_within
from tidebook.functions.text import WS, present, trim_ws
from tidebook.operators.search import DEFAULT_AS_OF

ACTIVE_BOOKING = ("pending", "confirmed")
HELD_BOOKING = ("confirmed", "completed")


def _maybe(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(col) == F.lit(value))


def boat_profiles(boats: DataFrame, users: DataFrame, boat_id=None) -> DataFrame:
    """Every boat column plus its captain's name (boats without one drop out)."""
    captains = users.select(F.col("id").alias("captain_id"), F.col("name").alias("captain_name"))
    return _maybe(boats, "id", boat_id).join(captains, "captain_id").select(
        *boats.columns, "captain_name")


def _count_by_boat(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("boat_id").agg(F.count(F.lit(1)).alias(name))


def _shown_position() -> Column:
    """Positions as lists show them."""
    return F.col("position").cast("int").alias("position")


def fleet_summary(boats: DataFrame, trips: DataFrame, boat_areas: DataFrame,
                  catches: DataFrame, captain_id=None) -> DataFrame:
    """Per boat: sailings, fishing grounds and catch photos, newest boat first."""
    fleet = _maybe(boats, "captain_id", captain_id).select(
        "id", "captain_id", "name", "boat_type", "seats", "cover_image", "created_at")
    for child, name in ((trips, "trip_count"), (boat_areas, "area_count"),
                        (catches, "catch_count")):
        counts = _count_by_boat(child, name).withColumnRenamed("boat_id", "id")
        fleet = fleet.join(counts, "id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    ranked = global_position(fleet, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select(_shown_position(), "id", "captain_id", "name", "boat_type", "seats",
                         "cover_image", "created_at", "trip_count", "area_count",
                         "catch_count")


def captain_schedule(trips: DataFrame, boats: DataFrame, bookings: DataFrame,
                     captain_id=None) -> DataFrame:
    """All sailings with boat name, capacity and active booking count, latest first."""
    active = (bookings.filter(F.col("status").isin(*ACTIVE_BOOKING))
              .groupBy("trip_id").agg(F.count(F.lit(1)).alias("booking_count")))
    fleet = _maybe(boats, "captain_id", captain_id).select(
        F.col("id").alias("boat_id"), "captain_id", F.col("name").alias("boat_name"),
        F.col("seats").alias("boat_seats"))
    rows = (trips.join(fleet, "boat_id")
            .join(active, trips["id"] == active["trip_id"], "left")
            .select(trips["id"].alias("trip_id"), "boat_id", "captain_id", "boat_name",
                    "boat_seats", strict_date(F.col("depart_date")).alias("depart_date"),
                    "depart_time", "return_time", "available_seats", "price_per_seat",
                    "status", F.coalesce(F.col("booking_count"), F.lit(0)).cast("long")
                    .alias("booking_count")))
    ranked = global_position(rows, [F.col("depart_date").desc_nulls_last(), F.col("trip_id").desc()])
    return ranked.select(_shown_position(), *rows.columns)


def angler_bookings(bookings: DataFrame, trips: DataFrame, boats: DataFrame,
                    users: DataFrame, angler_id=None) -> DataFrame:
    """Each angler's bookings in any status with sailing, boat and captain, newest first."""
    t = trips.select(F.col("id").alias("trip_id"),
                     strict_date(F.col("depart_date")).alias("trip_date"),
                     F.col("depart_time").alias("trip_depart_time"),
                     F.col("return_time").alias("trip_return_time"),
                     F.col("price_per_seat").alias("trip_price"),
                     F.col("status").alias("trip_status"), "boat_id")
    b = boats.select(F.col("id").alias("boat_id"), F.col("name").alias("boat_name"),
                     "meeting_port", "target_fish", "captain_id")
    c = users.select(F.col("id").alias("captain_id"), F.col("name").alias("captain_name"),
                     F.col("phone").alias("captain_phone"))
    rows = (_maybe(bookings, "angler_id", angler_id)
            .select("angler_id", F.col("id").alias("booking_id"), "trip_id", "seats_booked",
                    "status", "created_at")
            .join(t, "trip_id").join(b, "boat_id").join(c, "captain_id"))
    rows = number_within(rows, ["angler_id"], [F.col("created_at").desc(), F.col("booking_id").desc()])
    return rows.select("angler_id", _shown_position(), "booking_id", "trip_id",
                       "seats_booked", "status", "created_at", "trip_date", "trip_depart_time",
                       "trip_return_time", "trip_price", "trip_status", "boat_id", "boat_name",
                       "meeting_port", "target_fish", "captain_name", "captain_phone")


def captain_queue(bookings: DataFrame, trips: DataFrame, boats: DataFrame,
                  users: DataFrame, captain_id=None) -> DataFrame:
    """Active bookings on each captain's boats: pending first, then newest."""
    t = trips.select(F.col("id").alias("trip_id"),
                     strict_date(F.col("depart_date")).alias("trip_date"),
                     F.col("depart_time").alias("trip_depart_time"),
                     F.col("return_time").alias("trip_return_time"), "boat_id")
    b = _maybe(boats, "captain_id", captain_id).select(
        F.col("id").alias("boat_id"), F.col("name").alias("boat_name"), "meeting_port",
        "captain_id")
    a = users.select(F.col("id").alias("angler_id"), F.col("name").alias("angler_name"),
                     F.col("phone").alias("angler_phone"))
    rows = (bookings.filter(F.col("status").isin(*ACTIVE_BOOKING))
            .select(F.col("id").alias("booking_id"), "trip_id", "angler_id", "seats_booked",
                    "status", "created_at", "contact_phone", "remark")
            .join(t, "trip_id").join(b, "boat_id").join(a, "angler_id"))
    pending_first = F.when(F.col("status") == "pending", 0).otherwise(1)
    rows = number_within(rows, ["captain_id"], [pending_first, F.col("created_at").desc(),
                                                F.col("booking_id").desc()])
    display = F.when(present(F.col("angler_phone")), F.col("angler_phone")).otherwise(
        F.col("contact_phone"))
    return rows.select("captain_id", _shown_position(), "booking_id", "trip_id",
                       "angler_id", "seats_booked", "status", "created_at", "contact_phone",
                       "remark", "trip_date", "trip_depart_time", "trip_return_time",
                       "boat_id", "boat_name", "meeting_port", "angler_name", "angler_phone",
                       display.alias("display_phone"))


OFFER_BLOCK = 256


def trip_offers(trips: DataFrame, bookings: DataFrame, users: DataFrame,
                as_of=None) -> DataFrame:
    """For each (angler, boat booked with), each open sailing: booked, bookable or sold out.

    A boat's sailings are taken in blocks of about ``OFFER_BLOCK``, and each
    angler's booked sailings are attached to the blocks first.  The offers, by
    far the most rows, then appear in the last join and are never shuffled.
    """
    from tidebook.operators.search import DEFAULT_AS_OF, open_trip_rows
    anglers = users.filter(F.col("role") == "angler").select(F.col("id").alias("angler_id"))
    trip_boat = trips.select(F.col("id").alias("trip_id"), "boat_id")
    viewers = (bookings.select("trip_id", "angler_id")
               .join(anglers, "angler_id", "left_semi")
               .join(trip_boat, "trip_id")
               .select("angler_id", "boat_id").distinct())
    open_rows = open_trip_rows(trips, as_of or DEFAULT_AS_OF).select(
        F.col("id").alias("trip_id"), "boat_id", "available_seats")
    blocks = open_rows.groupBy("boat_id").agg(F.ceil(F.count("*") / OFFER_BLOCK).alias("blocks"))
    sailings = (open_rows.join(blocks, "boat_id")
                .withColumn("block", F.pmod(F.xxhash64("trip_id"), "blocks")).drop("blocks"))
    held = (bookings.filter(F.col("status").isin(*ACTIVE_BOOKING)).select("trip_id", "angler_id")
            .join(sailings, "trip_id").groupBy("angler_id", "boat_id", "block")
            .agg(F.collect_set("trip_id").alias("held")))
    offer = (F.when(F.array_contains("held", F.col("trip_id")), "booked")
             .when(F.col("available_seats") > 0, "bookable").otherwise("sold_out"))
    return (viewers.join(blocks, "boat_id")
            .select("angler_id", "boat_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
            .join(held, ["angler_id", "boat_id", "block"], "left")
            .join(sailings, ["boat_id", "block"])
            .select("angler_id", "boat_id", "trip_id", offer.alias("offer")))


# What the lists are sorted by beside ids.
_ORDER_COLUMNS = {"catch": ("shot_date",), "boarding": ("sort_order",)}


def child_lists(boat_images: DataFrame, boat_areas: DataFrame, catches: DataFrame,
                boarding_points: DataFrame) -> DataFrame:
    """The four ordered child lists of every boat, with display positions."""
    def one(df, kind, label, order):
        numbered = number_within(df.select("id", "boat_id", label, *_ORDER_COLUMNS.get(kind, ())), ["boat_id"], order)
        return numbered.select(F.lit(kind).alias("kind"), F.col("id").alias("child_id"),
                               "boat_id", _shown_position(), F.col(label).alias("label"))
    return (one(boat_images, "image", "filename", [F.col("id").desc()])
            .unionByName(one(boat_areas, "area", "name", [F.col("id").asc()]))
            .unionByName(one(catches, "catch", "photo",
                             [F.col("shot_date").desc_nulls_last(), F.col("id").desc()]))
            .unionByName(one(boarding_points, "boarding", "name",
                             [F.col("sort_order").asc(), F.col("id").asc()])))


def captain_boats(boats: DataFrame, users: DataFrame, captain_id=None,
                  full_rows: bool = False) -> DataFrame:
    """Each captain's boats: an (id, name) pick list in id order, or with
    ``full_rows`` every boat column, newest boat first (ties by higher id)."""
    captains = users.filter(F.col("role") == "captain").select(F.col("id").alias("captain_id"))
    rows = _maybe(boats, "captain_id", captain_id).join(captains, "captain_id", "left_semi")
    if full_rows:
        rows = number_within(rows, ["captain_id"], [F.col("created_at").desc(), F.col("id").desc()])
        return rows.select(*boats.columns, _shown_position())
    rows = number_within(rows, ["captain_id"], [F.col("id").asc()])
    return rows.select("captain_id", _shown_position(), F.col("id").alias("boat_id"), "name")


def booking_amounts(bookings: DataFrame, trips: DataFrame) -> DataFrame:
    """Seats booked times the sailing's current price, in every status."""
    t = trips.select(F.col("id").alias("trip_id"), "price_per_seat")
    return (bookings.join(t, "trip_id")
            .select(F.col("id").alias("booking_id"), "trip_id", "status", "seats_booked",
                    "price_per_seat",
                    (F.col("seats_booked") * F.col("price_per_seat")).alias("amount")))


def facility_tags(boats: DataFrame) -> DataFrame:
    """Facilities text split on ',' or '，' into trimmed, non-blank, ordered tags."""
    pieces = F.transform(F.split(F.col("facilities"), "[,，]", -1), trim_ws)
    kept = F.filter(pieces, lambda p: p != "")
    return (boats.select(F.col("id").alias("boat_id"), kept.alias("tags"))
            .select("boat_id", F.posexplode("tags").alias("position", "tag"))
            .select("boat_id", F.col("position").cast("int"), "tag"))


def display_labels(boats: DataFrame, trips: DataFrame, bookings: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Boat codes (#007) and Chinese labels for sailing, booking and user rows."""
    role = F.when(F.col("role") == "captain", CAPTAIN_LABEL).otherwise(ANGLER_LABEL)
    return (boats.select(F.lit("boat").alias("kind"), "id",
                         boat_code(F.col("id")).alias("label"))
            .unionByName(trips.select(F.lit("trip").alias("kind"), "id",
                                      lookup(TRIP_STATUS_LABELS, F.col("status")).alias("label")))
            .unionByName(bookings.select(F.lit("booking").alias("kind"), "id",
                                         lookup(BOOKING_STATUS_LABELS, F.col("status"))
                                         .alias("label")))
            .unionByName(users.select(F.lit("user").alias("kind"), "id", role.alias("label"))))


def resolve_fallbacks(boats: DataFrame, boarding_points: DataFrame) -> DataFrame:
    """Fish, port and boarding-place fallbacks shown on each boat's page."""
    places = (boarding_points
              .groupBy("boat_id")
              .agg(F.array_sort(F.collect_list(F.struct("sort_order", "id", "name")))
                   .alias("_points")))
    port = F.col("meeting_port")
    fallback = F.when(present(port), F.array(port)).otherwise(F.array().cast("array<string>"))
    return (boats.select(F.col("id").alias("boat_id"), "target_fish", "meeting_port")
            .join(places, "boat_id", "left")
            .select("boat_id",
                    F.when(present(F.col("target_fish")), F.col("target_fish"))
                    .otherwise(F.lit(MIXED_FISH)).alias("fish_label"),
                    F.when(present(port), port).otherwise(F.lit(PORT_TBD)).alias("port_label"),
                    F.when(F.col("_points").isNotNull(),
                           F.transform(F.col("_points"), lambda p: p["name"]))
                    .otherwise(fallback).alias("boarding_places")))


def lookup_users(users: DataFrame, ledger_commands: DataFrame,
                 form_posts: DataFrame) -> DataFrame:
    """Accounts of every acting user id in the command logs (no password hash)."""
    actors = (ledger_commands.select("actor_id").unionByName(form_posts.select("actor_id"))
              .filter(F.col("actor_id").isNotNull()).distinct())
    return (users.join(actors, users["id"] == actors["actor_id"], "left_semi")
            .select("id", "username", "role", "name", "phone"))


def lookup_usernames(users: DataFrame, form_posts: DataFrame) -> DataFrame:
    """The account that holds each username typed in sign-up posts, by exact spelling."""
    typed = (form_posts.where(F.col("route") == "register")
             .select(fields(F.col("body"), ["username"])["username"].alias("username"))
             .where("username <> ''").distinct())
    # Narrow before joining: only accounts somebody typed are grouped.
    held = (users.join(typed, "username", "left_semi").groupBy("username")
            .agg(F.min("id").alias("user_id")))
    accounts = users.select(F.col("id").alias("user_id"), "role", "name", "phone")
    return (typed.join(held.join(accounts, "user_id"), "username", "left")
            .select("username", "user_id", "role", "name", "phone"))


def seat_occupancy(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Seats held by confirmed and completed bookings against the seats each sailing opened with."""
    held = (bookings.where(F.col("status").isin(*HELD_BOOKING))
            .groupBy(F.col("trip_id").alias("id")).agg(F.sum(F.col("seats_booked").cast("long")).alias("held")))
    taken = F.coalesce("held", F.lit(0).cast("long"))
    opened = F.col("available_seats") + taken
    return trips.join(held, "id", "left").select(
        F.col("id").alias("trip_id"), "boat_id", "depart_date", "status", "available_seats",
        taken.alias("held_seats"), opened.alias("opening_seats"),
        F.when(opened > 0, taken / opened).alias("occupancy"))


def group_progress(trips: DataFrame, boats: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many people each recruiting sailing from ``as_of`` on still needs to go ahead.

    The minimum is the sailing's own, else its boat's.  ``progress`` is
    no_minimum, ready, in_reach (pending bookings would fill the gap) or short.
    """
    seats = F.col("seats_booked").cast("long")
    counted = (bookings.where(F.col("status").isin("pending", *HELD_BOOKING)).groupBy(F.col("trip_id").alias("id"))
               .agg(F.sum(F.when(F.col("status") != "pending", seats)).alias("held"),
                    F.sum(F.when(F.col("status") == "pending", seats)).alias("pending")))
    none = F.lit(0).cast("long")
    recruiting = trips.where((F.col("status") == "recruiting")
                             & (strict_date(F.col("depart_date")) >= F.lit(as_of).cast("date")))
    rows = (recruiting.join(boats.select(F.col("id").alias("boat_id"), "charter_min_people"), "boat_id")
            .join(counted, "id", "left")
            .select(F.col("id").alias("trip_id"), "boat_id", "depart_date",
                    F.coalesce("min_people", "charter_min_people").alias("min_people"),
                    F.coalesce("held", none).alias("held_seats"), F.coalesce("pending", none).alias("pending_seats")))
    gap = F.col("min_people") - F.col("held_seats")
    return (rows.withColumn("missing", F.when(gap > 0, gap).when(gap <= 0, none))
            .withColumn("progress", F.when(F.col("missing").isNull(), "no_minimum")
                        .when(F.col("missing") == 0, "ready")
                        .when(F.col("pending_seats") >= F.col("missing"), "in_reach").otherwise("short")))


def captain_earnings(bookings: DataFrame, trips: DataFrame, boats: DataFrame) -> DataFrame:
    """Bookings, seats and amount of held bookings per captain and month of sailing.

    Bookings are summed per sailing before the joins; a date that is no real
    day has month null.
    """
    seats = F.col("seats_booked").cast("long")
    held = (bookings.where(F.col("status").isin(*HELD_BOOKING)).groupBy("trip_id")
            .agg(F.count("*").alias("n"), F.sum(seats).alias("s")))
    month = F.when(strict_date(F.col("depart_date")).isNotNull(), F.substring("depart_date", 1, 7))
    sailings = trips.select(F.col("id").alias("trip_id"), "boat_id", "price_per_seat", month.alias("month"))
    owners = boats.select(F.col("id").alias("boat_id"), "captain_id")
    return (held.join(sailings, "trip_id").join(owners, "boat_id").groupBy("captain_id", "month")
            .agg(F.sum("n").alias("bookings"), F.sum("s").alias("seats"),
                 F.sum(F.col("s") * F.col("price_per_seat")).alias("amount")))


def ledger_audit(trips: DataFrame, boats: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sailings whose free seats and held bookings cannot both be true."""
    held = (bookings.filter(F.col("status").isin(*HELD_BOOKING))
            .groupBy("trip_id").agg(F.sum(F.col("seats_booked").cast("long")).alias("held")))
    b = boats.select(F.col("id").alias("boat_id"), F.col("seats").alias("boat_seats"))
    rows = (trips.join(b, "boat_id").join(held, trips["id"] == held["trip_id"], "left")
            .select(trips["id"].alias("trip_id"), "boat_id", "boat_seats", "available_seats",
                    F.coalesce(F.col("held"), F.lit(0)).cast("long").alias("held_seats"),
                    "status"))
    issue = (F.when(F.col("available_seats") < 0, "negative_seats")
             .when(F.col("available_seats") + F.col("held_seats") > F.col("boat_seats"),
                   "over_capacity"))
    return rows.withColumn("issue", issue).filter(F.col("issue").isNotNull())


# Reference SQL (DuckDB), used by the tests.
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

BOAT_PROFILES_SQL = """
SELECT b.*, u.name AS captain_name FROM boats b JOIN users u ON u.id = b.captain_id
"""

FLEET_SUMMARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY b.created_at DESC, b.id DESC) AS INTEGER) AS position,
       b.id, b.captain_id, b.name, b.boat_type, b.seats, b.cover_image, b.created_at,
       (SELECT COUNT(*) FROM trips t WHERE t.boat_id = b.id) AS trip_count,
       (SELECT COUNT(*) FROM boat_areas a WHERE a.boat_id = b.id) AS area_count,
       (SELECT COUNT(*) FROM catches c WHERE c.boat_id = b.id) AS catch_count
FROM boats b
"""

CAPTAIN_SCHEDULE_SQL = f"""
WITH s AS (
  SELECT t.id AS trip_id, t.boat_id, b.captain_id, b.name AS boat_name, b.seats AS boat_seats,
         {_DATE.format(c='t.depart_date')} AS depart_date, t.depart_time, t.return_time,
         t.available_seats, t.price_per_seat, t.status,
         (SELECT COUNT(*) FROM bookings k WHERE k.trip_id = t.id
            AND k.status IN ('pending', 'confirmed')) AS booking_count
  FROM trips t JOIN boats b ON b.id = t.boat_id
)
SELECT CAST(row_number() OVER (ORDER BY depart_date DESC NULLS LAST, trip_id DESC) AS INTEGER)
         AS position, * FROM s
"""

ANGLER_BOOKINGS_SQL = f"""
SELECT k.angler_id,
       CAST(row_number() OVER (PARTITION BY k.angler_id ORDER BY k.created_at DESC, k.id DESC)
            AS INTEGER) AS position,
       k.id AS booking_id, k.trip_id, k.seats_booked, k.status, k.created_at,
       {_DATE.format(c='t.depart_date')} AS trip_date, t.depart_time AS trip_depart_time,
       t.return_time AS trip_return_time, t.price_per_seat AS trip_price,
       t.status AS trip_status, b.id AS boat_id, b.name AS boat_name, b.meeting_port,
       b.target_fish, u.name AS captain_name, u.phone AS captain_phone
FROM bookings k JOIN trips t ON t.id = k.trip_id JOIN boats b ON b.id = t.boat_id
JOIN users u ON u.id = b.captain_id
"""

CAPTAIN_QUEUE_SQL = f"""
SELECT b.captain_id,
       CAST(row_number() OVER (PARTITION BY b.captain_id
            ORDER BY CASE WHEN k.status = 'pending' THEN 0 ELSE 1 END, k.created_at DESC,
                     k.id DESC) AS INTEGER) AS position,
       k.id AS booking_id, k.trip_id, k.angler_id, k.seats_booked, k.status, k.created_at,
       k.contact_phone, k.remark, {_DATE.format(c='t.depart_date')} AS trip_date,
       t.depart_time AS trip_depart_time, t.return_time AS trip_return_time,
       b.id AS boat_id, b.name AS boat_name, b.meeting_port, u.name AS angler_name,
       u.phone AS angler_phone,
       CASE WHEN u.phone IS NOT NULL AND u.phone <> '' THEN u.phone ELSE k.contact_phone END
         AS display_phone
FROM bookings k JOIN trips t ON t.id = k.trip_id JOIN boats b ON b.id = t.boat_id
JOIN users u ON u.id = k.angler_id
WHERE k.status IN ('pending', 'confirmed')
"""

TRIP_OFFERS_SQL = f"""
WITH viewers AS (
  SELECT DISTINCT k.angler_id, t.boat_id FROM bookings k JOIN trips t ON t.id = k.trip_id
  WHERE k.angler_id IN (SELECT id FROM users WHERE role = 'angler')
), open_t AS (
  SELECT * FROM trips WHERE status IN ('recruiting', 'confirmed')
    AND {_DATE.format(c='depart_date')} >= DATE '2026-06-01'
)
SELECT v.angler_id, v.boat_id, o.id AS trip_id,
       CASE WHEN EXISTS (SELECT 1 FROM bookings k WHERE k.trip_id = o.id
                         AND k.angler_id = v.angler_id
                         AND k.status IN ('pending', 'confirmed')) THEN 'booked'
            WHEN o.available_seats > 0 THEN 'bookable' ELSE 'sold_out' END AS offer
FROM viewers v JOIN open_t o ON o.boat_id = v.boat_id
"""

CHILD_LISTS_SQL = """
SELECT 'image' AS kind, id AS child_id, boat_id,
       CAST(row_number() OVER (PARTITION BY boat_id ORDER BY id DESC) AS INTEGER) AS position,
       filename AS label FROM boat_images
UNION ALL
SELECT 'area', id, boat_id,
       CAST(row_number() OVER (PARTITION BY boat_id ORDER BY id) AS INTEGER), name FROM boat_areas
UNION ALL
SELECT 'catch', id, boat_id,
       CAST(row_number() OVER (PARTITION BY boat_id ORDER BY shot_date DESC NULLS LAST, id DESC)
            AS INTEGER), photo FROM catches
UNION ALL
SELECT 'boarding', id, boat_id,
       CAST(row_number() OVER (PARTITION BY boat_id ORDER BY sort_order, id) AS INTEGER), name
FROM boarding_points
"""

CAPTAIN_BOATS_SQL = """
SELECT b.captain_id,
       CAST(row_number() OVER (PARTITION BY b.captain_id ORDER BY b.id) AS INTEGER) AS position,
       b.id AS boat_id, b.name
FROM boats b WHERE b.captain_id IN (SELECT id FROM users WHERE role = 'captain')
"""

BOOKING_AMOUNTS_SQL = """
SELECT k.id AS booking_id, k.trip_id, k.status, k.seats_booked, t.price_per_seat,
       k.seats_booked * t.price_per_seat AS amount
FROM bookings k JOIN trips t ON t.id = k.trip_id
"""

DISPLAY_LABELS_SQL = """
SELECT 'boat' AS kind, id, '#' || lpad(CAST(id AS VARCHAR), CAST(greatest(3, length(CAST(id AS VARCHAR))) AS INTEGER), '0') AS label FROM boats
UNION ALL
SELECT 'trip', id, CASE status WHEN 'recruiting' THEN '招募中' WHEN 'confirmed' THEN '已成团'
  WHEN 'full' THEN '已满' WHEN 'closed' THEN '已关闭' END FROM trips
UNION ALL
SELECT 'booking', id, CASE status WHEN 'pending' THEN '待确认' WHEN 'confirmed' THEN '已确认'
  WHEN 'cancelled' THEN '已取消' WHEN 'completed' THEN '已完成' END FROM bookings
UNION ALL
SELECT 'user', id, CASE WHEN role = 'captain' THEN '船长' ELSE '钓鱼人' END FROM users
"""

LOOKUP_USERS_SQL = """
SELECT id, username, role, name, phone FROM users
WHERE id IN (SELECT actor_id FROM ledger_commands UNION SELECT actor_id FROM form_posts)
"""

LEDGER_AUDIT_SQL = """
WITH r AS (
  SELECT t.id AS trip_id, t.boat_id, b.seats AS boat_seats, t.available_seats,
         CAST(coalesce((SELECT SUM(seats_booked) FROM bookings k WHERE k.trip_id = t.id
                   AND k.status IN ('confirmed', 'completed')), 0) AS BIGINT) AS held_seats,
         t.status
  FROM trips t JOIN boats b ON b.id = t.boat_id
)
SELECT *, CASE WHEN available_seats < 0 THEN 'negative_seats'
               WHEN available_seats + held_seats > boat_seats THEN 'over_capacity' END AS issue
FROM r WHERE available_seats < 0 OR available_seats + held_seats > boat_seats
"""

# White space as a regex class (JavaScript's \s), shared with the SQL below.
_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]")

FACILITY_TAGS_SQL = f"""
WITH s AS (
  SELECT id AS boat_id,
         list_filter(list_transform(regexp_split_to_array(facilities, '[,，]'),
                                    lambda x: regexp_replace(x, '^{_WS}+|{_WS}+\\z', '', 'g')),
                     lambda x: x <> '') AS tags
  FROM boats WHERE facilities IS NOT NULL
)
SELECT boat_id, CAST(unnest(range(0, len(tags))) AS INTEGER) AS position, unnest(tags) AS tag
FROM s WHERE len(tags) > 0
"""

RESOLVE_FALLBACKS_SQL = """
SELECT b.id AS boat_id,
       CASE WHEN b.target_fish IS NOT NULL AND b.target_fish <> '' THEN b.target_fish
            ELSE '混合' END AS fish_label,
       CASE WHEN b.meeting_port IS NOT NULL AND b.meeting_port <> '' THEN b.meeting_port
            ELSE '待定' END AS port_label,
       CASE WHEN p.names IS NOT NULL THEN p.names
            WHEN b.meeting_port IS NOT NULL AND b.meeting_port <> '' THEN [b.meeting_port]
            ELSE CAST([] AS VARCHAR[]) END AS boarding_places
FROM boats b LEFT JOIN (
  SELECT boat_id, list(name ORDER BY sort_order, id) AS names FROM boarding_points GROUP BY boat_id
) p ON p.boat_id = b.id
"""

LOOKUP_USERNAMES_SQL = """
WITH typed AS (
  SELECT DISTINCT json_extract_string(body, '$.username') AS username FROM form_posts
  WHERE route = 'register' AND json_valid(body)
)
SELECT t.username, u.id AS user_id, u.role, u.name, u.phone
FROM typed t LEFT JOIN users u
  ON u.id = (SELECT min(id) FROM users h WHERE h.username = t.username)
WHERE t.username <> ''
"""

CAPTAIN_BOAT_ROWS_SQL = """
SELECT b.*, CAST(row_number() OVER (PARTITION BY captain_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM boats b WHERE captain_id IN (SELECT id FROM users WHERE role = 'captain')
"""

SEAT_OCCUPANCY_SQL = """
WITH t AS (
  SELECT id AS trip_id, boat_id, depart_date, status, available_seats,
         CAST(coalesce((SELECT sum(seats_booked) FROM bookings b
                        WHERE b.trip_id = trips.id AND b.status IN ('confirmed', 'completed')), 0) AS BIGINT) AS held_seats
  FROM trips
)
SELECT *, available_seats + held_seats AS opening_seats,
       CASE WHEN available_seats + held_seats > 0 THEN held_seats / (available_seats + held_seats) END AS occupancy
FROM t
"""

CAPTAIN_EARNINGS_SQL = """
SELECT captain_id,
       CASE WHEN regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(depart_date, '%Y-%m-%d') IS NOT NULL THEN depart_date[1:7] END AS month,
       count(*) AS bookings, CAST(sum(seats_booked) AS BIGINT) AS seats,
       sum(seats_booked * t.price_per_seat) AS amount
FROM bookings k JOIN trips t ON t.id = k.trip_id JOIN boats b ON b.id = t.boat_id
WHERE k.status IN ('confirmed', 'completed')
GROUP BY ALL
"""

GROUP_PROGRESS_SQL = f"""
WITH r AS (
  SELECT t.id AS trip_id, t.boat_id, t.depart_date, coalesce(t.min_people, b.charter_min_people) AS min_people,
         (SELECT coalesce(sum(seats_booked), 0) FROM bookings k
          WHERE k.trip_id = t.id AND k.status IN ('confirmed', 'completed')) AS held_seats,
         (SELECT coalesce(sum(seats_booked), 0) FROM bookings k
          WHERE k.trip_id = t.id AND k.status = 'pending') AS pending_seats
  FROM trips t JOIN boats b ON b.id = t.boat_id
  WHERE t.status = 'recruiting' AND {_DATE.format(c='t.depart_date')} >= DATE '2026-06-01'
), m AS (SELECT *, CASE WHEN min_people IS NOT NULL THEN greatest(min_people - held_seats, 0) END AS missing FROM r)
SELECT *, CASE WHEN missing IS NULL THEN 'no_minimum' WHEN missing = 0 THEN 'ready'
               WHEN missing <= pending_seats THEN 'in_reach' ELSE 'short' END AS progress
FROM m
"""
