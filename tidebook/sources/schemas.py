"""Declared schemas of the raw tables, one StructType each.

Dates the site stores as typed text (``trips.depart_date``,
``catches.shot_date``) stay strings here; ``tidebook.functions.dates``
parses them strictly where a job needs a DATE.
"""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, TS = LongType(), IntegerType(), DoubleType(), StringType(), TimestampType()

USERS = _schema(("id", L), ("username", S), ("password_hash", S), ("role", S),
                ("name", S), ("phone", S), ("created_at", TS))

BOATS = _schema(("id", L), ("captain_id", L), ("name", S), ("boat_type", S),
                ("length_m", D), ("seats", I), ("cover_image", S), ("meeting_port", S),
                ("target_fish", S), ("captain_experience", S), ("contact_phone", S),
                ("whatsapp_link", S), ("wechat", S), ("price_per_seat", D),
                ("price_includes", S), ("charter_min_people", I), ("charter_note", S),
                ("facilities", S), ("description", S), ("created_at", TS))

BOAT_IMAGES = _schema(("id", L), ("boat_id", L), ("filename", S), ("created_at", TS))

BOARDING_POINTS = _schema(("id", L), ("boat_id", L), ("name", S), ("depart_time", S),
                          ("map_link", S), ("sort_order", I), ("created_at", TS))

BOAT_AREAS = _schema(("id", L), ("boat_id", L), ("name", S), ("longitude", D),
                     ("latitude", D), ("sea_area", S), ("description", S), ("created_at", TS))

TRIPS = _schema(("id", L), ("boat_id", L), ("depart_date", S), ("depart_time", S),
                ("return_time", S), ("available_seats", I), ("price_per_seat", D),
                ("status", S), ("min_people", I), ("note", S), ("created_at", TS))

CATCHES = _schema(("id", L), ("boat_id", L), ("photo", S), ("fish_species", S),
                  ("shot_date", S), ("created_at", TS))

BOOKINGS = _schema(("id", L), ("trip_id", L), ("angler_id", L), ("seats_booked", I),
                   ("contact_phone", S), ("remark", S), ("status", S), ("created_at", TS))

LEDGER_COMMANDS = _schema(("seq", L), ("ts", TS), ("received_at", TS), ("actor_id", L),
                          ("action", S), ("trip_id", L), ("booking_id", L),
                          ("seats_booked", S), ("contact_phone", S), ("remark", S))

FORM_POSTS = _schema(("seq", L), ("ts", TS), ("actor_id", L), ("route", S),
                     ("target_id", L), ("body", S))

ANNOUNCEMENTS = _schema(("doc_id", L), ("actor_id", L), ("text", S), ("received_at", TS))

OBSERVATIONS = _schema(("latitude", D), ("longitude", D), ("fetched_at", TS),
                       ("forecast_json", S), ("marine_json", S))

# Which announcement (doc_id) a saved import (seq) came from.
IMPORT_REVIEWS = _schema(("doc_id", L), ("seq", L))

# Bulk uploads: rows without ids, numbered in upload order.
NEW_TRIPS = _schema(("row_no", L), *((f.name, f.dataType) for f in TRIPS if f.name != "id"))

# The eight tables of the marketplace itself, in dependency order.
MARKETPLACE = {
    "users": USERS,
    "boats": BOATS,
    "boat_images": BOAT_IMAGES,
    "boarding_points": BOARDING_POINTS,
    "boat_areas": BOAT_AREAS,
    "trips": TRIPS,
    "catches": CATCHES,
    "bookings": BOOKINGS,
}

# Logs and stored payloads that feed the jobs.
INPUTS = {
    "ledger_commands": LEDGER_COMMANDS,
    "form_posts": FORM_POSTS,
    "announcements": ANNOUNCEMENTS,
    "observations": OBSERVATIONS,
    "import_reviews": IMPORT_REVIEWS,
    "new_trips": NEW_TRIPS,
}

ALL = {**MARKETPLACE, **INPUTS}
