"""Availability search: which boats have a bookable sailing, and when.

A sailing is *open* when its status is recruiting or confirmed and its
date, read strictly, is on or after ``as_of``; it is *bookable* when it
also has free seats.  The site's search shows one card per boat with a
bookable sailing, carrying that boat's next bookable sailing and the free
seats summed over all its open sailings.

Plan shape: trips are filtered where they are scanned (the status test is
pushed into the Parquet reader), reduced to one row per boat by a single
partial/final aggregate, and only then joined to boats and captains, so
the join input is one row per boat rather than one per sailing.  Date and
price bounds apply to the aggregated next sailing, as the site does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.dates import strict_date
from tidebook.functions.ordering import global_position, number_within
from tidebook.functions.text import like_contains

OPEN_STATUSES = ("recruiting", "confirmed")
DEFAULT_AS_OF = dt.date(2026, 6, 1)

CARD_COLUMNS = ["id", "name", "boat_type", "cover_image", "meeting_port", "target_fish",
                "seats", "price_per_seat", "whatsapp_link", "captain_name", "next_date",
                "next_depart_time", "next_return_time", "next_price", "total_seats"]

SORT_KEYS = ("date_asc", "price_asc", "price_desc", "seats_desc")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def open_trip_rows(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trips that are open on ``as_of``, with ``depart_day`` as a DATE."""
    day = strict_date(F.col("depart_date"))
    return (trips.filter(F.col("status").isin(*OPEN_STATUSES))
            .withColumn("depart_day", day)
            .filter(F.col("depart_day") >= F.lit(_as_date(as_of))))


def _bookable() -> Column:
    return F.col("available_seats") > 0


def boat_next_sailing(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per boat_id with a bookable trip: next sailing and free seats.

    The next sailing is the minimum of (date, id, ...) over bookable trips,
    so ties on the date go to the lowest trip id.  Both figures come from
    one aggregate, so trips are shuffled once.
    """
    nxt = F.struct(F.col("depart_day").alias("date"), F.col("id").alias("trip_id"),
                   F.col("depart_time").alias("depart_time"),
                   F.col("return_time").alias("return_time"),
                   F.col("price_per_seat").alias("price"))
    return (open_trip_rows(trips, as_of)
            .groupBy("boat_id")
            .agg(F.min(F.when(_bookable(), nxt)).alias("next"),
                 F.sum(F.col("available_seats").cast("long")).alias("total_seats"))
            .filter(F.col("next").isNotNull()))


def boat_availability(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per boat: earliest bookable date and free seats over all open trips."""
    return (open_trip_rows(trips, as_of)
            .groupBy("boat_id")
            .agg(F.min(F.when(_bookable(), F.col("depart_day"))).alias("next_date"),
                 F.sum(F.col("available_seats").cast("long")).alias("total_seats"))
            .filter(F.col("next_date").isNotNull()))


def next_trip(trips: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each boat's next bookable sailing (earliest date, then lowest id)."""
    return (boat_next_sailing(trips, as_of)
            .select("boat_id", F.col("next.trip_id").alias("trip_id"),
                    F.col("next.date").alias("depart_date"),
                    F.col("next.depart_time").alias("depart_time"),
                    F.col("next.return_time").alias("return_time"),
                    F.col("next.price").alias("price_per_seat")))


def search_cards(boats: DataFrame, users: DataFrame, trips: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unfiltered, unsorted search cards: boats with a captain and a bookable trip."""
    captains = users.select(F.col("id").alias("captain_id"), F.col("name").alias("captain_name"))
    sailing = boat_next_sailing(trips, as_of)
    return (boats.join(captains, "captain_id")
            .join(sailing, boats["id"] == sailing["boat_id"])
            .select("id", "name", "boat_type", "cover_image", "meeting_port", "target_fish",
                    "seats", "price_per_seat", "whatsapp_link", "captain_name",
                    F.col("next.date").alias("next_date"),
                    F.col("next.depart_time").alias("next_depart_time"),
                    F.col("next.return_time").alias("next_return_time"),
                    F.col("next.price").alias("next_price"),
                    "total_seats"))


def filter_keyword(cards: DataFrame, q: str) -> DataFrame:
    """Boat name, target fish, meeting port or captain name LIKE '%q%'."""
    hit = (like_contains(F.col("name"), q) | like_contains(F.col("target_fish"), q)
           | like_contains(F.col("meeting_port"), q) | like_contains(F.col("captain_name"), q))
    return cards.filter(hit)


def filter_next_date(cards: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Inclusive bounds on the next bookable sailing's date only."""
    if date_from is not None:
        cards = cards.filter(F.col("next_date") >= F.lit(_as_date(date_from)))
    if date_to is not None:
        cards = cards.filter(F.col("next_date") <= F.lit(_as_date(date_to)))
    return cards


def filter_next_price(cards: DataFrame, price_min=None, price_max=None) -> DataFrame:
    """Inclusive bounds on the next bookable sailing's price, not the list price."""
    if price_min is not None:
        cards = cards.filter(F.col("next_price") >= F.lit(float(price_min)))
    if price_max is not None:
        cards = cards.filter(F.col("next_price") <= F.lit(float(price_max)))
    return cards


def filter_sea_area(cards: DataFrame, boat_areas: DataFrame, sea_area: str) -> DataFrame:
    """Boats with at least one fishing ground in exactly ``sea_area``, once each."""
    matching = boat_areas.filter(F.col("sea_area") == F.lit(sea_area)).select(
        F.col("boat_id").alias("id"))
    return cards.join(matching, "id", "left_semi")


def filter_port(cards: DataFrame, boarding_points: DataFrame, port: str) -> DataFrame:
    """Meeting port LIKE '%port%', or any boarding point's name does."""
    by_point = (boarding_points.filter(like_contains(F.col("name"), port))
                .select(F.col("boat_id").alias("id")).distinct()
                .withColumn("_point_hit", F.lit(True)))
    return (cards.join(by_point, "id", "left")
            .filter(like_contains(F.col("meeting_port"), port)
                    | F.col("_point_hit").isNotNull())
            .drop("_point_hit"))


def _sort_order(sort: str | None) -> list[Column]:
    """The columns that a sort parameter orders cards by."""
    key = sort if sort in SORT_KEYS else "date_asc"
    if key == "price_asc":
        return [F.col("next_price").asc(), F.col("id").asc()]
    if key == "price_desc":
        return [F.col("next_price").desc(), F.col("id").asc()]
    if key == "seats_desc":
        return [F.col("total_seats").desc(), F.col("id").asc()]
    return [F.col("next_date").asc(), F.col("next_price").asc(), F.col("id").asc()]


def sort_cards(cards: DataFrame, sort: str | None = None) -> DataFrame:
    """Number the cards from 1 by one of the four sort keys (date_asc default)."""
    return global_position(cards, _sort_order(sort)).withColumn("position", F.col("position").cast("int"))


def search_boats(boats: DataFrame, users: DataFrame, trips: DataFrame,
                 boat_areas: DataFrame, boarding_points: DataFrame, as_of=DEFAULT_AS_OF,
                 q: str | None = None, date_from=None, date_to=None,
                 sea_area: str | None = None, port: str | None = None,
                 price_min=None, price_max=None, sort: str | None = None) -> DataFrame:
    """The site search: cards after the present filters, numbered by ``sort``.

    Absent parameters (None or '') add no predicate, as the site only adds
    SQL for parameters that were given.
    """
    cards = search_cards(boats, users, trips, as_of)
    if q:
        cards = filter_keyword(cards, q)
    cards = filter_next_date(cards, date_from or None, date_to or None)
    if sea_area:
        cards = filter_sea_area(cards, boat_areas, sea_area)
    if port:
        cards = filter_port(cards, boarding_points, port)
    cards = filter_next_price(cards, None if price_min in (None, "") else price_min,
                              None if price_max in (None, "") else price_max)
    return sort_cards(cards, sort).select("position", *CARD_COLUMNS)


def open_trips(trips: DataFrame, as_of=DEFAULT_AS_OF, boat_id=None) -> DataFrame:
    """Open sailings numbered per boat by date, then id; seats may be 0."""
    rows = open_trip_rows(trips, as_of)
    if boat_id is not None:
        rows = rows.filter(F.col("boat_id") == F.lit(boat_id))
    numbered = number_within(rows, ["boat_id"], [F.col("depart_day"), F.col("id")])
    return numbered.select(
        F.col("id").alias("trip_id"), "boat_id", F.col("position").cast("int").alias("position"),
        F.col("depart_day").alias("depart_date"), "depart_time", "return_time",
        "available_seats", "price_per_seat", "status", "min_people", "note")


def listing_counts(trips: DataFrame, boats: DataFrame, users: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open sailings per boat, and whether the boat shows in the plain search."""
    per_boat = (open_trip_rows(trips, as_of).groupBy("boat_id")
                .agg(F.count(F.lit(1)).alias("open_trips"),
                     F.max(_bookable()).alias("_bookable")))
    listed = (boats.join(users.select(F.col("id").alias("captain_id")), "captain_id", "left_semi")
              .select(F.col("id").alias("boat_id"), F.lit(True).alias("_listed")))
    return (per_boat.join(listed, "boat_id", "left")
            .select("boat_id", "open_trips",
                    (F.coalesce(F.col("_listed"), F.lit(False)) & F.col("_bookable"))
                    .alias("in_search")))


# Reference SQL (DuckDB) for the default parameters, used by the tests.
_OPEN_TRIPS_CTE = """
open_t AS (
  SELECT *, CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS depart_day
  FROM trips
  WHERE status IN ('recruiting', 'confirmed')
    AND regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) >= DATE '2026-06-01'
)"""

BOAT_AVAILABILITY_SQL = f"""
WITH {_OPEN_TRIPS_CTE}
SELECT boat_id,
       MIN(depart_day) FILTER (WHERE available_seats > 0) AS next_date,
       CAST(SUM(available_seats) AS BIGINT) AS total_seats
FROM open_t GROUP BY boat_id
HAVING MIN(depart_day) FILTER (WHERE available_seats > 0) IS NOT NULL
"""

NEXT_TRIP_SQL = f"""
WITH {_OPEN_TRIPS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY boat_id ORDER BY depart_day, id) AS rn
  FROM open_t WHERE available_seats > 0
)
SELECT boat_id, id AS trip_id, depart_day AS depart_date, depart_time, return_time,
       price_per_seat
FROM ranked WHERE rn = 1
"""

_CARDS_CTE = f"""
{_OPEN_TRIPS_CTE},
agg AS (
  SELECT boat_id, CAST(SUM(available_seats) AS BIGINT) AS total_seats FROM open_t GROUP BY boat_id
),
nxt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY boat_id ORDER BY depart_day, id) AS rn
    FROM open_t WHERE available_seats > 0) WHERE rn = 1
),
cards AS (
  SELECT b.id, b.name, b.boat_type, b.cover_image, b.meeting_port, b.target_fish, b.seats,
         b.price_per_seat, b.whatsapp_link, u.name AS captain_name,
         n.depart_day AS next_date, n.depart_time AS next_depart_time,
         n.return_time AS next_return_time, n.price_per_seat AS next_price, a.total_seats
  FROM boats b JOIN users u ON u.id = b.captain_id
  JOIN nxt n ON n.boat_id = b.id JOIN agg a ON a.boat_id = b.id
)"""

SEARCH_BOATS_SQL = f"""
WITH {_CARDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY next_date, next_price, id) AS INTEGER) AS position, *
FROM cards
"""

_SORT_ORDER_SQL = {
    "date_asc": "next_date, next_price, id",
    "price_asc": "next_price, id",
    "price_desc": "next_price DESC, id",
    "seats_desc": "total_seats DESC, id",
}


def sort_cards_sql(sort) -> str:
    """Reference SQL for the cards numbered by ``sort``."""
    order = _SORT_ORDER_SQL.get(sort, _SORT_ORDER_SQL["date_asc"])
    return f"""
WITH {_CARDS_CTE}
SELECT id, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
       next_date, next_price, total_seats
FROM cards
"""


SORT_CARDS_SQL = f"""
WITH {_CARDS_CTE}
SELECT id, CAST(row_number() OVER (ORDER BY next_date, next_price, id) AS INTEGER) AS position,
       next_date, next_price, total_seats
FROM cards
"""

OPEN_TRIPS_SQL = f"""
WITH {_OPEN_TRIPS_CTE}
SELECT id AS trip_id, boat_id,
       CAST(row_number() OVER (PARTITION BY boat_id ORDER BY depart_day, id) AS INTEGER) AS position,
       depart_day AS depart_date, depart_time, return_time, available_seats, price_per_seat,
       status, min_people, note
FROM open_t
"""

LISTING_COUNTS_SQL = f"""
WITH {_OPEN_TRIPS_CTE}
SELECT o.boat_id, COUNT(*) AS open_trips,
       bool_or(o.available_seats > 0)
         AND bool_or(EXISTS (SELECT 1 FROM boats b JOIN users u ON u.id = b.captain_id
                             WHERE b.id = o.boat_id)) AS in_search
FROM open_t o GROUP BY o.boat_id
"""


def keyword_sql(q: str) -> str:
    """Reference SQL for the keyword filter."""
    pattern = "%" + fold_sql(q) + "%"
    return f"""
WITH {_CARDS_CTE}
SELECT id, name, captain_name FROM cards
WHERE {_like('name', pattern)} OR {_like('target_fish', pattern)}
   OR {_like('meeting_port', pattern)} OR {_like('captain_name', pattern)}
"""


def fold_sql(q: str) -> str:
    """The needle folded as the LIKE test folds it, quoted for SQL."""
    from tidebook.functions.text import fold_ascii_str
    return fold_ascii_str(q).replace("'", "''")


def _like(col: str, pattern: str) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return f"coalesce(translate({col}, '{upper}', '{lower}') LIKE '{pattern}', false)"


def sea_area_sql(sea_area: str) -> str:
    """Reference SQL for the sea-area filter."""
    value = sea_area.replace("'", "''")
    return f"""
WITH {_CARDS_CTE}
SELECT id FROM cards c
WHERE EXISTS (SELECT 1 FROM boat_areas a WHERE a.boat_id = c.id AND a.sea_area = '{value}')
"""


def port_sql(port: str) -> str:
    """Reference SQL for the port filter."""
    pattern = "%" + fold_sql(port) + "%"
    return f"""
WITH {_CARDS_CTE}
SELECT id FROM cards c
WHERE {_like('c.meeting_port', pattern)}
   OR EXISTS (SELECT 1 FROM boarding_points p WHERE p.boat_id = c.id
              AND {_like('p.name', pattern)})
"""


def next_date_sql(date_from, date_to) -> str:
    """Reference SQL for the next-date bounds."""
    conds = ["TRUE"]
    if date_from is not None:
        conds.append(f"next_date >= DATE '{date_from}'")
    if date_to is not None:
        conds.append(f"next_date <= DATE '{date_to}'")
    return f"WITH {_CARDS_CTE} SELECT id, next_date FROM cards WHERE {' AND '.join(conds)}"


def next_price_sql(price_min, price_max) -> str:
    """Reference SQL for the next-price bounds."""
    conds = ["TRUE"]
    if price_min is not None:
        conds.append(f"next_price >= {float(price_min)}")
    if price_max is not None:
        conds.append(f"next_price <= {float(price_max)}")
    return f"WITH {_CARDS_CTE} SELECT id, next_price FROM cards WHERE {' AND '.join(conds)}"
