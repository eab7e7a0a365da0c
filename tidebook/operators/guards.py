"""Route guards and ownership checks as batch jobs over the command logs.

The site checks, per request, that the actor exists with a role allowed
for the route and that the target belongs to the acting captain.  Here the
same rules run over whole logs with joins: one join to ``users`` for roles,
and a chain of joins up to the owning boat for ownership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidebook.functions.body import decimal_id, fields
from tidebook.operators.commands import ACTIONS, TRIP_ACTIONS

FORM_ROUTES = ("register", "boat_create", "boat_update", "boarding_point_add", "area_add",
               "catch_add", "image_upload", "image_cover", "image_delete",
               "boarding_point_delete", "area_delete", "catch_delete", "trip_publish",
               "boat_delete", "import_save")

# Routes whose target is a child row named by the body's child_id.
CHILD_DELETE_ROUTES = {"image_delete": "boat_images", "boarding_point_delete": "boarding_points",
                       "area_delete": "boat_areas", "catch_delete": "catches"}

UNOWNED_ROUTES = ("register", "boat_create", "import_save")


def _allowed(source, action, role, is_user):
    """Whether an actor with ``role`` may issue ``action`` from ``source``."""
    form = source == "form"
    ledger = source == "ledger"
    captain = role == "captain"
    return (F.when(form & (action == "register"), True)
            .when(ledger & (action == "submit"), role == "angler")
            .when(ledger & (action == "cancel"), is_user)
            .when(ledger & action.isin(*ACTIONS), captain)
            .when(form & action.isin(*FORM_ROUTES), captain)
            .otherwise(False))


def all_commands(ledger_commands: DataFrame, form_posts: DataFrame) -> DataFrame:
    """(source, seq, actor_id, action) over both logs, one row per command."""
    ledger = (ledger_commands.select("seq", "actor_id", "action").dropDuplicates(["seq"])
              .select(F.lit("ledger").alias("source"), "seq", "actor_id", "action"))
    forms = form_posts.select(F.lit("form").alias("source"), "seq", "actor_id",
                              F.col("route").alias("action"))
    return ledger.unionByName(forms)


def filter_by_role(ledger_commands: DataFrame, form_posts: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Accept commands whose actor exists with a role allowed for the action."""
    roles = users.select(F.col("id").alias("actor_id"), "role", F.lit(True).alias("_user"))
    rows = all_commands(ledger_commands, form_posts).join(roles, "actor_id", "left")
    ok = F.coalesce(_allowed(F.col("source"), F.col("action"), F.col("role"),
                             F.coalesce(F.col("_user"), F.lit(False))), F.lit(False))
    return rows.select("source", "seq", "actor_id", "action", ok.alias("accepted"),
                       F.when(ok, "ok").otherwise("wrong_role").alias("reason"))


def owning_boats(form_posts: DataFrame, ledger_commands: DataFrame, trips: DataFrame,
                 bookings: DataFrame, children: dict) -> DataFrame:
    """(source, seq, actor_id, boat_id, resolved) for every ownership-checked command.

    ``resolved`` is false when a row named on the way to the boat is missing.
    """
    forms = (form_posts.filter(~F.col("route").isin(*UNOWNED_ROUTES))
             .select("seq", "actor_id", "route", "target_id",
                     decimal_id(fields(F.col("body"), ["child_id"])["child_id"]).alias("child_id")))
    direct = (forms.filter(~F.col("route").isin(*CHILD_DELETE_ROUTES))
              .select(F.lit("form").alias("source"), "seq", "actor_id",
                      F.col("target_id").alias("boat_id"),
                      F.col("target_id").isNotNull().alias("resolved")))
    parts = [direct]
    for route, table in CHILD_DELETE_ROUTES.items():
        rows = children[table].select(F.col("id").alias("child_id"), F.col("boat_id").alias("_b"))
        parts.append(forms.filter(F.col("route") == route).join(rows, "child_id", "left")
                     .select(F.lit("form").alias("source"), "seq", "actor_id",
                             F.col("_b").alias("boat_id"), F.col("_b").isNotNull().alias("resolved")))
    captain_actions = ("confirm", "reject", "complete") + TRIP_ACTIONS
    ledger = (ledger_commands.filter(F.col("action").isin(*captain_actions))
              .select("seq", "actor_id", "action", "trip_id", "booking_id").dropDuplicates(["seq"]))
    trip_boat = trips.select(F.col("id").alias("_trip"), F.col("boat_id").alias("_tb"))
    booking_trip = bookings.select(F.col("id").alias("booking_id"), F.col("trip_id").alias("_bt"))
    by_trip = (ledger.filter(F.col("action").isin(*TRIP_ACTIONS))
               .join(trip_boat, F.col("trip_id") == F.col("_trip"), "left")
               .select(F.lit("ledger").alias("source"), "seq", "actor_id",
                       F.col("_tb").alias("boat_id"), F.col("_tb").isNotNull().alias("resolved")))
    by_booking = (ledger.filter(~F.col("action").isin(*TRIP_ACTIONS))
                  .join(booking_trip, "booking_id", "left")
                  .join(trip_boat, F.col("_bt") == F.col("_trip"), "left")
                  .select(F.lit("ledger").alias("source"), "seq", "actor_id",
                          F.col("_tb").alias("boat_id"), F.col("_tb").isNotNull().alias("resolved")))
    parts += [by_trip, by_booking]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def filter_owned(form_posts: DataFrame, ledger_commands: DataFrame, boats: DataFrame,
                 trips: DataFrame, bookings: DataFrame, children: dict) -> DataFrame:
    """Does each captain command's target belong, through its boat, to the actor."""
    owners = boats.select(F.col("id").alias("boat_id"), F.col("captain_id").alias("_owner"))
    rows = owning_boats(form_posts, ledger_commands, trips, bookings, children).join(
        owners, "boat_id", "left")
    owned = F.coalesce(F.col("resolved") & (F.col("_owner") == F.col("actor_id")), F.lit(False))
    return rows.select("source", "seq", "boat_id", owned.alias("owned"),
                       F.when(owned, "ok").otherwise("not_found").alias("reason"))


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


FILTER_BY_ROLE_SQL = f"""
WITH c AS (
  SELECT DISTINCT 'ledger' AS source, seq, actor_id, action FROM ledger_commands
  UNION ALL
  SELECT 'form', seq, actor_id, route FROM form_posts
), r AS (
  SELECT c.*, u.role, u.id IS NOT NULL AS is_user
  FROM c LEFT JOIN users u ON u.id = c.actor_id
), d AS (
  SELECT *, coalesce(CASE
      WHEN source = 'form' AND action = 'register' THEN true
      WHEN source = 'ledger' AND action = 'submit' THEN role = 'angler'
      WHEN source = 'ledger' AND action = 'cancel' THEN is_user
      WHEN source = 'ledger' AND action IN ({_in(ACTIONS)}) THEN role = 'captain'
      WHEN source = 'form' AND action IN ({_in(FORM_ROUTES)}) THEN role = 'captain'
      ELSE false END, false) AS accepted
  FROM r
)
SELECT source, seq, actor_id, action, accepted,
       CASE WHEN accepted THEN 'ok' ELSE 'wrong_role' END AS reason
FROM d
"""


_SQL_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]")
_CHILD_SQL = " ".join(
    f"WHEN '{route}' THEN (SELECT boat_id FROM {table} x WHERE x.id = f.child_id)"
    for route, table in CHILD_DELETE_ROUTES.items())

FILTER_OWNED_SQL = f"""
WITH f0 AS (
  SELECT seq, actor_id, route, target_id,
         regexp_replace(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.child_id') END,
                        '^{_SQL_WS}+|{_SQL_WS}+\\z', '', 'g') AS raw
  FROM form_posts WHERE route NOT IN ({_in(UNOWNED_ROUTES)})
), f AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN try_cast(raw AS BIGINT) END
              AS child_id FROM f0
), owned_by AS (
  SELECT 'form' AS source, seq, actor_id,
         CASE route {_CHILD_SQL} ELSE target_id END AS boat_id FROM f
  UNION ALL
  SELECT 'ledger', seq, actor_id,
         CASE WHEN action IN ({_in(TRIP_ACTIONS)})
              THEN (SELECT t.boat_id FROM trips t WHERE t.id = l.trip_id)
              ELSE (SELECT t.boat_id FROM bookings b JOIN trips t ON t.id = b.trip_id
                    WHERE b.id = l.booking_id) END
  FROM (SELECT DISTINCT seq, actor_id, action, trip_id, booking_id FROM ledger_commands
        WHERE action IN ('confirm', 'reject', 'complete', {_in(TRIP_ACTIONS)})) l
)
SELECT source, seq, boat_id,
       coalesce((SELECT captain_id FROM boats b WHERE b.id = o.boat_id) = actor_id, false) AS owned,
       CASE WHEN coalesce((SELECT captain_id FROM boats b WHERE b.id = o.boat_id) = actor_id, false)
            THEN 'ok' ELSE 'not_found' END AS reason
FROM owned_by o
"""
