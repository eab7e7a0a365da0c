"""Everything that happened on the site, replayed in one order.

Form posts and booking commands share one numbering, and every request saw
what all earlier ones had left behind.  The replay keeps that order without
going through the log one by one.  Rows carry the seq from which they exist
and the one that ended them, so "the boat as it stood then" is a comparison of
numbers, and what depends on what is settled in a fixed number of steps:

1. Sign-ups depend on each other only.  New boats depend on accounts only.
2. Sailings depend on who owns the boat and on its seats at that moment, which
   the latest earlier edit tells.
3. Booking commands depend on sailings (:mod:`tidebook.operators.ledger`).
4. Deleting a boat depends on whether any booking was ever made with it.  No
   booking can come before an accepted deletion, so deletions change nothing
   that happened earlier: the first four steps ignore them, and whatever came
   after one is judged again.
5. Boarding points, grounds, photos and covers depend on boats and on each
   other's beginnings and ends.

New rows get ids above the table's largest in seq order.  Sailings published
on a boat after its deletion are refused and leave gaps in the ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.body import decimal_id, fields, string_list
from tidebook.functions.dates import strict_date
from tidebook.functions.jsnum import js_float, js_int, nonzero
from tidebook.functions.ordering import max_before
from tidebook.functions.text import empty_to_null, present
from tidebook.operators import ledger, uploads
from tidebook.operators.announcements import DRAFT_BOAT_TYPE
from tidebook.operators.changes import (
    PROFILE_FIELDS, TRIP_FIELDS, high_water, number_rows, profile_values, reason_chain,
    register_users,
)
from tidebook.operators.imports import LIST_FIELDS, SCALAR_FIELDS, boarding_rows, trip_rows
from tidebook.session import materialize

FIELDS = sorted({*PROFILE_FIELDS, *TRIP_FIELDS, *SCALAR_FIELDS, *LIST_FIELDS, "child_id", "longitude", "latitude",
                 "sea_area", "map_link", "sort_order", "fish_species", "shot_date", "files"})
DELETES = {"image_delete": "boat_images", "boarding_point_delete": "boarding_points",
           "area_delete": "boat_areas", "catch_delete": "catches"}
ROUTES = ("register", "boat_create", "boat_update", "boarding_point_add", "area_add", "catch_add",
          "image_upload", "image_cover", "trip_publish", "boat_delete", "import_save", *DELETES)


@dataclass
class SiteResult:
    """The eight tables afterwards, a reason per post and an outcome per command."""
    tables: dict
    report: DataFrame
    outcomes: DataFrame | None


def _before(born: str, seq: str = "seq") -> Column:
    """The row existed at ``seq``; stored rows have no beginning."""
    return F.coalesce(F.col(born) < F.col(seq), F.lit(True))


def _until(ended: str, seq: str = "seq") -> Column:
    """The row had not been ended by an earlier request."""
    return F.coalesce(F.col(ended) >= F.col(seq), F.lit(True))


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _decoded(form_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts with their fields, import lists, the boat they name and whether a captain sent them."""
    b, imported = F.col("b"), F.col("route") == "import_save"
    named = F.when(imported, F.when(present(b["target_boat_id"]), decimal_id(b["target_boat_id"]))) \
        .otherwise(F.col("target_id"))
    lists = {n: string_list(b[n]) for n in LIST_FIELDS}
    roles = accounts.select(F.col("id").alias("actor_id"), "role", "since")
    return (form_posts.select("seq", "ts", "actor_id", "route", "target_id",
                              fields(F.col("body"), FIELDS).alias("b"))
            .withColumn("boat", named).withColumn("imported", imported)
            .withColumn("creates", (F.col("route") == "boat_create") | imported & ~present(b["target_boat_id"]))
            .withColumn("sailings", F.when(imported, trip_rows(
                b["seats"], b["price_per_seat"], lists["trip_dates"], lists["trip_statuses"], lists["trip_notes"])))
            .withColumn("points", F.when(imported, boarding_rows(lists["boarding_names"], lists["boarding_times"])))
            .join(roles, "actor_id", "left")
            .withColumn("captain", _true((F.col("role") == "captain") & _before("since")))
            .drop("role", "since"))


def _storable() -> Column:
    return F.forall("sailings", lambda s: s["storable"])


def _new_boats(posts: DataFrame, boats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All boats with the seq that created them, and (seq, reason, created boat) per creating post."""
    b, imported = F.col("b"), F.col("imported")
    direct = reason_chain(
        (F.col("captain"), "wrong_role"),
        (present(b["name"]) & present(b["boat_type"]) & present(b["seats"]), "missing_field"),
        (js_int(b["seats"]) >= 1, "bad_value"))
    drafted = reason_chain(
        (F.col("captain"), "wrong_role"), (present(b["boat_name"]), "missing_field"),
        (nonzero(js_int(b["seats"])).isNotNull() & _storable(), "bad_value"))
    judged = posts.where("creates").withColumn("reason", F.when(imported, drafted).otherwise(direct))
    new = materialize(number_rows(judged.where("reason = 'ok'"), high_water(boats), name="new_boat"))
    values = {**dict(zip(PROFILE_FIELDS, profile_values(b))),
              "name": F.when(imported, b["boat_name"]).otherwise(b["name"]),
              "boat_type": F.when(imported, F.coalesce(empty_to_null(b["boat_type"]), F.lit(DRAFT_BOAT_TYPE)))
              .otherwise(b["boat_type"]),
              "id": F.col("new_boat"), "captain_id": F.col("actor_id"), "created_at": F.col("ts"),
              "cover_image": F.lit(None).cast("string")}
    added = new.select(*(values[c].alias(c) for c in boats.columns), F.col("seq").alias("born"))
    reasons = judged.select("seq", "reason").join(new.select("seq", "new_boat"), "seq", "left")
    return boats.withColumn("born", F.lit(None).cast("long")).unionByName(added), reasons


def _update_reason(owns: Column) -> Column:
    b = F.col("b")
    return reason_chain(
        (F.col("captain"), "wrong_role"), (owns, "not_found"),
        (present(b["name"]) & present(b["boat_type"]) & present(b["seats"]), "missing_field"),
        (js_int(b["seats"]).isNotNull(), "bad_value"))


def _publish_reason(owns: Column) -> Column:
    b = F.col("b")
    seats = js_int(b["available_seats"])
    return reason_chain(
        (F.col("captain"), "wrong_role"), (owns, "not_found"),
        (present(b["depart_date"]) & present(b["price_per_seat"]) & present(b["available_seats"]), "missing_field"),
        (_true(seats >= 1) & js_float(b["price_per_seat"]).isNotNull()
         & strict_date(b["depart_date"]).isNotNull(), "bad_value"),
        (seats <= F.col("boat_seats"), "over_capacity"))


def _import_reason(owns: Column) -> Column:
    return reason_chain((F.col("captain"), "wrong_role"), (owns, "not_found"), (_storable(), "bad_value"))


def _with_boats(posts: DataFrame, boats: DataFrame) -> DataFrame:
    """Adds ``owns`` (the boat existed and is the actor's), and its seats and least people at that seq."""
    b = F.col("b")
    known = boats.select(F.col("id").alias("boat"), "captain_id", "born",
                         F.struct("seats", F.col("charter_min_people").alias("least")).alias("first"))
    owned = posts.join(known, "boat", "left").withColumn(
        "owns", _true(F.col("captain_id") == F.col("actor_id")) & _before("born"))
    edits = owned.where((F.col("route") == "boat_update") & (_update_reason(F.col("owns")) == "ok")).select(
        "boat", F.col("seq").alias("at"), F.lit(None).cast("long").alias("asked"),
        F.struct("seq", js_int(b["seats"]).alias("seats"),
                 nonzero(js_int(b["charter_min_people"])).alias("least")).alias("edit"))
    asked = owned.where("route = 'trip_publish' and owns").select(
        "boat", F.col("seq").alias("at"), F.col("seq").alias("asked"),
        F.lit(None).cast(edits.schema["edit"].dataType).alias("edit"))
    latest = (max_before(edits.unionByName(asked), ["boat"], "at", "edit", "latest")
              .where("asked is not null").select(F.col("asked").alias("seq"), "latest"))
    then = lambda name: F.when(F.col("latest").isNotNull(), F.col("latest")[name]).otherwise(F.col("first")[name])
    return (owned.join(latest, "seq", "left").withColumn("boat_seats", then("seats"))
            .withColumn("boat_least", then("least")).drop("captain_id", "born", "first", "latest"))


def _new_trips(posts: DataFrame, created: DataFrame, trips: DataFrame) -> DataFrame:
    """All sailings with the seq that published them."""
    b = F.col("b")
    given = js_int(b["min_people"])
    null = lambda kind: F.lit(None).cast(kind)
    published = posts.where((F.col("route") == "trip_publish") & (_publish_reason(F.col("owns")) == "ok")).select(
        "seq", "ts", F.lit(0).alias("position"), F.col("boat").alias("boat_id"), b["depart_date"].alias("depart_date"),
        empty_to_null(b["depart_time"]).alias("depart_time"), empty_to_null(b["return_time"]).alias("return_time"),
        js_int(b["available_seats"]).alias("available_seats"), js_float(b["price_per_seat"]).alias("price_per_seat"),
        F.lit("recruiting").alias("status"), F.when(given > 0, given).otherwise(F.col("boat_least")).alias("min_people"),
        empty_to_null(b["note"]).alias("note"))
    drafted = (posts.where("imported").join(created, "seq", "left")
               .where((F.col("reason") == "ok") | ~F.col("creates") & (_import_reason(F.col("owns")) == "ok"))
               .select("seq", "ts", F.coalesce("new_boat", "boat").alias("boat_id"), F.explode("sailings").alias("s"))
               .select("seq", "ts", F.col("s.position").cast("int").alias("position"), "boat_id", "s.depart_date",
                       null("string").alias("depart_time"), null("string").alias("return_time"), "s.available_seats",
                       "s.price_per_seat", "s.status", null("int").alias("min_people"), "s.note"))
    new = number_rows(published.unionByName(drafted), high_water(trips), order=("seq", "position"))
    added = new.withColumnRenamed("ts", "created_at").withColumnRenamed("seq", "born")
    return trips.withColumn("born", F.lit(None).cast("long")).unionByName(added.select(*trips.columns, "born"))


def _deletions(posts: DataFrame, trips: DataFrame, bookings: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """(boat, gone): the seq that deleted each deleted boat, and ``booked`` of those that cannot be."""
    home = trips.select(F.col("id").alias("trip_id"), F.col("boat_id").alias("boat"))
    made = bookings.select("trip_id", F.lit(-1).cast("long").alias("booked"))
    if outcomes is not None:
        made = made.unionByName(outcomes.where("action = 'submit' and outcome = 'ok'")
                                .select("trip_id", F.col("seq").alias("booked")))
    booked = made.groupBy("trip_id").agg(F.min("booked").alias("booked")).join(home, "trip_id") \
        .groupBy("boat").agg(F.min("booked").alias("booked"))
    wanted = posts.where("route = 'boat_delete' and captain and owns").select("boat", "seq").join(booked, "boat", "left")
    return wanted.groupBy("boat").agg(F.min(F.when(_until("booked"), F.col("seq"))).alias("gone"),
                                      F.min("booked").alias("booked"))


def _judged(posts: DataFrame, created: DataFrame, ends: DataFrame) -> DataFrame:
    """Every post's reason but those that delete children or set covers, which follow."""
    b = F.col("b")
    known = posts.join(ends, "boat", "left").withColumn("owns", F.col("owns") & _until("gone"))
    owns, captain = F.col("owns"), F.col("captain")
    many, large, admitted = uploads.batch_checks(uploads.file_list(b["files"]))
    named, coordinates = present(b["name"]), present(b["longitude"]) & present(b["latitude"])
    upload = reason_chain((captain, "wrong_role"), (~(many | large), "bad_value"), (owns, "not_found"),
                          (admitted > 0, "missing_field"))
    by_route = {
        "boat_update": _update_reason(owns),
        "trip_publish": _publish_reason(owns),
        "import_save": _import_reason(owns),
        "boarding_point_add": reason_chain((captain, "wrong_role"), (owns, "not_found"), (named, "missing_field")),
        "area_add": reason_chain(
            (captain, "wrong_role"), (owns, "not_found"), (named & coordinates, "missing_field"),
            (js_float(b["longitude"]).isNotNull() & js_float(b["latitude"]).isNotNull(), "bad_value")),
        "image_upload": upload, "catch_add": upload,
        "boat_delete": reason_chain((captain, "wrong_role"), (owns, "not_found"),
                                    (F.col("gone") == F.col("seq"), "bad_state"))}
    reason = reduce(lambda so_far, route: so_far.when(F.col("route") == route, by_route[route]), by_route,
                    F.when(~F.col("route").isin(*ROUTES), "bad_value"))
    return (known.join(created, "seq", "left").withColumn("reason", F.coalesce("reason", reason))
            .withColumn("boat", F.coalesce("new_boat", "boat")).drop("gone", "booked", "new_boat"))


def _children(posts: DataFrame, t) -> dict[str, DataFrame]:
    """The four child tables with all rows ever added and the seq that added them."""
    b = F.col("b")
    ok = posts.where("reason = 'ok'")
    files = uploads.file_rows(ok.where("route in ('image_upload', 'catch_add')"), uploads.file_list(b["files"])) \
        .where("admitted").drop("reason").join(ok, "seq")
    null = F.lit(None).cast("string")
    points = ok.where("route = 'boarding_point_add'").select(
        "seq", "ts", "boat", F.lit(0).alias("position"), b["name"].alias("name"),
        empty_to_null(b["depart_time"]).alias("depart_time"), empty_to_null(b["map_link"]).alias("map_link"),
        F.coalesce(js_int(b["sort_order"]), F.lit(0)).alias("sort_order"))
    drafted = ok.where("imported").select("seq", "ts", "boat", F.explode("points").alias("p")).select(
        "seq", "ts", "boat", F.col("p.sort_order").cast("int").alias("position"), "p.name", "p.depart_time",
        null.alias("map_link"), F.col("p.sort_order").cast("int").alias("sort_order"))
    new = {
        "boat_images": files.where("route = 'image_upload'").withColumn("filename", F.col("stored_name")),
        "catches": files.where("route = 'catch_add'").withColumn("photo", F.col("stored_name"))
        .withColumn("fish_species", empty_to_null(b["fish_species"]))
        .withColumn("shot_date", empty_to_null(b["shot_date"])),
        "boarding_points": points.unionByName(drafted),
        "boat_areas": ok.where("route = 'area_add'").select(
            "seq", "ts", "boat", F.lit(0).alias("position"), b["name"].alias("name"),
            js_float(b["longitude"]).alias("longitude"), js_float(b["latitude"]).alias("latitude"),
            empty_to_null(b["sea_area"]).alias("sea_area"), empty_to_null(b["description"]).alias("description"))}
    tables = {}
    for name, rows in new.items():
        added = (number_rows(rows, high_water(t[name]), order=("seq", "position"))
                 .withColumnRenamed("boat", "boat_id").withColumnRenamed("ts", "created_at")
                 .withColumnRenamed("seq", "born"))
        tables[name] = materialize(t[name].withColumn("born", F.lit(None).cast("long"))
                                   .unionByName(added.select(*t[name].columns, "born")))
    return tables


def _child_deletes(posts: DataFrame, children: dict, boats: DataFrame) -> DataFrame:
    """(seq, reason, route, child): the first entitled post deletes a child, later ones find nothing."""
    asked = posts.where(F.col("route").isin(*DELETES)).select(
        "seq", "route", "actor_id", "captain", decimal_id(F.col("b.child_id")).alias("child"))
    rows = reduce(DataFrame.unionByName, (
        children[name].select(F.lit(route).alias("route"), F.col("id").alias("child"), "boat_id", "born")
        for route, name in DELETES.items()))
    owners = boats.select(F.col("id").alias("boat_id"), "captain_id", "gone")
    found = asked.join(rows, ["route", "child"], "left").join(owners, "boat_id", "left").withColumn(
        "entitled", F.col("captain") & _true(F.col("captain_id") == F.col("actor_id")) & _before("born") & _until("gone"))
    first = found.where("entitled").groupBy("route", "child").agg(F.min("seq").alias("ended"))
    return found.join(first, ["route", "child"], "left").select(
        "seq", "route", "child", reason_chain((F.col("captain"), "wrong_role"),
                                              (F.col("entitled") & (F.col("ended") == F.col("seq")), "not_found"))
        .alias("reason"))


def _cover_posts(posts: DataFrame, images: DataFrame) -> DataFrame:
    """(seq, reason, boat, filename): covers are set to images that the boat has at that moment."""
    shown = images.select(F.col("id").alias("child"), F.col("boat_id").alias("home"), "filename", "born", "ended")
    return (posts.where("route = 'image_cover'").withColumn("child", decimal_id(F.col("b.child_id")))
            .join(shown, "child", "left").select("seq", "boat", "filename", reason_chain(
                (F.col("captain"), "wrong_role"),
                (F.col("owns") & _true(F.col("home") == F.col("boat")) & _before("born") & _until("ended"), "not_found"))
                .alias("reason")))


def _covers(boats: DataFrame, posts: DataFrame, set_posts: DataFrame, images: DataFrame) -> DataFrame:
    """(id, cover): each boat's cover at the end.

    The last one chosen stays until its image is deleted; from then on the
    cover is the oldest image left.  Without a choice it is the stored cover
    or, where there is none, the first image uploaded.
    """
    choice = lambda seq, name: F.struct(F.col(seq).alias("seq"), F.col(name).alias("filename"))
    chosen = set_posts.where("reason = 'ok'").groupBy(F.col("boat").alias("id")).agg(
        F.max(choice("seq", "filename")).alias("chosen"))
    uploaded = images.where("born is not null").groupBy(F.col("boat_id").alias("id")).agg(
        F.min(F.struct(F.col("born").alias("seq"), F.col("id").alias("image"), "filename")).alias("u")).select(
        "id", F.struct("u.seq", "u.filename").alias("uploaded"))
    stored = F.when(present(F.col("cover_image")), F.struct(F.lit(-1).cast("long").alias("seq"),
                                                            F.col("cover_image").alias("filename")))
    first = boats.select("id", "cover_image").join(chosen, "id", "left").join(uploaded, "id", "left").select(
        "id", F.coalesce("chosen", stored, "uploaded").alias("cover"), "cover_image")
    lost = (images.where("ended is not null").select(F.col("boat_id").alias("id"), "filename", "ended")
            .join(first.select("id", "cover"), "id")
            .where("filename = cover.filename and ended > cover.seq").select("id", F.lit(True).alias("lost")).distinct())
    left = images.where("ended is null").groupBy(F.col("boat_id").alias("id")).agg(
        F.min_by("filename", "id").alias("oldest"))
    return first.join(lost, "id", "left").join(left, "id", "left").select(
        "id", F.when(F.col("lost"), F.col("oldest")).otherwise(F.coalesce("cover.filename", "cover_image")).alias("cover"))


def _final_boats(boats: DataFrame, posts: DataFrame, covers: DataFrame, columns: list[str]) -> DataFrame:
    """Boats that are left, with their latest profile, imported price and facilities, and cover."""
    b = F.col("b")
    ok = posts.where("reason = 'ok'")
    edits = ok.where("route = 'boat_update'").groupBy(F.col("boat").alias("id")).agg(
        F.max("seq").alias("edited"), F.max_by(F.struct(*profile_values(b)), "seq").alias("edit"))
    price, facilities = present(b["price_per_seat"]), present(b["facilities"])
    saves = ok.where("imported and not creates").groupBy(F.col("boat").alias("id")).agg(
        F.max(F.when(price, F.struct("seq", js_float(b["price_per_seat"]).alias("value")))).alias("price_per_seat"),
        F.max(F.when(facilities, F.struct("seq", b["facilities"].alias("value")))).alias("facilities"))
    rows = (boats.where("gone is null").alias("stored").join(edits, "id", "left").join(saves.alias("saved"), "id", "left")
            .join(covers, "id", "left"))

    def value(name: str) -> Column:
        now = F.col(f"stored.{name}") if name != "id" else F.col("id")
        if name in PROFILE_FIELDS:
            now = F.when(F.col("edited").isNotNull(), F.col(f"edit.{name}")).otherwise(now)
        if name in ("price_per_seat", "facilities"):
            saved = F.col(f"saved.{name}")
            now = F.when(saved.isNotNull() & F.coalesce(saved["seq"] > F.col("edited"), F.lit(True)),
                         saved["value"]).otherwise(now)
        return (F.col("cover") if name == "cover_image" else now).alias(name)

    return rows.select(*map(value, columns))


def _after_deletions(result: ledger.LedgerResult, trips: DataFrame, ends: DataFrame) -> DataFrame:
    """Outcomes with those of commands on deleted boats' sailings, which then are missing.

    A missing sailing is noticed after the actor's role, the action and the
    seats asked for were checked, so refusals for those stay.
    """
    # Few sailings are deleted.  Stored, their size is known before the join, so outcomes need not be moved for it.
    gone = materialize(trips.join(ends.where("gone is not null").select(F.col("boat").alias("boat_id"), "gone"), "boat_id")
                       .select(F.col("id").alias("trip_id"), "gone"))
    late, outcome = _true(F.col("gone") <= F.col("seq")), F.col("outcome")
    readable = _true((F.col("action") == "submit") & (F.col("seats_booked") >= 1))
    missing = F.when((outcome == "wrong_role") | (outcome == "bad_value") & ~readable, outcome).otherwise("not_found")
    state = ("available_seats", "trip_status", "booking_status")
    return (result.folded.where("rec = 'outcome'").join(gone, "trip_id", "left")
            .select("seq", "action", "trip_id", "booking_id", F.when(late, missing).otherwise(outcome).alias("outcome"),
                    *(F.when(~late, F.col(c)).alias(c) for c in state)))


def replay_site(t, commands: bool = True) -> SiteResult:
    """Apply all form posts of ``t``, and its booking commands unless told not to, in seq order.

    The report has (seq, route, reason) per post; outcomes are those of
    :mod:`tidebook.operators.ledger`, null when commands are left out.
    """
    registered = register_users(t.form_posts, t.users)
    since = registered.report.where("user_id is not null").select(F.col("user_id").alias("id"), F.col("seq").alias("since"))
    accounts = materialize(registered.tables["users"].join(since, "id", "left"))
    posts = materialize(_decoded(t.form_posts.where("route is null or route <> 'register'"), accounts))
    boats, created = _new_boats(posts, t.boats)
    boats = materialize(boats)
    posts = materialize(_with_boats(posts, boats))
    trips = materialize(_new_trips(posts, created, t.trips))
    result = ledger.replay(trips, boats, t.bookings, accounts, t.ledger_commands) if commands else None
    ends = materialize(_deletions(posts, trips, t.bookings, result and result.outcomes))

    posts = materialize(_judged(posts, created, ends))
    boats = materialize(boats.join(ends.select(F.col("boat").alias("id"), "gone"), "id", "left"))
    children = _children(posts, t)
    deletes = materialize(_child_deletes(posts, children, boats))
    for route, name in DELETES.items():
        ended = deletes.where((F.col("route") == route) & (F.col("reason") == "ok")).select(
            F.col("child").alias("id"), F.col("seq").alias("ended"))
        children[name] = children[name].join(ended, "id", "left")
    covers = materialize(_cover_posts(posts, children["boat_images"]))

    lost = boats.where("gone is not null").select(F.col("id").alias("boat_id"))
    tables = {name: rows.where("ended is null").join(lost, "boat_id", "left_anti").select(*t[name].columns)
              for name, rows in children.items()}
    tables["users"] = accounts.select(*t.users.columns)
    tables["boats"] = _final_boats(boats, posts, _covers(boats, posts, covers, children["boat_images"]), t.boats.columns)
    tables["trips"] = (result.trips if result else trips).join(lost, "boat_id", "left_anti").select(*t.trips.columns)
    tables["bookings"] = result.bookings if result else t.bookings
    special = deletes.select("seq", F.col("reason").alias("later")).unionByName(
        covers.select("seq", F.col("reason").alias("later")))
    report = posts.join(special, "seq", "left").select("seq", "route", F.coalesce("later", "reason").alias("reason"))
    report = report.unionByName(registered.report.select("seq", F.lit("register").alias("route"), "reason"))
    outcomes = _after_deletions(result, trips, ends) if result else None
    return SiteResult(tables, report, outcomes)
