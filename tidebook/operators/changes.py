"""Validated table changes from the site's form posts.

Each job takes the posts of one route and the tables as given, and returns
``ChangeResult(tables, report)``: the changed tables and one report row
per post with the first rule it failed (``reason``; ``ok`` when applied).
Rules are checked in the order the site checks them.

"Accepted changes hold for later posts" is expressed without a sequential
loop: within one route, posts only interact through a key (a username,
an image, a boat), so the effect of order is a per-key question such as
"is this the first valid post for its key", answered with an aggregate
and a join rather than a scan.  New rows get ids above the table's
largest id in (seq, file) order through
:func:`tidebook.functions.ordering.global_position`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.body import decimal_id, fields
from tidebook.functions.dates import strict_date
from tidebook.functions.jsnum import js_float, js_int, nonzero
from tidebook.functions.ordering import global_position, max_before
from tidebook.functions.text import empty_to_null, present
from tidebook.operators import uploads

PROFILE_TEXT = ["meeting_port", "target_fish", "captain_experience", "contact_phone",
                "whatsapp_link", "wechat", "price_includes", "charter_note", "facilities",
                "description"]
PROFILE_FIELDS = ["name", "boat_type", "length_m", "seats", "meeting_port", "target_fish",
                  "captain_experience", "contact_phone", "whatsapp_link", "wechat",
                  "price_per_seat", "price_includes", "charter_min_people", "charter_note",
                  "facilities", "description"]
BOAT_COLUMNS = ["id", "captain_id", "name", "boat_type", "length_m", "seats", "cover_image",
                "meeting_port", "target_fish", "captain_experience", "contact_phone",
                "whatsapp_link", "wechat", "price_per_seat", "price_includes",
                "charter_min_people", "charter_note", "facilities", "description", "created_at"]
TRIP_FIELDS = ["depart_date", "depart_time", "return_time", "price_per_seat", "available_seats",
               "min_people", "note"]
ROLES = ("captain", "angler")
LATEST = 9_223_372_036_854_775_807


class LazyTables(dict):
    """Changed tables, each built on first access.

    Values may be DataFrames or zero-argument functions returning one; a
    function runs (and may run its own small jobs, such as finding the
    next free id) only when that table is asked for, so a caller that only
    wants the report never pays for the new tables.
    """

    def __getitem__(self, name):
        value = super().__getitem__(name)
        if callable(value):
            value = value()
            super().__setitem__(name, value)
        return value

    def get(self, name, default=None):
        return self[name] if name in self else default

    def values(self):
        return [self[k] for k in self]

    def items(self):
        return [(k, self[k]) for k in self]


@dataclass
class ChangeResult:
    """Tables after the change (only those that changed) and the per-post report."""
    tables: dict = field(default_factory=LazyTables)
    report: DataFrame | None = None

    def __post_init__(self):
        if not isinstance(self.tables, LazyTables):
            self.tables = LazyTables(self.tables)


# --- shared steps ----------------------------------------------------------------

def posts_of(form_posts: DataFrame, routes, names) -> DataFrame:
    """Posts of the routes, with the named body fields decoded into ``b``."""
    if isinstance(routes, str):
        routes = [routes]
    return form_posts.filter(F.col("route").isin(*routes)).select(
        "seq", "ts", "actor_id", "route", "target_id", "body",
        fields(F.col("body"), names).alias("b"))


def with_role(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the actor's role and ``_captain`` (the actor is a captain)."""
    roles = users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"))
    return posts.join(roles, "actor_id", "left").withColumn(
        "_captain", F.coalesce(F.col("_role") == "captain", F.lit(False)))


def with_owned_target(posts: DataFrame, boats: DataFrame) -> DataFrame:
    """Adds ``_owns``: target_id is a boat whose captain is the actor."""
    owners = boats.select(F.col("id").alias("target_id"), F.col("captain_id").alias("_owner"))
    return posts.join(owners, "target_id", "left").withColumn(
        "_owns", F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False)))


def reason_chain(*rules) -> Column:
    """First failing rule's code, else 'ok'; rules are (passes, code) pairs."""
    expr = None
    for passes, code in rules:
        fail = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fail, code) if expr is None else expr.when(fail, code)
    return expr.otherwise("ok")


def high_water(table: DataFrame) -> int:
    """The table's largest id (0 when empty); new ids continue above it."""
    value = table.agg(F.max("id")).first()[0]
    return int(value or 0)


def number_rows(rows: DataFrame, base: int, order=("seq",), name: str = "id") -> DataFrame:
    """Give ``rows`` ids base+1, base+2, ... in the given column order."""
    return global_position(rows, [F.col(c) for c in order], name).withColumn(name, F.col(name) + F.lit(base))


def first_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """Adds ``_first``: the candidate has the lowest seq of its key.

    A per-key minimum (partially aggregated before the shuffle) joined
    back; no window has to hold a whole key's rows.
    """
    firsts = candidates.groupBy(key).agg(F.min("seq").alias("_first_seq"))
    return candidates.join(firsts, key, "left").withColumn(
        "_first", F.col("seq") == F.col("_first_seq")).drop("_first_seq")


def profile_values(b: Column, name_field: str = "name") -> list[Column]:
    """The 16 typed profile columns from decoded body fields."""
    cols = [b[name_field].alias("name"), b["boat_type"].alias("boat_type"),
            nonzero(js_float(b["length_m"])).alias("length_m"), js_int(b["seats"]).alias("seats")]
    for text in ("meeting_port", "target_fish", "captain_experience", "contact_phone",
                 "whatsapp_link", "wechat"):
        cols.append(empty_to_null(b[text]).alias(text))
    cols += [nonzero(js_float(b["price_per_seat"])).alias("price_per_seat"),
             empty_to_null(b["price_includes"]).alias("price_includes"),
             nonzero(js_int(b["charter_min_people"])).alias("charter_min_people"),
             empty_to_null(b["charter_note"]).alias("charter_note"),
             empty_to_null(b["facilities"]).alias("facilities"),
             empty_to_null(b["description"]).alias("description")]
    return cols


# --- boats -------------------------------------------------------------------------

def normalize_fields(form_posts: DataFrame) -> DataFrame:
    """Typed boat profile fields of every create and update post."""
    posts = posts_of(form_posts, ["boat_create", "boat_update"], PROFILE_FIELDS)
    return posts.select("seq", *profile_values(F.col("b")))


def register_users(form_posts: DataFrame, users: DataFrame) -> ChangeResult:
    """New accounts: required fields, a valid role, then an unused username."""
    names = ["username", "password_hash", "name", "role", "phone"]
    posts = posts_of(form_posts, "register", names)
    b = F.col("b")
    complete = present(b["username"]) & present(b["password_hash"]) & present(b["name"])
    valid = complete & b["role"].isin(*ROLES)
    taken = users.select(F.col("username").alias("_u")).distinct().withColumn("_taken", F.lit(True))
    staged = (posts.withColumn("_u", b["username"]).withColumn("_valid", F.coalesce(valid, F.lit(False)))
              .join(taken, "_u", "left"))
    candidates = first_per_key(staged.filter(F.col("_valid")), "_u").select("seq", "_first")
    staged = staged.join(candidates, "seq", "left")
    reason = reason_chain((complete, "missing_field"), (b["role"].isin(*ROLES), "bad_value"),
                          (F.col("_taken").isNull() & F.col("_first"), "duplicate"))
    judged = staged.withColumn("reason", reason)
    base = high_water(users)
    new = number_rows(judged.filter(F.col("reason") == "ok"), base, name="user_id")
    report = judged.join(new.select("seq", "user_id"), "seq", "left").select("seq", "reason", "user_id")
    added = new.select(F.col("user_id").alias("id"), F.col("b.username").alias("username"),
                       F.col("b.password_hash").alias("password_hash"), F.col("b.role").alias("role"),
                       F.col("b.name").alias("name"), empty_to_null(F.col("b.phone")).alias("phone"),
                       F.col("ts").alias("created_at"))
    return ChangeResult({"users": users.unionByName(added)}, report)


def create_boats(form_posts: DataFrame, users: DataFrame, boats: DataFrame) -> ChangeResult:
    """New boats from captains' posts; seats must be at least 1."""
    posts = with_role(posts_of(form_posts, "boat_create", PROFILE_FIELDS), users)
    b = F.col("b")
    reason = reason_chain(
        (F.col("_captain"), "wrong_role"),
        (present(b["name"]) & present(b["boat_type"]) & present(b["seats"]), "missing_field"),
        (js_int(b["seats"]) >= 1, "bad_value"))
    judged = posts.withColumn("reason", reason)
    new = number_rows(judged.filter(F.col("reason") == "ok"), high_water(boats), name="boat_id")
    report = judged.join(new.select("seq", "boat_id"), "seq", "left").select("seq", "reason", "boat_id")
    added = new.select(F.col("boat_id").alias("id"), F.col("actor_id").alias("captain_id"),
                       F.lit(None).cast("string").alias("cover_image"),
                       *profile_values(b), F.col("ts").alias("created_at")).select(*BOAT_COLUMNS)
    return ChangeResult({"boats": boats.unionByName(added)}, report)


def update_boats(form_posts: DataFrame, users: DataFrame, boats: DataFrame) -> ChangeResult:
    """Owners overwrite all 16 profile fields; the last accepted post on a boat wins."""
    posts = with_owned_target(with_role(posts_of(form_posts, "boat_update", PROFILE_FIELDS), users),
                              boats)
    b = F.col("b")
    reason = reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (present(b["name"]) & present(b["boat_type"]) & present(b["seats"]), "missing_field"),
        (js_int(b["seats"]).isNotNull(), "bad_value"))
    judged = posts.withColumn("reason", reason)
    ok = F.col("reason") == "ok"
    report = judged.select("seq", "reason", F.col("target_id").alias("boat_id"),
                           F.when(ok, js_int(b["seats"])).alias("seats"))
    latest = (judged.filter(ok).select("target_id", "seq", F.struct(*profile_values(b)).alias("p"))
              .groupBy("target_id").agg(F.max_by("p", "seq").alias("p")))
    merged = boats.join(latest, boats["id"] == latest["target_id"], "left")
    hit = F.col("target_id").isNotNull()
    cols = [F.when(hit, F.col(f"p.{c}")).otherwise(boats[c]).alias(c) if c in PROFILE_FIELDS
            else boats[c] for c in BOAT_COLUMNS]
    return ChangeResult({"boats": merged.select(*cols)}, report)


# --- boat children ------------------------------------------------------------------

def add_boarding_points(form_posts, users, boats, boarding_points) -> ChangeResult:
    """Boarding points from their owners' posts; sort order defaults to 0."""
    names = ["name", "depart_time", "map_link", "sort_order"]
    posts = with_owned_target(with_role(posts_of(form_posts, "boarding_point_add", names), users),
                              boats)
    b = F.col("b")
    judged = posts.withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (present(b["name"]), "missing_field")))
    sort_order = F.coalesce(js_int(b["sort_order"]), F.lit(0))
    new = number_rows(judged.filter(F.col("reason") == "ok"), high_water(boarding_points),
                      name="point_id")
    report = judged.join(new.select("seq", "point_id"), "seq", "left").select(
        "seq", "reason", "point_id", F.when(F.col("point_id").isNotNull(), sort_order)
        .alias("sort_order"))
    added = new.select(F.col("point_id").alias("id"), F.col("target_id").alias("boat_id"),
                       b["name"].alias("name"), empty_to_null(b["depart_time"]).alias("depart_time"),
                       empty_to_null(b["map_link"]).alias("map_link"), sort_order.alias("sort_order"),
                       F.col("ts").alias("created_at"))
    return ChangeResult({"boarding_points": boarding_points.unionByName(added)}, report)


def add_areas(form_posts, users, boats, boat_areas) -> ChangeResult:
    """Fishing grounds from their owners' posts; coordinates read as numbers, 0 included."""
    names = ["name", "longitude", "latitude", "sea_area", "description"]
    posts = with_owned_target(with_role(posts_of(form_posts, "area_add", names), users), boats)
    b = F.col("b")
    lng, lat = js_float(b["longitude"]), js_float(b["latitude"])
    judged = posts.withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (present(b["name"]) & present(b["longitude"]) & present(b["latitude"]), "missing_field"),
        (lng.isNotNull() & lat.isNotNull(), "bad_value")))
    new = number_rows(judged.filter(F.col("reason") == "ok"), high_water(boat_areas), name="area_id")
    ok = F.col("area_id").isNotNull()
    report = judged.join(new.select("seq", "area_id"), "seq", "left").select(
        "seq", "reason", "area_id", F.when(ok, lng).alias("longitude"),
        F.when(ok, lat).alias("latitude"))
    added = new.select(F.col("area_id").alias("id"), F.col("target_id").alias("boat_id"),
                       b["name"].alias("name"), lng.alias("longitude"), lat.alias("latitude"),
                       empty_to_null(b["sea_area"]).alias("sea_area"),
                       empty_to_null(b["description"]).alias("description"),
                       F.col("ts").alias("created_at"))
    return ChangeResult({"boat_areas": boat_areas.unionByName(added)}, report)


def _upload_posts(form_posts, route, names, users, boats) -> DataFrame:
    posts = with_owned_target(with_role(posts_of(form_posts, route, names), users), boats)
    too_many, too_large, admitted = uploads.batch_checks(uploads.files_of(F.col("body")))
    return posts.withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (~(too_many | too_large), "bad_value"),
        (F.col("_owns"), "not_found"), (admitted > 0, "missing_field")))


def _admitted_files(judged: DataFrame) -> DataFrame:
    ok_posts = judged.filter(F.col("reason") == "ok")
    files = uploads.file_rows(ok_posts.select("seq", "body")).filter(F.col("admitted")).drop("reason")
    return files.join(ok_posts.drop("body"), "seq")


def add_catches(form_posts, users, boats, catches) -> ChangeResult:
    """One catch row per admitted photo, sharing the post's species and date."""
    judged = _upload_posts(form_posts, "catch_add", ["fish_species", "shot_date"], users, boats)
    files = _admitted_files(judged)
    counts = files.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("photos"))
    report = judged.join(counts, "seq", "left").select(
        "seq", "reason", F.coalesce(F.col("photos"), F.lit(0)).alias("photos"))

    def new_catches():
        new = number_rows(files, high_water(catches), order=("seq", "position"))
        added = new.select("id", F.col("target_id").alias("boat_id"),
                           F.col("stored_name").alias("photo"),
                           empty_to_null(F.col("b.fish_species")).alias("fish_species"),
                           empty_to_null(F.col("b.shot_date")).alias("shot_date"),
                           F.col("ts").alias("created_at"))
        return catches.unionByName(added)
    return ChangeResult({"catches": new_catches}, report)


def add_images(form_posts, users, boats, boat_images) -> ChangeResult:
    """Gallery images; a boat without a cover takes the first image uploaded."""
    judged = _upload_posts(form_posts, "image_upload", [], users, boats)
    files = _admitted_files(judged)
    counts = files.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("images"),
                                      F.min_by("stored_name", "position").alias("_first_name"))
    coverless = boats.filter(~present(F.col("cover_image"))).select(F.col("id").alias("target_id"))
    firsts = (judged.filter(F.col("reason") == "ok").join(coverless, "target_id", "left_semi")
              .groupBy("target_id").agg(F.min("seq").alias("seq"))
              .withColumn("cover_set", F.lit(True)))
    report = (judged.join(counts, "seq", "left").join(firsts.select("seq", "cover_set"), "seq", "left")
              .select("seq", "reason", F.coalesce(F.col("images"), F.lit(0)).alias("images"),
                      F.coalesce(F.col("cover_set"), F.lit(False)).alias("cover_set")))
    covers = firsts.join(counts, "seq").select(F.col("target_id").alias("id"),
                                               F.col("_first_name").alias("_cover"))
    new_boats = (boats.join(covers, "id", "left")
                 .withColumn("cover_image", F.coalesce(F.col("_cover"), F.col("cover_image")))
                 .select(*BOAT_COLUMNS))

    def new_images():
        new = number_rows(files, high_water(boat_images), order=("seq", "position"))
        added = new.select("id", F.col("target_id").alias("boat_id"),
                           F.col("stored_name").alias("filename"), F.col("ts").alias("created_at"))
        return boat_images.unionByName(added)
    return ChangeResult({"boat_images": new_images, "boats": new_boats}, report)


def set_covers(form_posts, users, boats, boat_images) -> ChangeResult:
    """The cover becomes one of the boat's own images; the last accepted post wins."""
    posts = with_owned_target(with_role(posts_of(form_posts, "image_cover", ["child_id"]), users),
                              boats)
    images = boat_images.select(F.col("id").alias("_image"), F.col("boat_id").alias("_ib"),
                                F.col("filename").alias("_filename"))
    staged = posts.withColumn("_image", decimal_id(F.col("b.child_id"))).join(images, "_image", "left")
    judged = staged.withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (F.col("_ib") == F.col("target_id"), "not_found")))
    ok = F.col("reason") == "ok"
    report = judged.select("seq", "reason", F.col("target_id").alias("boat_id"),
                           F.when(ok, F.col("_filename")).alias("cover_image"))
    latest = (judged.filter(ok).groupBy("target_id")
              .agg(F.max_by("_filename", "seq").alias("_cover"), F.lit(True).alias("_hit")))
    new_boats = (boats.join(latest, boats["id"] == latest["target_id"], "left")
                 .withColumn("cover_image", F.when(F.col("_hit"), F.col("_cover"))
                             .otherwise(F.col("cover_image")))
                 .select(*BOAT_COLUMNS))
    return ChangeResult({"boats": new_boats}, report)


def delete_images(form_posts, users, boats, boat_images) -> ChangeResult:
    """Delete images; a deleted cover passes to the boat's lowest-id remaining image.

    The cover after each accepted delete is worked out without a loop:
    before the first delete that hits the stored cover it is unchanged,
    and from then on it is always the lowest-id image still present.  The
    lowest remaining id after each delete comes from one window per boat
    over images (keyed by the seq that deletes them) and deletes, in
    descending key order, split into ranges for a boat with very many rows.
    """
    posts = with_role(posts_of(form_posts, "image_delete", ["child_id"]), users)
    images = boat_images.select(F.col("id").alias("image_id"), F.col("boat_id").alias("_ib"),
                                F.col("filename").alias("_filename"))
    owners = boats.select(F.col("id").alias("_ib"), F.col("captain_id").alias("_owner"),
                          F.col("cover_image").alias("_cover0"))
    staged = (posts.withColumn("image_id", decimal_id(F.col("b.child_id")))
              .join(images, "image_id", "left").join(owners, "_ib", "left"))
    eligible = F.col("_captain") & F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
    firsts = first_per_key(staged.filter(eligible), "image_id").select("seq", "_first")
    judged = staged.join(firsts, "seq", "left").withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.coalesce(F.col("_first"), F.lit(False)), "not_found")))
    done = judged.filter(F.col("reason") == "ok").select(
        "seq", "image_id", F.col("_ib").alias("boat_id"), "_filename", "_cover0")
    hits = (done.filter(F.col("_filename") == F.col("_cover0")).groupBy("boat_id")
            .agg(F.min("seq").alias("_hit_seq")))
    touched = done.select("boat_id").distinct()
    gone = done.select("image_id", F.col("seq").alias("_gone_at"))
    # On a time line reversed by deleting seq (never-deleted images last of
    # all), the images still present after a delete are exactly those at a
    # strictly earlier point, and the lowest id among them is the largest
    # (-id, filename): a split running maximum (max_before).
    image_events = (boat_images.join(touched, "boat_id", "left_semi")
                    .join(gone, boat_images["id"] == gone["image_id"], "left")
                    .select("boat_id",
                            (-F.coalesce(F.col("_gone_at"), F.lit(LATEST))).alias("_at"),
                            F.struct((-F.col("id")).alias("nid"), F.col("filename")).alias("_img"),
                            F.lit(None).cast("long").alias("seq")))
    delete_events = done.select("boat_id", (-F.col("seq")).alias("_at"),
                                F.lit(None).cast("struct<nid:bigint,filename:string>").alias("_img"),
                                "seq")
    remaining = (max_before(image_events.unionByName(delete_events), ["boat_id"], "_at", "_img",
                            "_lowest")
                 .filter(F.col("seq").isNotNull())
                 .select("seq", F.col("_lowest.filename").alias("_lowest_name")))
    after = (done.join(hits, "boat_id", "left").join(remaining, "seq", "left")
             .select("seq", "boat_id", F.when(F.col("seq") >= F.col("_hit_seq"), F.col("_lowest_name"))
                     .otherwise(F.col("_cover0")).alias("cover_after")))
    report = judged.join(after, "seq", "left").select(
        "seq", "reason", "image_id", "boat_id", F.col("cover_after").alias("cover_image"))
    final_cover = (after.groupBy("boat_id").agg(F.max_by("cover_after", "seq").alias("_cover"))
                   .withColumn("_hit", F.lit(True)))
    new_boats = (boats.join(final_cover, boats["id"] == final_cover["boat_id"], "left")
                 .withColumn("cover_image", F.when(F.col("_hit"), F.col("_cover"))
                             .otherwise(F.col("cover_image")))
                 .select(*BOAT_COLUMNS))
    kept = boat_images.join(gone, boat_images["id"] == gone["image_id"], "left_anti")
    return ChangeResult({"boat_images": kept, "boats": new_boats}, report)


CHILD_ROUTES = {"boarding_point_delete": ("boarding", "boarding_points"),
                "area_delete": ("area", "boat_areas"),
                "catch_delete": ("catch", "catches")}


def delete_children(form_posts, users, boats, children: dict) -> ChangeResult:
    """Delete boarding points, areas or catches named by their owners' posts."""
    posts = with_role(posts_of(form_posts, list(CHILD_ROUTES), ["child_id"]), users)
    posts = posts.withColumn("child_id", decimal_id(F.col("b.child_id")))
    owners = boats.select(F.col("id").alias("_cb"), F.col("captain_id").alias("_owner"))
    parts, tables = [], {}
    for route, (kind, table) in CHILD_ROUTES.items():
        rows = children[table].select(F.col("id").alias("child_id"), F.col("boat_id").alias("_cb"))
        mine = (posts.filter(F.col("route") == route).join(rows, "child_id", "left")
                .join(owners, "_cb", "left").withColumn("kind", F.lit(kind)))
        eligible = F.col("_captain") & F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
        firsts = first_per_key(mine.filter(eligible), "child_id").select("seq", "_first")
        judged = mine.join(firsts, "seq", "left").withColumn("reason", reason_chain(
            (F.col("_captain"), "wrong_role"),
            (F.coalesce(F.col("_first"), F.lit(False)), "not_found")))
        parts.append(judged.select("seq", "kind", "child_id", "reason"))
        removed = judged.filter(F.col("reason") == "ok").select(F.col("child_id").alias("id"))
        tables[table] = children[table].join(removed, "id", "left_anti")
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ChangeResult(tables, report)


def publish_trips(form_posts, users, boats, trips) -> ChangeResult:
    """New sailings on own boats; offered seats must fit the boat."""
    posts = with_owned_target(with_role(posts_of(form_posts, "trip_publish", TRIP_FIELDS), users),
                              boats)
    boat_info = boats.select(F.col("id").alias("target_id"), F.col("seats").alias("_boat_seats"),
                             F.col("charter_min_people").alias("_boat_min"))
    b = F.col("b")
    seats, price = js_int(b["available_seats"]), js_float(b["price_per_seat"])
    staged = posts.join(boat_info, "target_id", "left")
    judged = staged.withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (present(b["depart_date"]) & present(b["price_per_seat"]) & present(b["available_seats"]),
         "missing_field"),
        ((seats >= 1) & price.isNotNull() & strict_date(b["depart_date"]).isNotNull(), "bad_value"),
        (seats <= F.col("_boat_seats"), "over_capacity")))
    given_min = js_int(b["min_people"])
    min_people = F.when(given_min > 0, given_min).otherwise(F.col("_boat_min"))
    new = number_rows(judged.filter(F.col("reason") == "ok"), high_water(trips), name="trip_id")
    ok = F.col("trip_id").isNotNull()
    report = judged.join(new.select("seq", "trip_id"), "seq", "left").select(
        "seq", "reason", "trip_id", F.when(ok, seats).alias("available_seats"),
        F.when(ok, min_people).alias("min_people"))
    added = new.select(F.col("trip_id").alias("id"), F.col("target_id").alias("boat_id"),
                       b["depart_date"].alias("depart_date"),
                       empty_to_null(b["depart_time"]).alias("depart_time"),
                       empty_to_null(b["return_time"]).alias("return_time"),
                       seats.alias("available_seats"), price.alias("price_per_seat"),
                       F.lit("recruiting").alias("status"), min_people.alias("min_people"),
                       empty_to_null(b["note"]).alias("note"), F.col("ts").alias("created_at"))
    return ChangeResult({"trips": trips.unionByName(added)}, report)


BOAT_CHILD_TABLES = ("boat_images", "boarding_points", "boat_areas", "trips", "catches")


def delete_boats(form_posts, users, boats, children: dict, bookings) -> ChangeResult:
    """Delete boats with their children, refusing boats whose sailings have bookings."""
    posts = with_owned_target(with_role(posts_of(form_posts, "boat_delete", []), users), boats)
    booked = (bookings.select("trip_id").distinct()
              .join(children["trips"].select(F.col("id").alias("trip_id"),
                                             F.col("boat_id").alias("target_id")), "trip_id")
              .select("target_id").distinct().withColumn("_booked", F.lit(True)))
    staged = posts.join(booked, "target_id", "left")
    eligible = F.col("_captain") & F.col("_owns")
    firsts = first_per_key(staged.filter(eligible), "target_id").select("seq", "_first")
    # A booked boat is never removed, so every post on it fails as bad_state;
    # on an unbooked boat the first post removes it and later ones find nothing.
    judged = staged.join(firsts, "seq", "left").withColumn("reason", reason_chain(
        (F.col("_captain"), "wrong_role"), (F.col("_owns"), "not_found"),
        (F.col("_booked").isNull(), "bad_state"),
        (F.coalesce(F.col("_first"), F.lit(False)), "not_found")))
    removed = judged.filter(F.col("reason") == "ok").select(F.col("target_id").alias("boat_id"))
    counts = None
    for name in BOAT_CHILD_TABLES:
        c = (children[name].join(removed, "boat_id", "left_semi").groupBy("boat_id")
             .agg(F.count(F.lit(1)).alias("_n")))
        counts = c if counts is None else counts.unionByName(c)
    totals = counts.groupBy("boat_id").agg(F.sum("_n").alias("_rows"))
    report = (judged.join(totals.withColumnRenamed("boat_id", "target_id"), "target_id", "left")
              .select("seq", "reason", F.col("target_id").alias("boat_id"),
                      F.when(F.col("reason") == "ok", F.coalesce(F.col("_rows"), F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("child_rows")))
    tables = {"boats": boats.join(removed.withColumnRenamed("boat_id", "id"), "id", "left_anti")}
    for name in BOAT_CHILD_TABLES:
        tables[name] = children[name].join(removed, "boat_id", "left_anti")
    return ChangeResult(tables, report)


# Reference SQL (DuckDB), used by the tests.
_SQL_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]")


def _field_sql(name: str) -> str:
    return f"CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{name}') END"


def _int_sql(expr: str) -> str:
    return f"try_cast(nullif(regexp_extract({expr}, '^{_SQL_WS}*([+-]?[0-9]+)', 1), '') AS INTEGER)"


def _float_sql(expr: str) -> str:
    pattern = (f"^{_SQL_WS}*([+-]?(?:Infinity|(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
               f"(?:[eE][+-]?[0-9]+)?))")
    return f"try_cast(nullif(regexp_extract({expr}, '{pattern}', 1), '') AS DOUBLE)"


def _normalize_sql() -> str:
    cols = ["seq", f"{_field_sql('name')} AS name", f"{_field_sql('boat_type')} AS boat_type",
            f"nullif({_float_sql(_field_sql('length_m'))}, 0) AS length_m",
            f"{_int_sql(_field_sql('seats'))} AS seats"]
    for text in ("meeting_port", "target_fish", "captain_experience", "contact_phone",
                 "whatsapp_link", "wechat"):
        cols.append(f"nullif({_field_sql(text)}, '') AS {text}")
    cols += [f"nullif({_float_sql(_field_sql('price_per_seat'))}, 0) AS price_per_seat",
             f"nullif({_field_sql('price_includes')}, '') AS price_includes",
             f"nullif({_int_sql(_field_sql('charter_min_people'))}, 0) AS charter_min_people",
             f"nullif({_field_sql('charter_note')}, '') AS charter_note",
             f"nullif({_field_sql('facilities')}, '') AS facilities",
             f"nullif({_field_sql('description')}, '') AS description"]
    return ("SELECT " + ",\n       ".join(cols)
            + "\nFROM form_posts WHERE route IN ('boat_create', 'boat_update')")


NORMALIZE_FIELDS_SQL = _normalize_sql()


def _present_sql(expr: str) -> str:
    return f"coalesce({expr} <> '', false)"


def _is_captain_sql(alias: str = "p") -> str:
    return (f"coalesce((SELECT role FROM users u WHERE u.id = {alias}.actor_id) = 'captain', "
            f"false)")


def _owns_sql(alias: str = "p") -> str:
    return (f"coalesce((SELECT captain_id FROM boats b WHERE b.id = {alias}.target_id) = "
            f"{alias}.actor_id, false)")


def _new_ids_sql(table: str, id_name: str) -> str:
    return (f"CASE WHEN reason = 'ok' THEN (SELECT coalesce(MAX(id), 0) FROM {table}) + "
            f"COUNT(*) FILTER (WHERE reason = 'ok') OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) "
            f"END AS {id_name}")


REGISTER_USERS_SQL = f"""
WITH p AS (
  SELECT seq, {_field_sql('username')} AS u, {_field_sql('password_hash')} AS h,
         {_field_sql('name')} AS n, {_field_sql('role')} AS r FROM form_posts
  WHERE route = 'register'
), v AS (
  SELECT *, {_present_sql('u')} AND {_present_sql('h')} AND {_present_sql('n')} AS complete,
         coalesce(r IN ('captain', 'angler'), false) AS role_ok FROM p
), firsts AS (SELECT u, MIN(seq) AS first_seq FROM v WHERE complete AND role_ok GROUP BY u),
j AS (
  SELECT seq, CASE WHEN NOT complete THEN 'missing_field' WHEN NOT role_ok THEN 'bad_value'
                   WHEN u IN (SELECT username FROM users)
                     OR seq <> (SELECT first_seq FROM firsts f WHERE f.u = v.u) THEN 'duplicate'
                   ELSE 'ok' END AS reason
  FROM v
)
SELECT seq, reason, {_new_ids_sql('users', 'user_id')} FROM j
"""

CREATE_BOATS_SQL = f"""
WITH p AS (SELECT * FROM form_posts WHERE route = 'boat_create'),
j AS (
  SELECT seq, CASE WHEN NOT {_is_captain_sql()} THEN 'wrong_role'
    WHEN NOT ({_present_sql(_field_sql('name'))} AND {_present_sql(_field_sql('boat_type'))}
              AND {_present_sql(_field_sql('seats'))}) THEN 'missing_field'
    WHEN NOT coalesce({_int_sql(_field_sql('seats'))} >= 1, false) THEN 'bad_value'
    ELSE 'ok' END AS reason
  FROM p
)
SELECT seq, reason, {_new_ids_sql('boats', 'boat_id')} FROM j
"""

_STRICT_DATE_SQL = ("coalesce(regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    "AND try_strptime({d}, '%Y-%m-%d') IS NOT NULL, false)")

PUBLISH_TRIPS_SQL = f"""
WITH p AS (
  SELECT seq, actor_id, target_id, {_field_sql('depart_date')} AS d,
         {_field_sql('price_per_seat')} AS price, {_field_sql('available_seats')} AS seats_raw,
         {_int_sql(_field_sql('available_seats'))} AS seats_n,
         {_float_sql(_field_sql('price_per_seat'))} AS price_n,
         {_int_sql(_field_sql('min_people'))} AS given_min
  FROM form_posts WHERE route = 'trip_publish'
), j AS (
  SELECT p.*, b.seats AS boat_seats, b.charter_min_people AS boat_min,
    CASE WHEN NOT {_is_captain_sql()} THEN 'wrong_role'
         WHEN NOT {_owns_sql()} THEN 'not_found'
         WHEN NOT ({_present_sql('d')} AND {_present_sql('price')} AND {_present_sql('seats_raw')})
           THEN 'missing_field'
         WHEN NOT (coalesce(seats_n >= 1, false) AND price_n IS NOT NULL
                   AND {_STRICT_DATE_SQL.format(d='d')}) THEN 'bad_value'
         WHEN NOT coalesce(seats_n <= b.seats, false) THEN 'over_capacity'
         ELSE 'ok' END AS reason
  FROM p LEFT JOIN boats b ON b.id = p.target_id
)
SELECT seq, reason, {_new_ids_sql('trips', 'trip_id')},
       CASE WHEN reason = 'ok' THEN seats_n END AS available_seats,
       CASE WHEN reason = 'ok' THEN CASE WHEN given_min > 0 THEN given_min ELSE boat_min END
       END AS min_people
FROM j
"""


def _delete_children_sql() -> str:
    parts = []
    for route, (kind, table) in CHILD_ROUTES.items():
        raw = (f"regexp_replace({_field_sql('child_id')}, "
               f"'^{_SQL_WS}+|{_SQL_WS}+\\z', '', 'g')")
        parts.append(f"""
SELECT seq, '{kind}' AS kind, actor_id,
       CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN try_cast({raw} AS BIGINT) END AS child_id,
       {_is_captain_sql('form_posts')} AS captain, '{table}' AS tbl
FROM form_posts WHERE route = '{route}'""")
    union = "\nUNION ALL\n".join(parts)
    owner = " ".join(
        f"WHEN '{table}' THEN (SELECT b.captain_id FROM {table} x JOIN boats b "
        f"ON b.id = x.boat_id WHERE x.id = c.child_id)"
        for _, (_, table) in CHILD_ROUTES.items())
    return f"""
WITH c AS ({union}
), e AS (
  SELECT *, captain AND coalesce((CASE tbl {owner} END) = actor_id, false) AS eligible FROM c
), f AS (SELECT tbl, child_id, MIN(seq) AS first_seq FROM e WHERE eligible GROUP BY tbl, child_id)
SELECT seq, kind, child_id,
       CASE WHEN NOT captain THEN 'wrong_role'
            WHEN eligible AND seq = (SELECT first_seq FROM f WHERE f.tbl = e.tbl
                                     AND f.child_id = e.child_id) THEN 'ok'
            ELSE 'not_found' END AS reason
FROM e
"""


DELETE_CHILDREN_SQL = _delete_children_sql()


ADD_BOARDING_POINTS_SQL = f"""
WITH p AS (SELECT * FROM form_posts WHERE route = 'boarding_point_add'),
j AS (
  SELECT seq, coalesce({_int_sql(_field_sql('sort_order'))}, 0) AS so,
    CASE WHEN NOT {_is_captain_sql()} THEN 'wrong_role' WHEN NOT {_owns_sql()} THEN 'not_found'
         WHEN NOT {_present_sql(_field_sql('name'))} THEN 'missing_field' ELSE 'ok' END AS reason
  FROM p
)
SELECT seq, reason, {_new_ids_sql('boarding_points', 'point_id')},
       CASE WHEN reason = 'ok' THEN so END AS sort_order
FROM j
"""

ADD_AREAS_SQL = f"""
WITH p AS (SELECT *, {_float_sql(_field_sql('longitude'))} AS lng,
                  {_float_sql(_field_sql('latitude'))} AS lat
           FROM form_posts WHERE route = 'area_add'),
j AS (
  SELECT seq, lng, lat,
    CASE WHEN NOT {_is_captain_sql()} THEN 'wrong_role' WHEN NOT {_owns_sql()} THEN 'not_found'
         WHEN NOT ({_present_sql(_field_sql('name'))} AND {_present_sql(_field_sql('longitude'))}
                   AND {_present_sql(_field_sql('latitude'))}) THEN 'missing_field'
         WHEN lng IS NULL OR lat IS NULL THEN 'bad_value' ELSE 'ok' END AS reason
  FROM p
)
SELECT seq, reason, {_new_ids_sql('boat_areas', 'area_id')},
       CASE WHEN reason = 'ok' THEN lng END AS longitude,
       CASE WHEN reason = 'ok' THEN lat END AS latitude
FROM j
"""

UPDATE_BOATS_SQL = f"""
WITH p AS (SELECT * FROM form_posts WHERE route = 'boat_update'),
j AS (
  SELECT seq, target_id, {_int_sql(_field_sql('seats'))} AS seats_n,
    CASE WHEN NOT {_is_captain_sql()} THEN 'wrong_role' WHEN NOT {_owns_sql()} THEN 'not_found'
         WHEN NOT ({_present_sql(_field_sql('name'))} AND {_present_sql(_field_sql('boat_type'))}
                   AND {_present_sql(_field_sql('seats'))}) THEN 'missing_field'
         WHEN {_int_sql(_field_sql('seats'))} IS NULL THEN 'bad_value' ELSE 'ok' END AS reason
  FROM p
)
SELECT seq, reason, target_id AS boat_id, CASE WHEN reason = 'ok' THEN seats_n END AS seats FROM j
"""

SET_COVERS_SQL = f"""
WITH p AS (
  SELECT *, regexp_replace({_field_sql('child_id')}, '^{_SQL_WS}+|{_SQL_WS}+\\z', '', 'g') AS raw
  FROM form_posts WHERE route = 'image_cover'
), q AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN try_cast(raw AS BIGINT) END
              AS image_id FROM p
), j AS (
  SELECT q.seq, q.target_id, i.filename,
    CASE WHEN NOT {_is_captain_sql('q')} THEN 'wrong_role' WHEN NOT {_owns_sql('q')} THEN 'not_found'
         WHEN NOT coalesce(i.boat_id = q.target_id, false) THEN 'not_found' ELSE 'ok' END AS reason
  FROM q LEFT JOIN boat_images i ON i.id = q.image_id
)
SELECT seq, reason, target_id AS boat_id, CASE WHEN reason = 'ok' THEN filename END AS cover_image
FROM j
"""

DELETE_BOATS_SQL = f"""
WITH p AS (SELECT * FROM form_posts WHERE route = 'boat_delete'),
e AS (
  SELECT seq, target_id, {_is_captain_sql()} AS captain, {_owns_sql()} AS owns,
         EXISTS (SELECT 1 FROM bookings k JOIN trips t ON t.id = k.trip_id
                 WHERE t.boat_id = p.target_id) AS booked
  FROM p
), f AS (SELECT target_id, MIN(seq) AS first_seq FROM e WHERE captain AND owns GROUP BY target_id),
j AS (
  SELECT e.*, CASE WHEN NOT captain THEN 'wrong_role' WHEN NOT owns THEN 'not_found'
                   WHEN booked THEN 'bad_state'
                   WHEN seq <> (SELECT first_seq FROM f WHERE f.target_id = e.target_id)
                     THEN 'not_found'
                   ELSE 'ok' END AS reason
  FROM e
)
SELECT seq, reason, target_id AS boat_id,
       CAST(CASE WHEN reason = 'ok' THEN
         (SELECT COUNT(*) FROM boat_images x WHERE x.boat_id = j.target_id)
         + (SELECT COUNT(*) FROM boarding_points x WHERE x.boat_id = j.target_id)
         + (SELECT COUNT(*) FROM boat_areas x WHERE x.boat_id = j.target_id)
         + (SELECT COUNT(*) FROM trips x WHERE x.boat_id = j.target_id)
         + (SELECT COUNT(*) FROM catches x WHERE x.boat_id = j.target_id)
       ELSE 0 END AS BIGINT) AS child_rows
FROM j
"""



def _upload_reason_sql() -> str:
    return f"""CASE WHEN NOT {_is_captain_sql('b')} THEN 'wrong_role'
         WHEN too_many OR too_large THEN 'bad_value'
         WHEN NOT {_owns_sql('b')} THEN 'not_found'
         WHEN admitted = 0 THEN 'missing_field' ELSE 'ok' END"""


ADD_CATCHES_SQL = f"""
WITH b AS ({uploads.batch_sql("route = 'catch_add'")}),
j AS (SELECT seq, admitted, {_upload_reason_sql()} AS reason FROM b)
SELECT seq, reason, CAST(CASE WHEN reason = 'ok' THEN admitted ELSE 0 END AS INTEGER) AS photos
FROM j
"""

ADD_IMAGES_SQL = f"""
WITH b AS ({uploads.batch_sql("route = 'image_upload'")}),
j AS (SELECT seq, target_id, admitted, {_upload_reason_sql()} AS reason FROM b),
firsts AS (
  SELECT target_id, MIN(seq) AS first_seq FROM j
  WHERE reason = 'ok' AND target_id IN (SELECT id FROM boats
                                         WHERE cover_image IS NULL OR cover_image = '')
  GROUP BY target_id
)
SELECT seq, reason, CAST(CASE WHEN reason = 'ok' THEN admitted ELSE 0 END AS INTEGER) AS images,
       coalesce(seq = (SELECT first_seq FROM firsts f WHERE f.target_id = j.target_id), false)
         AS cover_set
FROM j
"""

# Drafts with their target, and the first failed boat-level check.
_IMPORT_JUDGE_CTE = f"""
WITH p AS (
  SELECT *, {_field_sql('target_boat_id')} AS t_raw FROM form_posts WHERE route = 'import_save'
), q AS (
  SELECT *, {_present_sql('t_raw')} AS has_target,
         regexp_replace(t_raw, '^{_SQL_WS}+|{_SQL_WS}+\\z', '', 'g') AS t_trim FROM p
), r AS (
  SELECT *, CASE WHEN has_target AND regexp_full_match(t_trim, '[+-]?[0-9]+')
                 THEN try_cast(t_trim AS BIGINT) END AS target FROM q
), j AS (
  SELECT seq, has_target, target,
    CASE WHEN NOT {_is_captain_sql('r')} THEN 'wrong_role'
         WHEN has_target AND NOT coalesce((SELECT captain_id FROM boats b WHERE b.id = r.target)
                                          = r.actor_id, false) THEN 'not_found'
         WHEN NOT has_target AND NOT {_present_sql(_field_sql('boat_name'))} THEN 'missing_field'
         WHEN NOT has_target AND nullif({_int_sql(_field_sql('seats'))}, 0) IS NULL
           THEN 'bad_value'
         ELSE 'ok' END AS reason
  FROM r
)
"""

IMPORT_BOATS_SQL = _IMPORT_JUDGE_CTE + """
SELECT seq, reason,
       CASE WHEN reason = 'ok' AND has_target THEN target
            WHEN reason = 'ok' THEN (SELECT coalesce(MAX(id), 0) FROM boats)
              + COUNT(*) FILTER (WHERE reason = 'ok' AND NOT has_target)
                OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS boat_id,
       reason = 'ok' AND NOT has_target AS created
FROM j
"""




# Deleting the cover hands it to the boat's lowest-id remaining image; a
# recursive walk over each boat's delete posts in seq order states that.
DELETE_IMAGES_SQL = f"""
WITH RECURSIVE
p AS (
  SELECT seq, actor_id,
         regexp_replace({_field_sql('child_id')}, '^{_SQL_WS}+|{_SQL_WS}+\\z', '', 'g') AS raw
  FROM form_posts WHERE route = 'image_delete'
),
q AS (SELECT *, CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN try_cast(raw AS BIGINT) END
                  AS image_id FROM p),
e AS (
  SELECT q.seq, q.image_id, i.boat_id, i.filename,
         coalesce((SELECT role FROM users u WHERE u.id = q.actor_id) = 'captain', false) AS captain,
         i.id IS NOT NULL AND coalesce((SELECT captain_id FROM boats b WHERE b.id = i.boat_id)
                                       = q.actor_id, false) AS owner,
         row_number() OVER (PARTITION BY i.boat_id ORDER BY q.seq) AS rn
  FROM q LEFT JOIN boat_images i ON i.id = q.image_id
),
walk AS (
  SELECT b.id AS boat_id, CAST(0 AS BIGINT) AS rn, b.cover_image AS cover,
         CAST([] AS BIGINT[]) AS gone, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS reason,
         CAST(NULL AS BIGINT) AS image_id
  FROM boats b WHERE b.id IN (SELECT boat_id FROM e)
  UNION ALL
  SELECT s.boat_id, s.rn,
         CASE WHEN s.reason = 'ok' AND s.cover = s.filename
              THEN (SELECT min_by(x.filename, x.id) FROM boat_images x
                    WHERE x.boat_id = s.boat_id
                      AND NOT list_contains(list_append(s.gone, s.image_id), x.id))
              ELSE s.cover END,
         CASE WHEN s.reason = 'ok' THEN list_append(s.gone, s.image_id) ELSE s.gone END,
         s.seq, s.reason, s.image_id
  FROM (
    SELECT w.boat_id, e.rn, w.cover, w.gone, e.seq, e.image_id, e.filename,
           CASE WHEN NOT e.captain THEN 'wrong_role'
                WHEN NOT e.owner OR list_contains(w.gone, e.image_id) THEN 'not_found'
                ELSE 'ok' END AS reason
    FROM walk w JOIN e ON e.boat_id = w.boat_id AND e.rn = w.rn + 1
  ) s
)
SELECT seq, reason, image_id, CASE WHEN reason = 'ok' THEN boat_id END AS boat_id,
       CASE WHEN reason = 'ok' THEN cover END AS cover_image
FROM walk WHERE seq IS NOT NULL
UNION ALL
SELECT seq, CASE WHEN NOT captain THEN 'wrong_role' ELSE 'not_found' END, image_id,
       CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM e WHERE boat_id IS NULL OR boat_id NOT IN (SELECT id FROM boats)
"""
