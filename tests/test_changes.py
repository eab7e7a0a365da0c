"""Validated changes from form posts, on small posts built here.

Every account, boat and post below is made up for the tests.
"""

import datetime as dt
import json
import random

from tidebook.operators import changes
from tidebook.sources import schemas

T0 = dt.datetime(2026, 6, 1)


def posts(spark, rows):
    out = []
    for seq, actor, route, target, body in rows:
        text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        out.append((seq, T0 + dt.timedelta(seconds=seq), actor, route, target, text))
    return spark.createDataFrame(out, schemas.FORM_POSTS)


def users(spark, rows):
    return spark.createDataFrame([(i, name, "h", role, name, None, T0) for i, name, role in rows],
                                 schemas.USERS)


def boats(spark, rows):
    return spark.createDataFrame(
        [(i, cap, f"b{i}", "t", None, seats, cover) + (None,) * 8 + (min_people,) + (None,) * 3 + (T0,)
         for i, cap, seats, cover, min_people in rows], schemas.BOATS)


def images(spark, rows):
    return spark.createDataFrame([(i, boat, name, T0) for i, boat, name in rows], schemas.BOAT_IMAGES)


def report(result, *cols):
    return {r.seq: tuple(r[c] for c in cols) for r in result.report.collect()}


CAPTAIN, OTHER, ANGLER = 1, 2, 3


def people(spark):
    return users(spark, [(CAPTAIN, "cap", "captain"), (OTHER, "cap2", "captain"),
                         (ANGLER, "fish", "angler")])


def test_normalize_fields(spark):
    p = posts(spark, [(1, CAPTAIN, "boat_create", None,
                       {"name": "海風", "boat_type": "t", "seats": "12x", "length_m": "0",
                        "meeting_port": "", "price_per_seat": " 1e3", "charter_min_people": "abc",
                        "wechat": " ", "facilities": "0"}),
                      (2, CAPTAIN, "boat_update", 5, "{broken")])
    rows = {r.seq: r for r in changes.normalize_fields(p).collect()}
    r = rows[1]
    assert (r.seats, r.length_m, r.meeting_port, r.price_per_seat, r.charter_min_people) == (12, None, None, 1000.0, None)
    assert (r.wechat, r.facilities) == (" ", "0")
    assert rows[2].name is None and rows[2].seats is None


def test_register_users(spark):
    u = users(spark, [(10, "taken", "angler")])
    p = posts(spark, [
        (1, None, "register", None, {"username": "a", "password_hash": "x", "name": "A", "role": "angler", "phone": ""}),
        (2, None, "register", None, {"username": "a", "password_hash": "x", "name": "A2", "role": "angler"}),
        (3, None, "register", None, {"username": "b", "password_hash": "x", "name": "B", "role": "admin"}),
        (4, None, "register", None, {"username": "b", "password_hash": "x", "name": "B", "role": "captain"}),
        (5, None, "register", None, {"username": "taken", "password_hash": "x", "name": "T", "role": "angler"}),
        (6, None, "register", None, {"username": "A", "password_hash": "", "name": "T", "role": "angler"}),
        (7, None, "register", None, "not json")])
    result = changes.register_users(p, u)
    assert report(result, "reason", "user_id") == {
        1: ("ok", 11), 2: ("duplicate", None), 3: ("bad_value", None), 4: ("ok", 12),
        5: ("duplicate", None), 6: ("missing_field", None), 7: ("missing_field", None)}
    phones = {r.id: r.phone for r in result.tables["users"].collect()}
    assert phones[11] is None and len(phones) == 3


def test_create_and_update_seat_rules(spark):
    b = boats(spark, [(5, CAPTAIN, 8, None, None)])
    body = {"name": "n", "boat_type": "t", "seats": "0"}
    created = changes.create_boats(posts(spark, [(1, CAPTAIN, "boat_create", None, body)]), people(spark), b)
    assert report(created, "reason") == {1: ("bad_value",)}
    updated = changes.update_boats(posts(spark, [
        (1, CAPTAIN, "boat_update", 5, body), (2, OTHER, "boat_update", 5, body),
        (3, CAPTAIN, "boat_update", 5, {"name": "last", "boat_type": "t", "seats": "9"})]),
        people(spark), b)
    assert report(updated, "reason", "seats") == {1: ("ok", 0), 2: ("not_found", None), 3: ("ok", 9)}
    row = updated.tables["boats"].collect()[0]
    assert (row.name, row.seats, row.captain_id) == ("last", 9, CAPTAIN)


def test_publish_trips(spark):
    b = boats(spark, [(5, CAPTAIN, 18, None, 12)])
    t = spark.createDataFrame([], schemas.TRIPS)
    base = {"depart_date": "2026-08-01", "price_per_seat": "500", "available_seats": "18", "min_people": "0"}
    p = posts(spark, [(1, CAPTAIN, "trip_publish", 5, base),
                      (2, CAPTAIN, "trip_publish", 5, {**base, "available_seats": "19"}),
                      (3, CAPTAIN, "trip_publish", 5, {**base, "depart_date": "2026-02-31"}),
                      (4, ANGLER, "trip_publish", 5, base),
                      (5, CAPTAIN, "trip_publish", 5, {**base, "min_people": "4", "price_per_seat": "0"})])
    result = changes.publish_trips(p, people(spark), b, t)
    assert report(result, "reason", "trip_id", "min_people") == {
        1: ("ok", 1, 12), 2: ("over_capacity", None, None), 3: ("bad_value", None, None),
        4: ("wrong_role", None, None), 5: ("ok", 2, 4)}


def cover_brute_force(boat_rows, image_rows, deletes):
    cover = {b[0]: b[3] for b in boat_rows}
    owner = {b[0]: b[1] for b in boat_rows}
    imgs = {i[0]: (i[1], i[2]) for i in image_rows}
    out = {}
    for seq, actor, child in sorted(deletes):
        img = imgs.get(child)
        if img is None or owner.get(img[0]) != actor:
            out[seq] = ("not_found", None)
            continue
        boat, name = img
        del imgs[child]
        if cover[boat] == name:
            left = sorted(i for i, v in imgs.items() if v[0] == boat)
            cover[boat] = imgs[left[0]][1] if left else None
        out[seq] = ("ok", cover[boat])
    return out, cover


def test_delete_images_matches_brute_force(spark):
    rng = random.Random(3)
    boat_rows = [(5, CAPTAIN, 8, "f3", None), (6, CAPTAIN, 8, None, None), (7, OTHER, 8, "f9", None),
                 (8, CAPTAIN, 8, "missing.jpg", None)]
    image_rows = [(i, rng.choice([5, 6, 7, 8]), f"f{i}") for i in range(1, 16)]
    image_rows.append((16, 5, "f3"))
    deletes = [(seq, rng.choice([CAPTAIN, OTHER]), rng.choice(list(range(1, 18))))
               for seq in range(1, 40)]
    p = posts(spark, [(s, a, "image_delete", None, {"child_id": str(c)}) for s, a, c in deletes])
    result = changes.delete_images(p, people(spark), boats(spark, boat_rows), images(spark, image_rows))
    want, final = cover_brute_force(boat_rows, image_rows, deletes)
    assert report(result, "reason", "cover_image") == want
    assert {r.id: r.cover_image for r in result.tables["boats"].collect()} == final


def test_only_image_deleted_clears_cover(spark):
    result = changes.delete_images(posts(spark, [(1, CAPTAIN, "image_delete", None, {"child_id": "1"})]),
                                   people(spark), boats(spark, [(5, CAPTAIN, 8, "a.jpg", None)]),
                                   images(spark, [(1, 5, "a.jpg")]))
    assert report(result, "reason", "cover_image") == {1: ("ok", None)}


def test_delete_boats_and_children(spark):
    b = boats(spark, [(5, CAPTAIN, 8, None, None), (6, CAPTAIN, 8, None, None)])
    trips = spark.createDataFrame([(50, 5, "2026-08-01", None, None, 3, 1.0, "recruiting", None, None, T0),
                                   (60, 6, "2026-08-01", None, None, 3, 1.0, "recruiting", None, None, T0)],
                                  schemas.TRIPS)
    bookings = spark.createDataFrame([(1, 50, ANGLER, 1, None, None, "cancelled", T0)], schemas.BOOKINGS)
    empty = {n: spark.createDataFrame([], getattr(schemas, n.upper())) for n in
             ("boat_images", "boarding_points", "boat_areas", "catches")}
    children = dict(empty, trips=trips)
    p = posts(spark, [(1, CAPTAIN, "boat_delete", 5, {}), (2, CAPTAIN, "boat_delete", 6, {}),
                      (3, CAPTAIN, "boat_delete", 6, {}), (4, ANGLER, "boat_delete", 6, {})])
    result = changes.delete_boats(p, people(spark), b, children, bookings)
    assert report(result, "reason", "child_rows") == {
        1: ("bad_state", 0), 2: ("ok", 1), 3: ("not_found", 0), 4: ("wrong_role", 0)}
    assert [r.id for r in result.tables["boats"].collect()] == [5]
    assert [r.id for r in result.tables["trips"].collect()] == [50]


def test_delete_images_over_many_ranges(spark, many_ranges):
    test_delete_images_matches_brute_force(spark)
