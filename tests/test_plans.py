"""End-to-end plans on small tables built here (all rows made up for the tests)."""

import datetime as dt
import json

from tidebook.operators import announcements
from tidebook.plans import announcement_import, details, site_replay
from tidebook.sources import schemas
from tidebook.sources.tables import Tables

T0 = dt.datetime(2026, 6, 1)


def empty(spark, name):
    return spark.createDataFrame([], schemas.ALL[name])


def base_tables(spark, **given):
    frames = {n: empty(spark, n) for n in schemas.ALL}
    frames.update(given)
    return Tables(spark, None, frames)


def test_boat_without_children_gets_empty_lists(spark):
    users = spark.createDataFrame([(1, "c", "h", "captain", "Cap", None, T0),
                                   (2, "a", "h", "angler", "Ang", None, T0)], schemas.USERS)
    boats = spark.createDataFrame([(i, 1, f"b{i}", "t", None, 8) + (None,) * 13 + (T0,) for i in (5, 6)],
                                  schemas.BOATS)
    trips = spark.createDataFrame([(50, 5, "2026-08-01", None, None, 3, 100.0, "recruiting", None, None, T0),
                                   (51, 5, "2026-08-02", None, None, 0, 100.0, "confirmed", None, None, T0)],
                                  schemas.TRIPS)
    bookings = spark.createDataFrame([(1, 50, 2, 1, None, None, "pending", T0)], schemas.BOOKINGS)
    catches = spark.createDataFrame([(1, 5, "p1", None, None, T0), (2, 5, "p2", None, "2026-07-01", T0),
                                     (3, 5, "p3", None, "2026-07-03", T0)], schemas.CATCHES)
    t = base_tables(spark, users=users, boats=boats, trips=trips, bookings=bookings, catches=catches)
    rows = {r.boat_id: r for r in details.boat_details(t).collect()}
    assert rows[6].images == [] and rows[6].open_trips == [] and rows[6].offers == []
    assert [x.id for x in rows[5].open_trips] == [50, 51]
    assert [x.id for x in rows[5].catches] == [3, 2, 1]
    assert [(o.angler_id, o.booked) for o in rows[5].offers] == [(2, [50])]


def test_grounds_show_rain_and_the_weather_in_words(spark):
    users = spark.createDataFrame([(1, "c", "h", "captain", "Cap", None, T0)], schemas.USERS)
    boats = spark.createDataFrame([(5, 1, "b5", "t", None, 8) + (None,) * 13 + (T0,)], schemas.BOATS)
    areas = spark.createDataFrame([(1, 5, "near", 114.0, 22.0, None, None, T0), (2, 5, "far", 1.0, 2.0, None, None, T0)],
                                  schemas.BOAT_AREAS)
    now = {"current": {"wind_speed_10m": 3.0, "precipitation": 1.5, "weather_code": 0}}
    seen = spark.createDataFrame([(22.0, 114.0, T0, json.dumps(now), None)], schemas.OBSERVATIONS)
    t = base_tables(spark, users=users, boats=boats, boat_areas=areas, observations=seen)
    near, far = details.boat_details(t).first().areas
    assert (near.ok, near.precipitation, near.label) == (True, 1.5, "晴")
    assert (far.ok, far.precipitation, far.label) == (False, None, None)


def test_posts_after_a_boat_is_deleted_are_refused(spark):
    users = spark.createDataFrame([(1, "c", "h", "captain", "Cap", None, T0)], schemas.USERS)
    boats = spark.createDataFrame([(5, 1, "b5", "t", None, 8) + (None,) * 13 + (T0,)], schemas.BOATS)
    body = {"name": "n", "boat_type": "t", "seats": "9"}
    point = {"name": "埠"}
    posts = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=s), 1, route, 5, json.dumps(b, ensure_ascii=False))
         for s, route, b in [(1, "boarding_point_add", point), (2, "boat_delete", {}),
                             (3, "boat_update", body), (4, "teleport", {})]], schemas.FORM_POSTS)
    t = base_tables(spark, users=users, boats=boats, form_posts=posts)
    result = site_replay.replay_site(t, commands=False)
    reasons = {r.seq: r.reason for r in result.report.collect()}
    assert reasons == {1: "ok", 2: "ok", 3: "not_found", 4: "bad_value"}
    assert result.tables["boats"].count() == 0
    assert result.tables["boarding_points"].count() == 0


def test_importing_two_pastes_and_one_save_creates_the_reviewed_boat_once(spark):
    users = [(7, "cap", "x", "captain", "n", None, T0)]
    docs = [(1, 7, "【海風】", T0), (2, 7, "【潮星】", T0)]
    posts = [(100, T0, 7, "import_save", None, json.dumps({"boat_name": "改名"}, ensure_ascii=False))]
    t = base_tables(spark, users=spark.createDataFrame(users, schemas.USERS),
                    announcements=spark.createDataFrame(docs, schemas.ANNOUNCEMENTS),
                    form_posts=spark.createDataFrame(posts, schemas.FORM_POSTS),
                    import_reviews=spark.createDataFrame([(1, 100)], schemas.IMPORT_REVIEWS))
    saved = announcement_import.import_announcements(t)
    assert sorted(r.name for r in saved.tables["boats"].collect()) == ["改名", "潮星"]


def test_trip_offers_appear_in_the_last_join(spark):
    """A boat with many sailings: its offers are complete, and no later join has to move them."""
    from tidebook.operators import reports
    trips = spark.range(600).selectExpr(
        "id", "7L as boat_id", "'2026-07-01' as depart_date", "cast(id % 2 as int) as available_seats",
        "'recruiting' as status")
    bookings = spark.createDataFrame([(0, 5, "pending"), (3, 5, "confirmed"), (4, 5, "cancelled"), (9, 6, "completed")],
                                     "trip_id long, angler_id long, status string")
    users = spark.createDataFrame([(5, "angler"), (6, "angler")], "id long, role string")
    offers = reports.trip_offers(trips, bookings, users)
    got = {(r.angler_id, r.trip_id): r.offer for r in offers.collect()}
    assert got == {(a, t): "booked" if a == 5 and t in (0, 3) else "bookable" if t % 2 else "sold_out"
                   for a in (5, 6) for t in range(600)}
    plan = offers._jdf.queryExecution().optimizedPlan().toString()
    assert "block#" in next(line for line in plan.splitlines() if "Join " in line)
