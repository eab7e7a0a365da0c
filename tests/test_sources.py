"""Readers, typed loads, snapshots and constraint checks on rows made up here."""

import datetime as dt
import os
import tempfile

from tidebook.operators import reports
from tidebook.sources import quality, schemas, snapshot
from tidebook.sources.tables import CORRUPT, read_announcement_files, read_log
from tidebook.sources.typed import typed_table

T0 = dt.datetime(2026, 6, 1)


def test_read_log_keeps_corrupt_lines(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as f:
        f.write('{"seq": 1, "action": "submit", "trip_id": 7, "seats_booked": "2"}\n')
        f.write('{"seq": 2, "action": "cancel", "trip_id": \n')
    rows = {r.seq: r for r in read_log(spark, folder, "ledger_commands").collect()}
    assert rows[1].action == "submit" and rows[1][CORRUPT] is None
    bad = [r for r in read_log(spark, folder, "ledger_commands").collect() if r[CORRUPT] is not None]
    assert len(bad) == 1


def test_announcement_files_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="ann-")
    for name, text in (("a.txt", "【海風】\n8/1 成團\n"), ("b.txt", "hk$ 900")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_announcement_files(spark, folder).collect()
    assert sorted(r.text for r in rows) == ["hk$ 900", "【海風】\n8/1 成團\n"]
    assert len({r.doc_id for r in rows}) == 2


def test_typed_trips_parse_dates_strictly(spark):
    trips = spark.createDataFrame(
        [(1, 1, d, None, None, 1, 1.0, "recruiting", None, None, T0)
         for d in ("2026-08-01", " 2026-08-01", "2026-7-4", "2026-02-31", "2026/07/04")],
        schemas.TRIPS)
    days = [r.depart_date for r in typed_table(trips, "trips").orderBy("depart_date").collect()]
    assert days.count(None) == 4 and dt.date(2026, 8, 1) in days


def test_constraints_and_snapshot(spark):
    users = spark.createDataFrame([(1, "a", "h", "captain", "A", None, T0),
                                   (1, "a", "h", "admin", "B", None, T0)], schemas.USERS)
    boats = spark.createDataFrame([(5, 9, "b", "t", None, 4) + (None,) * 13 + (T0,)], schemas.BOATS)
    empty = {n: spark.createDataFrame([], schemas.MARKETPLACE[n]) for n in schemas.MARKETPLACE}
    tables = dict(empty, users=users, boats=boats)
    found = sorted(tuple(r) for r in quality.check_constraints(tables).collect())
    assert ("users", 1, "check", "role") in found and ("users", 1, "unique", "username") in found
    assert ("users", 1, "primary_key", "id") in found and ("boats", 5, "foreign_key", "captain_id") in found
    root = tempfile.mkdtemp(prefix="snap-")
    manifest = {r.table_name: (r.rows_written, r.max_id)
                for r in snapshot.write_snapshot(spark, tables, root, "s1").collect()}
    assert manifest["users"] == (2, 1) and manifest["trips"] == (0, None)
    assert snapshot.published(spark, root) == ["s1"]
    assert snapshot.read_snapshot(spark, root)["boats"].count() == 1


def test_captain_boats_full_rows_newest_first(spark):
    users = spark.createDataFrame([(1, "c", "h", "captain", "C", None, T0)], schemas.USERS)
    boats = spark.createDataFrame([(i, 1, f"b{i}", "t", None, 4) + (None,) * 13 + (T0 + dt.timedelta(days=d),)
                                   for i, d in ((5, 1), (6, 3), (7, 3))], schemas.BOATS)
    rows = reports.captain_boats(boats, users, full_rows=True).orderBy("position").collect()
    assert [r.id for r in rows] == [7, 6, 5]


def test_read_log_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up form posts, one with a body holding a comma and a quote.
    with open(os.path.join(folder, "posts.csv"), "w", encoding="utf-8") as f:
        f.write("seq,ts,actor_id,route,target_id,body\n")
        f.write('1,2026-06-01 00:00:00,7,register,,"{""username"": ""a,b""}"\n')
        f.write("2,2026-06-01 00:00:01,x,boat_update,5,{}\n")
    rows = {r.seq: r for r in read_log(spark, folder, "form_posts", "csv").collect()}
    assert rows[1].body == '{"username": "a,b"}' and rows[1][CORRUPT] is None
    assert rows[2][CORRUPT] is not None


def test_typed_tables_and_bundle_replace(spark, sf_dir):
    from tidebook.sources.tables import load
    from tidebook.sources.typed import typed_tables
    typed = typed_tables(spark, sf_dir)
    assert dict(typed["trips"].dtypes)["depart_date"] == "date"
    assert typed["ledger_commands"].count() == typed["ledger_commands"].distinct().count()
    t = load(spark, sf_dir)
    swapped = t.replace(boats=t.boats.limit(0))
    assert swapped.boats.count() == 0 and swapped.users.count() == t.users.count()
