"""Streaming jobs equal their batch definitions across batch splits and restarts.

The command logs and announcements here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from tidebook.operators import announcements
from tidebook.sources import schemas
from tidebook.streaming import late_arrivals as late
from tidebook.streaming.common import drain

T0 = dt.datetime(2026, 6, 1)


def commands(spark):
    rows = []
    # (seq, trip, ts offset, received offset): seq 3 arrives after 4 and 5 on trip 7.
    for seq, trip, sent, got in [(1, 7, 0, 1), (2, 8, 1, 2), (4, 7, 3, 4), (5, 7, 4, 5), (3, 7, 2, 9),
                                 (6, 8, 5, 10), (8, 8, 7, 11), (7, 8, 6, 11), (9, 7, 8, 12), (3, 7, 2, 9)]:
        rows.append((seq, T0 + dt.timedelta(seconds=sent), T0 + dt.timedelta(seconds=got), 1, "submit",
                     trip, None, "1", None, None))
    return spark.createDataFrame(rows, schemas.LEDGER_COMMANDS)


def write_parts(df, folder, order_col, parts):
    rows = df.orderBy(order_col).collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part{i:03d}"))


def test_late_arrivals_batch(spark):
    out = {r.seq: (r.late, r.delay_us) for r in late.late_arrivals(commands(spark)).collect()}
    assert out[3] == (True, 7_000_000)
    assert not out[7][0] and not out[8][0] and not out[9][0] and len(out) == 9


def test_late_arrivals_stream_equals_batch_across_restart(spark):
    cmds = commands(spark)
    want = sorted(tuple(r) for r in late.late_arrivals(cmds).collect())
    base = tempfile.mkdtemp(prefix="late-")
    source, sink, ckpt = (os.path.join(base, n) for n in ("in", "out", "ckpt"))
    staging = os.path.join(base, "staging")
    write_parts(cmds, staging, "received_at", 4)
    parts = sorted(os.listdir(staging))
    os.makedirs(source)
    for i, part in enumerate(parts):
        for f in os.listdir(os.path.join(staging, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, part, f), os.path.join(source, f"{i:03d}-{f}"))
        if i == 1:
            drain(late.run_late_arrivals(spark, source, sink, ckpt))
    drain(late.run_late_arrivals(spark, source, sink, ckpt))
    got = sorted(tuple(r) for r in spark.read.schema(late.OUTPUT).parquet(sink).collect())
    assert got == want


def test_late_arrivals_do_not_depend_on_file_order(spark, tmp_path):
    cmds = commands(spark)
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    newest_first = cmds.orderBy("received_at").collect()[::-1]
    for start in range(0, len(newest_first), 3):
        (spark.createDataFrame(newest_first[start:start + 3], cmds.schema).coalesce(1)
         .write.mode("append").parquet(source))
        drain(late.run_late_arrivals(spark, source, sink, checkpoint))
    got = sorted(tuple(r) for r in late.read_arrivals(spark, sink).collect())
    assert got == sorted(tuple(r) for r in late.late_arrivals(cmds).collect())


def test_ledger_stream_follows_bookings_made_in_earlier_batches(spark, tmp_path):
    """Made-up commands: a booking made earlier is found whatever sailing a later command names."""
    from tidebook.sources.tables import Tables
    from tidebook.streaming import ledger_stream
    empty = lambda name: spark.createDataFrame([], schemas.ALL[name])
    trips = spark.createDataFrame([(1, 7, 3, "recruiting"), (2, 7, 3, "recruiting")],
                                  "id long, boat_id long, available_seats int, status string")
    t = Tables(spark, None, {
        "trips": trips, "boats": spark.createDataFrame([(7, 50)], "id long, captain_id long"),
        "bookings": empty("bookings"),
        "users": spark.createDataFrame([(50, "captain"), (60, "angler"), (61, "angler")], "id long, role string")})
    files = [[(10, 60, "submit", 1, 900, "2"), (11, 61, "submit", 1, None, "1")],
             [(12, 50, "confirm", 2, 900, None), (13, 61, "submit", 1, 901, "1"), (9, 60, "cancel", 1, 900, None),
              (10, 60, "submit", 1, 900, "2")]]
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for rows in files:
        full = [(seq, T0, T0, actor, action, trip, booking, seats, None, None)
                for seq, actor, action, trip, booking, seats in rows]
        spark.createDataFrame(full, schemas.LEDGER_COMMANDS).coalesce(1).write.mode("append").parquet(source)
        drain(ledger_stream.run_ledger_stream(spark, source, t, sink, checkpoint))
    got = {r.seq: (r.outcome, r.available_seats) for r in ledger_stream.read_outcomes(spark, sink).collect()}
    assert got == {9: ("late", None), 10: ("ok", 3), 11: ("ok", 3), 12: ("ok", 1), 13: ("duplicate", 1)}


def test_storm_alerts_keep_the_first_across_restart_and_order(spark, tmp_path):
    """Made-up weather: the strongest first wind wins, whichever file brings it and however often."""
    from tidebook.streaming import storm_alerts as storms
    wind = lambda value: '{"current": {"wind_speed_10m": %s}}' % value
    hour = lambda h: dt.datetime(2026, 5, 31) + dt.timedelta(hours=h)
    files = [[(1.0, 2.0, hour(30), wind(20), None), (1.0, 2.0, hour(-1), wind(30), None)],
             [(1.0, 2.0, hour(5), wind(11), None), (3.0, 4.0, hour(5), wind(12.5), None)],
             [(1.0, 2.0, hour(4), wind('"40"'), None), (1.0, 2.0, hour(3), wind(10.6), None),
              (1.0, 2.0, hour(2), '{"current": {"wind', None), (1.0, 2.0, hour(5), wind(11), None)]]
    areas = spark.createDataFrame([(7, 1.0, 2.0), (7, 1.0, 2.0), (7, 3.0, 4.0), (8, 5.0, 6.0)],
                                  "boat_id long, latitude double, longitude double")
    trips = spark.createDataFrame(
        [(1, 7, "2026-06-01", "full"), (2, 7, "2026-06-01", "closed"), (3, 7, "2026-6-1", "full"),
         (4, 8, "2026-06-01", "full"), (5, 7, "2026-06-03", "full")],
        "id long, boat_id long, depart_date string, status string")
    bookings = spark.createDataFrame(
        [(n * 10 + trip, 5, trip, status) for trip in range(1, 7)
         for n, status in enumerate(["pending", "confirmed", "cancelled", "completed"])],
        "id long, angler_id long, trip_id long, status string")
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for rows in files:
        spark.createDataFrame(rows, schemas.OBSERVATIONS).coalesce(1).write.mode("append").parquet(source)
        drain(storms.run_storm_alerts(spark, source, areas, trips, bookings, sink, checkpoint))
    got = sorted(tuple(row) for row in storms.read_alerts(spark, sink).collect())
    assert got == [(n, 5, 1, "2026-06-01", hour(5), 12.5) for n in (1, 11)]


def test_known_winds_raise_no_alerts_again(spark, tmp_path):
    """Made-up weather: four files about one storm store one alert for a booking."""
    from tidebook.streaming import storm_alerts as storms
    areas = spark.createDataFrame([(7, 1.0, 2.0)], "boat_id long, latitude double, longitude double")
    trips = spark.createDataFrame([(1, 7, "2026-06-01", "full")],
                                  "id long, boat_id long, depart_date string, status string")
    bookings = spark.createDataFrame([(3, 5, 1, "pending")], "id long, angler_id long, trip_id long, status string")
    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for minute in range(4):
        row = (1.0, 2.0, T0 + dt.timedelta(minutes=minute), '{"current": {"wind_speed_10m": 20}}', None)
        spark.createDataFrame([row], schemas.OBSERVATIONS).coalesce(1).write.mode("append").parquet(source)
    drain(storms.run_storm_alerts(spark, source, areas, trips, bookings, sink, checkpoint, files_per_batch=1))
    assert spark.read.parquet(sink).count() == 1
