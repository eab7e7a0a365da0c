"""Appending rows with rising ids and declared defaults (rows made up here)."""

import datetime as dt

from tidebook.sources import schemas
from tidebook.sources.append import append_rows

T0 = dt.datetime(2026, 6, 1)


def test_ids_rise_above_high_water_and_defaults_fill(spark):
    table = spark.createDataFrame([(40, 1, "x", None, None, 5, T0)], schemas.BOARDING_POINTS)
    rows = spark.createDataFrame([(3, 2, "b", None), (1, 2, "a", 4), (2, 3, "c", None)],
                                 "seq long, boat_id long, name string, sort_order int")
    now = dt.datetime(2026, 12, 31)
    out = sorted((r.id, r.name, r.sort_order, r.created_at) for r in
                 append_rows(table, rows, "boarding_points", now).collect())
    assert out == [(40, "x", 5, T0), (41, "a", 4, now), (42, "c", 0, now), (43, "b", 0, now)]


def test_sailing_defaults(spark):
    table = spark.createDataFrame([], schemas.TRIPS)
    rows = spark.createDataFrame([(1, 9, "2026-08-01", 4, 300.0, None)],
                                 "seq long, boat_id long, depart_date string, available_seats int, "
                                 "price_per_seat double, status string")
    r = append_rows(table, rows, "trips", T0).collect()[0]
    assert (r.id, r.status, r.created_at) == (1, "recruiting", T0)
