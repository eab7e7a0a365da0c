"""Every query that has reference SQL returns what DuckDB returns for it."""

import os

import pytest

from tidebook import jobs
from tidebook.operators import accounts, rebooking, reports, search, suggestions
from tidebook.sources.tables import load
from tidebook.streaming import storm_alerts

from .oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("sort", ["date_asc", "price_asc", "price_desc", "seats_desc", "bogus", None])
def test_sort_keys(spark, sf_dir, con, sort):
    from tidebook.operators import search as s
    assert_same(jobs.sort_cards(spark, sf_dir, sort=sort), con, s.sort_cards_sql(sort))


# Keyword probes: Han text, a LIKE wildcard, an underscore, ASCII case folding,
# a literal backslash, and full-width Latin that must not fold.
@pytest.mark.parametrize("q", ["號", "%", "_", "WA", "a\\b", "ＷＡ", "海 "])
def test_keyword_like_semantics(spark, sf_dir, con, q):
    assert_same(jobs.filter_keyword(spark, sf_dir, q=q), con, search.keyword_sql(q))


@pytest.mark.parametrize("bounds", [("2026-07-01", None), (None, "2026-07-01"),
                                    ("2026-06-15", "2026-06-30")])
def test_next_date_bounds(spark, sf_dir, con, bounds):
    lo, hi = bounds
    assert_same(jobs.filter_next_date(spark, sf_dir, date_from=lo, date_to=hi), con,
                search.next_date_sql(lo, hi))


@pytest.mark.parametrize("bounds", [(500, 1200), (None, 800), (1500, None)])
def test_next_price_bounds(spark, sf_dir, con, bounds):
    lo, hi = bounds
    assert_same(jobs.filter_next_price(spark, sf_dir, price_min=lo, price_max=hi), con,
                search.next_price_sql(lo, hi))


@pytest.mark.parametrize("port", ["碼頭", "灣", "%"])
def test_port_filter(spark, sf_dir, con, port):
    assert_same(jobs.filter_port(spark, sf_dir, port=port), con, search.port_sql(port))


def more_cases():
    from tidebook.operators import announcements as ann
    from tidebook.operators import guards
    from tidebook.sources import typed
    from tidebook.streaming import late_arrivals
    return {
        "facility_tags": (jobs.facility_tags, reports.FACILITY_TAGS_SQL),
        "resolve_fallbacks": (jobs.resolve_fallbacks, reports.RESOLVE_FALLBACKS_SQL),
        "filter_by_role": (jobs.filter_by_role, guards.FILTER_BY_ROLE_SQL),
        "read_announcements": (jobs.read_announcements, ann.READ_ANNOUNCEMENTS_SQL),
        "clean_text": (jobs.clean_text, ann.CLEAN_TEXT_SQL),
        "extract_price": (jobs.extract_price, ann.EXTRACT_PRICE_SQL),
        "extract_facilities": (jobs.extract_facilities, ann.EXTRACT_FACILITIES_SQL),
        "extract_contacts": (jobs.extract_contacts, ann.EXTRACT_CONTACTS_SQL),
        "classify_trip_status": (jobs.classify_trip_status, ann.CLASSIFY_TRIP_STATUS_SQL),
        "ledger_late_arrivals": (jobs.ledger_late_arrivals, late_arrivals.LATE_ARRIVALS_SQL),
        "load_tables": (jobs.load_tables, typed.LOAD_TABLES_SQL),
    }


@pytest.mark.parametrize("name", sorted(more_cases()))
def test_more_reference_sql(spark, sf_dir, con, name):
    job, sql = more_cases()[name]
    assert_same(job(spark, sf_dir), con, sql)


def extra_cases():
    from tidebook.operators import announcements as ann
    from tidebook.operators import changes, guards
    return {
        "extract_boat_name": (jobs.extract_boat_name, ann.EXTRACT_BOAT_NAME_SQL),
        "extract_inclusions": (jobs.extract_inclusions, ann.EXTRACT_INCLUSIONS_SQL),
        "extract_times": (jobs.extract_times, ann.EXTRACT_TIMES_SQL),
        "normalize_fields": (jobs.normalize_fields, changes.NORMALIZE_FIELDS_SQL),
        "filter_owned": (jobs.filter_owned, guards.FILTER_OWNED_SQL),
        "extract_trip_dates": (jobs.extract_trip_dates, ann.EXTRACT_TRIP_DATES_SQL),
        "extract_trips": (jobs.extract_trips, ann.EXTRACT_TRIPS_SQL),
        "extract_boarding_points": (jobs.extract_boarding_points, ann.EXTRACT_BOARDING_POINTS_SQL),
    }


@pytest.mark.parametrize("name", sorted(extra_cases()))
def test_extra_reference_sql(spark, sf_dir, con, name):
    job, sql = extra_cases()[name]
    assert_same(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name", ["extract_trip_dates", "extract_trips", "normalize_fields",
                                  "filter_owned", "extract_times",
                                  "filter_by_role", "facility_tags", "load_tables",
                                  "classify_trip_status", "resolve_fallbacks"])
def test_odd_rows_more(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = {**more_cases(), **extra_cases()}[name]
    assert_same(job(spark, odd), duck(odd), sql)



def test_boarding_points_sql_with_a_dictionary_that_matches(spark, tmp_path):
    """The given texts name none of the default harbours, so use their own."""
    import datetime as dt
    from tidebook.operators import announcements as ann
    from tidebook.sources import schemas
    # Made-up announcements naming harbours with times on either side.
    texts = ["西汀碼頭 7:10\n9：00 am漁港東岸上船", "北澳碼頭", "8:30 西汀碼頭 北澳碼頭：9:15pm"]
    rows = [(i + 1, 1, t, dt.datetime(2026, 6, 1)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, schemas.ANNOUNCEMENTS).write.parquet(str(tmp_path / "announcements.parquet"))
    ports = ["漁港東岸", "西汀碼頭", "北澳碼頭"]
    got = ann.extract_boarding_points(spark.read.parquet(str(tmp_path / "announcements.parquet")), ports)
    assert_same(got, duck(str(tmp_path)), ann._boarding_points_sql(ports))
    assert got.count() == 5


def test_late_arrivals_over_many_ranges(spark, sf_dir, con, many_ranges):
    """The batch definition with busy sailings split into many time ranges."""
    from tidebook.sources.tables import load
    from tidebook.streaming import late_arrivals
    got = late_arrivals.late_arrivals(load(spark, sf_dir).ledger_commands)
    assert_same(got, con, late_arrivals.LATE_ARRIVALS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.lookup_usernames, reports.LOOKUP_USERNAMES_SQL),
    (jobs.captain_boat_rows, reports.CAPTAIN_BOAT_ROWS_SQL),
    (jobs.seat_occupancy, reports.SEAT_OCCUPANCY_SQL),
    (jobs.captain_earnings, reports.CAPTAIN_EARNINGS_SQL),
    (jobs.rebook_offers, rebooking.REBOOK_OFFERS_SQL),
    (jobs.group_progress, reports.GROUP_PROGRESS_SQL),
    (jobs.also_booked, suggestions.ALSO_BOOKED_SQL),
    (jobs.link_accounts, accounts.LINK_ACCOUNTS_SQL),
    (jobs.storm_alerts, storm_alerts.STORM_ALERTS_SQL),
])
def test_account_seat_and_weather_reports(spark, folder, job, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


def test_uploaded_sailings_are_appended_without_breaking_rules(spark, sf_dir):
    before = load(spark, sf_dir)
    after = jobs.append_rows(spark, sf_dir)
    added = after.join(before.trips, "id", "left_anti")
    assert 0 < added.count() <= before.new_trips.count()
    assert added.where("status is null or created_at is null or available_seats is null").count() == 0
    assert added.join(before.boats, added.boat_id == before.boats.id, "left_anti").count() == 0


def test_markers_show_rain_and_weather_label(spark, sf_dir):
    text = " ".join(r.markers_json for r in jobs.area_markers(spark, sf_dir).collect())
    assert '"precipitation":' in text and '"label":"' in text
