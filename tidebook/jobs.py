"""Each tidebook job as a callable of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per table (``boats.parquet`` and so
on).  Parameters a job takes beyond its tables are keyword arguments with
the defaults documented on the job; the defaults are what a scheduled run
uses when nobody supplies a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.functions.dates import strict_date
from tidebook.operators import (
    accounts, announcements, changes, commands, guards, imports, ledger, rebooking, reports, search, suggestions,
    uploads, weather,
)
from tidebook.plans import announcement_import, details, site_replay
from tidebook.session import materialize, shared_dir
from tidebook.sources import append, quality, schemas, snapshot, typed
from tidebook.sources.tables import load, table_path
from tidebook.streaming import announcements as stream_announcement_drafts
from tidebook.streaming import common as stream_common
from tidebook.streaming import late_arrivals, ledger_stream
from tidebook.streaming import storm_alerts as storms

# Default parameters for the search filters that always need a value.
DEFAULT_KEYWORD = "號"
DEFAULT_SEA_AREA = "南海/擔杆"
DEFAULT_PORT = "碼頭"


# --- search ---------------------------------------------------------------

def search_boats(spark: SparkSession, path: str, **params) -> DataFrame:
    """Site search with optional filters; see :func:`search.search_boats`."""
    t = load(spark, path)
    return search.search_boats(t.boats, t.users, t.trips, t.boat_areas, t.boarding_points,
                               **params)


def boat_availability(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Per boat: earliest bookable date and free seats over its open sailings."""
    return search.boat_availability(load(spark, path).trips, as_of)


def next_trip(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Each boat's next bookable sailing (earliest date, then lowest id)."""
    return search.next_trip(load(spark, path).trips, as_of)


def _cards(spark, path, as_of):
    """The tables and the unfiltered search cards."""
    t = load(spark, path)
    return t, search.search_cards(t.boats, t.users, t.trips, as_of)


def sort_cards(spark: SparkSession, path: str, sort: str | None = None,
               as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Search cards numbered by one of the four sort keys (date_asc by default)."""
    _, cards = _cards(spark, path, as_of)
    return search.sort_cards(cards, sort).select("id", "position", "next_date", "next_price",
                                                 "total_seats")


def filter_keyword(spark: SparkSession, path: str, q: str = DEFAULT_KEYWORD,
                   as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Cards whose boat name, fish, port or captain name contain ``q`` (SQL LIKE)."""
    _, cards = _cards(spark, path, as_of)
    return search.filter_keyword(cards, q).select("id", "name", "captain_name")


def filter_next_date(spark: SparkSession, path: str, date_from=None, date_to=None,
                     as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Cards whose next bookable date lies within the inclusive bounds."""
    _, cards = _cards(spark, path, as_of)
    return search.filter_next_date(cards, date_from, date_to).select("id", "next_date")


def filter_next_price(spark: SparkSession, path: str, price_min=None, price_max=None,
                      as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Cards whose next bookable price lies within the inclusive bounds."""
    _, cards = _cards(spark, path, as_of)
    return search.filter_next_price(cards, price_min, price_max).select("id", "next_price")


def filter_sea_area(spark: SparkSession, path: str, sea_area: str = DEFAULT_SEA_AREA,
                    as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Cards of boats with a fishing ground in exactly ``sea_area``."""
    t, cards = _cards(spark, path, as_of)
    return search.filter_sea_area(cards, t.boat_areas, sea_area).select("id")


def filter_port(spark: SparkSession, path: str, port: str = DEFAULT_PORT,
                as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Cards whose meeting port or any boarding point contains ``port`` (SQL LIKE)."""
    t, cards = _cards(spark, path, as_of)
    return search.filter_port(cards, t.boarding_points, port).select("id")


def open_trips(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF,
               boat_id=None) -> DataFrame:
    """Open sailings (recruiting or confirmed, not past) numbered per boat by date."""
    return search.open_trips(load(spark, path).trips, as_of, boat_id)


def listing_counts(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Open sailings per boat, and whether the boat shows in the plain search."""
    t = load(spark, path)
    return search.listing_counts(t.trips, t.boats, t.users, as_of)


# --- reports ----------------------------------------------------------------



def boat_profiles(spark: SparkSession, path: str, boat_id=None) -> DataFrame:
    """Every boat's columns plus its captain's name."""
    t = load(spark, path)
    return reports.boat_profiles(t.boats, t.users, boat_id)


def fleet_summary(spark: SparkSession, path: str, captain_id=None) -> DataFrame:
    """Sailings, fishing grounds and catch photos per boat, newest boat first."""
    t = load(spark, path)
    return reports.fleet_summary(t.boats, t.trips, t.boat_areas, t.catches, captain_id)


def captain_schedule(spark: SparkSession, path: str, captain_id=None) -> DataFrame:
    """All sailings with boat name, capacity and active booking count, latest first."""
    t = load(spark, path)
    return reports.captain_schedule(t.trips, t.boats, t.bookings, captain_id)


def angler_bookings(spark: SparkSession, path: str, angler_id=None) -> DataFrame:
    """Each angler's bookings in every status with sailing, boat and captain, newest first."""
    t = load(spark, path)
    return reports.angler_bookings(t.bookings, t.trips, t.boats, t.users, angler_id)


def captain_queue(spark: SparkSession, path: str, captain_id=None) -> DataFrame:
    """Active bookings on each captain's boats, pending first, then newest."""
    t = load(spark, path)
    return reports.captain_queue(t.bookings, t.trips, t.boats, t.users, captain_id)


def trip_offers(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Per angler and boat booked with: each open sailing booked, bookable or sold out."""
    t = load(spark, path)
    return reports.trip_offers(t.trips, t.bookings, t.users, as_of)


def child_lists(spark: SparkSession, path: str) -> DataFrame:
    """Images, grounds, catches and boarding points of every boat, with positions."""
    t = load(spark, path)
    return reports.child_lists(t.boat_images, t.boat_areas, t.catches, t.boarding_points)


def captain_boats(spark: SparkSession, path: str, captain_id=None) -> DataFrame:
    """Each captain's boats as an (id, name) pick list in id order."""
    t = load(spark, path)
    return reports.captain_boats(t.boats, t.users, captain_id)


def captain_boat_rows(spark: SparkSession, path: str, captain_id=None) -> DataFrame:
    """Each captain's boats with all their columns, newest first."""
    t = load(spark, path)
    return reports.captain_boats(t.boats, t.users, captain_id, full_rows=True)


def seat_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Seats held on every sailing against the seats it opened with."""
    t = load(spark, path)
    return reports.seat_occupancy(t.trips, t.bookings)


def captain_earnings(spark: SparkSession, path: str) -> DataFrame:
    """Confirmed and completed bookings per captain and month of sailing."""
    t = load(spark, path)
    return reports.captain_earnings(t.bookings, t.trips, t.boats)


def rebook_offers(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Another sailing for every active booking on a closed one."""
    t = load(spark, path)
    return rebooking.rebook_offers(t.bookings, t.trips, t.boats, t.boat_areas, as_of)


def group_progress(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """People still missing on every recruiting sailing."""
    t = load(spark, path)
    return reports.group_progress(t.trips, t.boats, t.bookings, as_of)


def also_booked(spark: SparkSession, path: str, k: int = suggestions.DEFAULT_SUGGESTIONS) -> DataFrame:
    """For every boat, the other boats that its anglers book most often."""
    t = load(spark, path)
    return suggestions.also_booked(t.bookings, t.trips, t.boats, k)


def link_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Accounts grouped by the phone numbers they share, directly or through others."""
    t = load(spark, path)
    return accounts.link_accounts(t.users, t.boats)


def lookup_usernames(spark: SparkSession, path: str) -> DataFrame:
    """The account that holds each username typed in sign-up posts, if any."""
    t = load(spark, path)
    return reports.lookup_usernames(t.users, t.form_posts)


def booking_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Seats booked times the sailing's current price, for every booking."""
    t = load(spark, path)
    return reports.booking_amounts(t.bookings, t.trips)


def facility_tags(spark: SparkSession, path: str) -> DataFrame:
    """Each boat's facilities text split into ordered, trimmed tags."""
    return reports.facility_tags(load(spark, path).boats)


def display_labels(spark: SparkSession, path: str) -> DataFrame:
    """Boat codes (#007) and Chinese labels for sailings, bookings and users."""
    t = load(spark, path)
    return reports.display_labels(t.boats, t.trips, t.bookings, t.users)


def resolve_fallbacks(spark: SparkSession, path: str) -> DataFrame:
    """Fish, port and boarding-place fallbacks shown on each boat's page."""
    t = load(spark, path)
    return reports.resolve_fallbacks(t.boats, t.boarding_points)


def lookup_users(spark: SparkSession, path: str) -> DataFrame:
    """Accounts of every acting user in the command logs (no password hash)."""
    t = load(spark, path)
    return reports.lookup_users(t.users, t.ledger_commands, t.form_posts)


def ledger_audit(spark: SparkSession, path: str) -> DataFrame:
    """Sailings whose stored free seats and held bookings cannot both be true."""
    t = load(spark, path)
    return reports.ledger_audit(t.trips, t.boats, t.bookings)


# --- weather ----------------------------------------------------------------

def decode_weather(spark: SparkSession, path: str) -> DataFrame:
    """Wind, rain, weather code, wave height and sea temperature of every payload."""
    return weather.decode_weather(load(spark, path).observations)


def wind_levels(spark: SparkSession, path: str) -> DataFrame:
    """Beaufort level of every stored observation's wind speed."""
    return weather.wind_levels(load(spark, path).observations)


def weather_labels(spark: SparkSession, path: str) -> DataFrame:
    """Chinese weather label of every stored observation's weather code."""
    return weather.weather_labels(load(spark, path).observations)


def area_weather(spark: SparkSession, path: str) -> DataFrame:
    """Every fishing ground with its latest stored weather (ok=false without data)."""
    t = load(spark, path)
    return weather.area_weather(t.boat_areas, t.observations)


def sailing_weather(spark: SparkSession, path: str) -> DataFrame:
    """The roughest wind and waves at each sailing's grounds on its day."""
    t = load(spark, path)
    return weather.sailing_weather(t.trips, t.boat_areas, t.observations)


def area_markers(spark: SparkSession, path: str) -> DataFrame:
    """Per boat, its grounds as JSON map markers plus rounded display values."""
    t = load(spark, path)
    return weather.area_markers(t.boat_areas, t.observations)


# --- announcements ------------------------------------------------------------

def read_announcements(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank pasted announcements (the blank ones are reported separately)."""
    kept, _ = announcements.read_announcements(load(spark, path).announcements)
    return kept


def clean_text(spark: SparkSession, path: str) -> DataFrame:
    """Announcements without emoji or decoration, with ASCII parentheses, trimmed."""
    return announcements.clean_texts(load(spark, path).announcements)


def extract_price(spark: SparkSession, path: str) -> DataFrame:
    """Seat price after a currency mark, else before '/位'."""
    return announcements.extract_price(load(spark, path).announcements)


def extract_boat_name(spark: SparkSession, path: str) -> DataFrame:
    """Boat name by label, numbered form or brackets, first rule that matches."""
    return announcements.extract_boat_name(load(spark, path).announcements)


def extract_trip_dates(spark: SparkSession, path: str,
                       year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """Sailing dates named on each announcement line, ranges expanded."""
    return announcements.extract_trip_dates(load(spark, path).announcements, year)


def classify_trip_status(spark: SparkSession, path: str) -> DataFrame:
    """Status of each non-empty announcement line from its keywords."""
    return announcements.classify_trip_status(load(spark, path).announcements)


def extract_trips(spark: SparkSession, path: str,
                  year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """Dated sailings per announcement, first line per date, with status and note."""
    return announcements.extract_trips(load(spark, path).announcements, year)


def extract_boarding_points(spark: SparkSession, path: str, ports=None) -> DataFrame:
    """Dictionary harbours named in each announcement, with their times."""
    return announcements.extract_boarding_points(load(spark, path).announcements, ports)


def extract_inclusions(spark: SparkSession, path: str) -> DataFrame:
    """What the seat price includes, by label or from the first food or bait item."""
    return announcements.extract_inclusions(load(spark, path).announcements)


def extract_facilities(spark: SparkSession, path: str, terms=None) -> DataFrame:
    """Dictionary facility terms named in each announcement, in dictionary order."""
    return announcements.extract_facilities(load(spark, path).announcements, terms)


def extract_contacts(spark: SparkSession, path: str) -> DataFrame:
    """WhatsApp link, WeChat id and phone named in each announcement."""
    return announcements.extract_contacts(load(spark, path).announcements)


def extract_times(spark: SparkSession, path: str) -> DataFrame:
    """Departure and return times stated together in each announcement."""
    return announcements.extract_times(load(spark, path).announcements)


def extract_announcements(spark: SparkSession, path: str,
                          year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """One nested record per non-blank announcement."""
    kept, _ = announcements.read_announcements(load(spark, path).announcements)
    return announcements.extract_announcements(kept, year)


# --- ledger -------------------------------------------------------------------

def _replay_inputs(spark, path):
    """The tables and the five inputs of a ledger replay."""
    t = load(spark, path)
    return t, (t.trips, t.boats, t.bookings, t.users, t.ledger_commands)


def read_commands(spark: SparkSession, path: str) -> DataFrame:
    """The command log typed, one row per command."""
    return commands.read_commands(load(spark, path).ledger_commands)


def drop_duplicate_requests(spark: SparkSession, path: str) -> DataFrame:
    """Submits from anglers already holding an active booking on the sailing."""
    t = load(spark, path)
    return ledger.drop_duplicate_requests(t.ledger_commands, t.bookings)


def replay_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every command; the final sailings and bookings come from
    :func:`tidebook.operators.ledger.replay`."""
    _, args = _replay_inputs(spark, path)
    return ledger.replay(*args, keep=False).outcomes


def _action(action):
    """A job replaying only the commands of one action."""
    def run(spark: SparkSession, path: str) -> DataFrame:
        _, args = _replay_inputs(spark, path)
        return ledger.action_outcomes(*args, action)
    run.__name__ = f"{action}_outcomes"
    run.__doc__ = f"Outcomes of the {action} commands applied in seq order to the snapshot."
    return run


submit_bookings = _action("submit")
confirm_bookings = _action("confirm")
cancel_bookings = _action("cancel")
reject_bookings = _action("reject")
complete_bookings = _action("complete")
close_trips = _action("close_trip")
confirm_trips = _action("confirm_trip")
reopen_trips = _action("reopen_trip")


def filter_by_role(spark: SparkSession, path: str) -> DataFrame:
    """Commands of both logs accepted or refused by the actor's role."""
    t = load(spark, path)
    return guards.filter_by_role(t.ledger_commands, t.form_posts, t.users)


def filter_owned(spark: SparkSession, path: str) -> DataFrame:
    """Captain commands whose target belongs, through its boat, to the actor."""
    t = load(spark, path)
    children = {n: t[n] for n in guards.CHILD_DELETE_ROUTES.values()}
    return guards.filter_owned(t.form_posts, t.ledger_commands, t.boats, t.trips, t.bookings,
                               children)


# --- validated changes from form posts ---------------------------------------------

def normalize_fields(spark: SparkSession, path: str) -> DataFrame:
    """Typed boat profile fields of every create and update post."""
    return changes.normalize_fields(load(spark, path).form_posts)


def register_users(spark: SparkSession, path: str) -> DataFrame:
    """Sign-up posts judged and numbered (new user ids above the largest)."""
    t = load(spark, path)
    return changes.register_users(t.form_posts, t.users).report


def create_boats(spark: SparkSession, path: str) -> DataFrame:
    """Boat creation posts judged and numbered."""
    t = load(spark, path)
    return changes.create_boats(t.form_posts, t.users, t.boats).report


def update_boats(spark: SparkSession, path: str) -> DataFrame:
    """Boat edit posts judged; the seats each accepted edit writes."""
    t = load(spark, path)
    return changes.update_boats(t.form_posts, t.users, t.boats).report


def add_boarding_points(spark: SparkSession, path: str) -> DataFrame:
    """Boarding point posts judged and numbered."""
    t = load(spark, path)
    return changes.add_boarding_points(t.form_posts, t.users, t.boats, t.boarding_points).report


def add_areas(spark: SparkSession, path: str) -> DataFrame:
    """Fishing ground posts judged and numbered, with the coordinates written."""
    t = load(spark, path)
    return changes.add_areas(t.form_posts, t.users, t.boats, t.boat_areas).report


def add_catches(spark: SparkSession, path: str) -> DataFrame:
    """Catch photo posts judged, with the number of photos each adds."""
    t = load(spark, path)
    return changes.add_catches(t.form_posts, t.users, t.boats, t.catches).report


def add_images(spark: SparkSession, path: str) -> DataFrame:
    """Gallery upload posts judged, with images added and whether the cover was set."""
    t = load(spark, path)
    return changes.add_images(t.form_posts, t.users, t.boats, t.boat_images).report


def set_covers(spark: SparkSession, path: str) -> DataFrame:
    """Cover posts judged, with the cover each accepted post sets."""
    t = load(spark, path)
    return changes.set_covers(t.form_posts, t.users, t.boats, t.boat_images).report


def delete_images(spark: SparkSession, path: str) -> DataFrame:
    """Image deletion posts judged, with each boat's cover afterwards."""
    t = load(spark, path)
    return changes.delete_images(t.form_posts, t.users, t.boats, t.boat_images).report


def delete_children(spark: SparkSession, path: str) -> DataFrame:
    """Boarding point, ground and catch deletion posts judged."""
    t = load(spark, path)
    children = {n: t[n] for n in ("boarding_points", "boat_areas", "catches")}
    return changes.delete_children(t.form_posts, t.users, t.boats, children).report


def publish_trips(spark: SparkSession, path: str) -> DataFrame:
    """Sailing publication posts judged and numbered, with seats and minimum people."""
    t = load(spark, path)
    return changes.publish_trips(t.form_posts, t.users, t.boats, t.trips).report


def delete_boats(spark: SparkSession, path: str) -> DataFrame:
    """Boat deletion posts judged, with the child rows each removes."""
    t = load(spark, path)
    children = {n: t[n] for n in changes.BOAT_CHILD_TABLES}
    return changes.delete_boats(t.form_posts, t.users, t.boats, children, t.bookings).report


def ingest_images(spark: SparkSession, path: str) -> DataFrame:
    """Every uploaded file admitted or refused, with its stored name."""
    return uploads.ingest_images(load(spark, path).form_posts)


def import_boats(spark: SparkSession, path: str) -> DataFrame:
    """Boat part of each saved import: the boat updated or created."""
    t = load(spark, path)
    return imports.import_boats(imports.drafts_from_posts(t.form_posts), t.users, t.boats).report


def import_boarding_points(spark: SparkSession, path: str) -> DataFrame:
    """Boarding point rows of each saved import draft."""
    return imports.import_boarding_points(imports.drafts_from_posts(load(spark, path).form_posts))


def import_trips(spark: SparkSession, path: str) -> DataFrame:
    """Sailing rows of each saved import draft, flagged when they cannot be stored."""
    return imports.import_trips(imports.drafts_from_posts(load(spark, path).form_posts))


def save_imports(spark: SparkSession, path: str) -> DataFrame:
    """Saved imports judged all-or-nothing, with boat id and counts."""
    t = load(spark, path)
    return imports.save_imports(imports.drafts_from_posts(t.form_posts), t.users, t.boats,
                                t.boarding_points, t.trips).report


def draft_imports(spark: SparkSession, path: str,
                  year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """Prefilled drafts for every non-blank announcement; values that its
    reviewer saved win.  ``seq`` is the saved post."""
    t = load(spark, path)
    kept, _ = announcements.read_announcements(t.announcements)
    saved = imports.drafts_from_posts(t.form_posts)
    linked = announcements.extract_announcements(kept, year).join(
        imports.link_reviews(t.announcements, saved, t.import_reviews), "doc_id", "left")
    scalars = [c for c in imports.SCALAR_FIELDS if c != "target_boat_id"]
    return imports.draft_imports(linked, saved).select(
        F.col("seq").alias("doc_id"), F.col("review_seq").alias("seq"), *scalars,
        "boarding_names", "trip_dates")


# --- sources and data quality -------------------------------------------------------

def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """What a typed load reads and keeps per table (see :mod:`tidebook.sources.typed`)."""
    return typed.load_report(spark, path)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the marketplace tables that breaks a declared rule."""
    t = load(spark, path)
    return quality.check_constraints({n: t[n] for n in quality.NOT_NULL})


def append_rows(spark: SparkSession, path: str, now: dt.datetime | None = None) -> DataFrame:
    """The sailings with the uploaded ones appended under new ids and declared defaults.

    Uploaded rows that the sailings table could not hold are left out: an
    unknown boat, an impossible date, no seats or price, another status.
    """
    t = load(spark, path)
    boats = t.boats.select(F.col("id").alias("boat_id"))
    whole = strict_date(F.col("depart_date")).isNotNull() & F.col("available_seats").isNotNull() \
        & F.col("price_per_seat").isNotNull() \
        & (F.col("status").isNull() | F.col("status").isin(*quality.CHECKS["trips", "status"]))
    rows = t.new_trips.where(whole).join(boats, "boat_id", "left_semi")
    return append.append_rows(t.trips, rows, "trips", now or dt.datetime.now(dt.timezone.utc),
                              order=("row_no",))


def write_snapshot(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Write the eight tables as a new published snapshot under ``root``.

    Without ``root`` the snapshot goes to a ``snapshots`` folder in the
    session's shared folder.
    """
    t = load(spark, path)
    root = root or _snapshot_root(spark)
    return snapshot.write_snapshot(spark, {n: t[n] for n in schemas.MARKETPLACE}, root)


# --- streaming ------------------------------------------------------------------------

def ledger_late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Flagged commands, produced by the streaming job over the command log.

    The log is read as a stream into a new folder of the shared folder.
    """
    folder = stream_common.run_folder(spark, "late-arrivals")
    stream_common.drain(late_arrivals.run_late_arrivals(
        spark, table_path(path, "ledger_commands"), folder + "/out", folder + "/checkpoint"))
    return late_arrivals.read_arrivals(spark, folder + "/out")


def stream_announcements(spark: SparkSession, path: str,
                         year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """Import drafts written by the streaming extraction job, read back."""
    folder = stream_common.run_folder(spark, "announcement-drafts")
    stream_common.drain(stream_announcement_drafts.run_announcement_drafts(
        spark, table_path(path, "announcements"), folder + "/out", folder + "/checkpoint", year))
    return spark.read.parquet(folder + "/out")


def storm_alerts(spark: SparkSession, path: str, min_wind: float = storms.MIN_WIND) -> DataFrame:
    """Bookings warned of rough waters by the streaming job over the weather observations."""
    t = load(spark, path)
    folder = stream_common.run_folder(spark, "storm-alerts")
    stream_common.drain(storms.run_storm_alerts(
        spark, table_path(path, "observations"), t.boat_areas, t.trips, t.bookings, folder + "/out",
        folder + "/checkpoint", min_wind))
    return storms.read_alerts(spark, folder + "/out")


# --- end-to-end plans --------------------------------------------------------------------

def boat_details(spark: SparkSession, path: str, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Nested detail record for every boat (see :mod:`tidebook.plans.details`)."""
    return details.boat_details(load(spark, path), as_of)


def _publish_replay(spark: SparkSession, result: site_replay.SiteResult, root: str | None) -> tuple[str, str]:
    """Write the replayed tables as a snapshot, with rejected posts and outcomes beside them; its root and id."""
    root, snap_id = root or _snapshot_root(spark), snapshot.new_snapshot_id()
    snapshot.write_snapshot(spark, {n: result.tables[n] for n in schemas.MARKETPLACE}, root, snap_id)
    beside = f"{root.rstrip('/')}/{snap_id}"
    result.report.where("reason <> 'ok'").write.parquet(f"{beside}/_rejects")
    if result.outcomes is not None:
        result.outcomes.write.parquet(f"{beside}/_outcomes")
    return root, snap_id


def apply_form_posts(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Apply every form post in seq order, publish the new tables as a snapshot, return the report.

    The snapshot goes under ``root`` (default: a ``snapshots`` folder in the
    shared checkpoint folder) and the report of rejected posts beside it.
    """
    result = site_replay.replay_site(load(spark, path), commands=False)
    _publish_replay(spark, result, root)
    return result.report


def replay_site(spark: SparkSession, path: str, root: str | None = None, as_of=search.DEFAULT_AS_OF) -> DataFrame:
    """Replay form posts and booking commands in one order; the search cards of the new snapshot.

    The snapshot goes under ``root`` as with :func:`apply_form_posts`, with
    one outcome per command beside it.
    """
    root, snap_id = _publish_replay(spark, site_replay.replay_site(load(spark, path)), root)
    t = snapshot.read_snapshot(spark, root, snap_id)
    return search.search_boats(t["boats"], t["users"], t["trips"], t["boat_areas"], t["boarding_points"], as_of)


def import_announcements(spark: SparkSession, path: str,
                         year: int = announcements.DEFAULT_YEAR) -> DataFrame:
    """Extract, review and save every announcement; the per-announcement report."""
    return announcement_import.import_announcements(load(spark, path), year).report


def _snapshot_root(spark: SparkSession) -> str:
    """Where snapshots go by default: a folder that all machines share."""
    return shared_dir(spark) + "/snapshots"


def stream_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Ledger outcomes produced by the streaming ledger over the command log."""
    folder = stream_common.run_folder(spark, "ledger")
    stream_common.drain(ledger_stream.run_ledger_stream(
        spark, table_path(path, "ledger_commands"), load(spark, path), folder + "/out",
        folder + "/checkpoint"))
    return ledger_stream.read_outcomes(spark, folder + "/out")
