"""The whole site's replay against applying every request one after another; all rows are made up."""

import datetime as dt
import json
import random

import pytest

from tidebook.plans import site_replay
from tidebook.sources import schemas
from tidebook.sources.tables import Tables

T0 = dt.datetime(2026, 6, 1)
CHILDREN = {"image_delete": "boat_images", "boarding_point_delete": "boarding_points", "area_delete": "boat_areas",
            "catch_delete": "catches"}


def number(text):
    digits = "".join(c for c in text or "" if c.isdigit())
    return int(digits) if digits else None


class Site:
    """The site's tables as dicts, changed by one request at a time."""

    def __init__(self, tables, trip_ids=None):
        self.t = {name: {row["id"]: dict(row) for row in rows} for name, rows in tables.items()}
        self.top = {name: max(rows, default=0) for name, rows in self.t.items()}
        self.trip_ids, self.born = trip_ids, []
        self.deletes = trip_ids is not None

    def add(self, table, place=None, /, **row):
        if table == "trips":
            self.born.append(place)
        if table == "trips" and self.trip_ids is not None:
            new = self.trip_ids[place]
        else:
            new = self.top[table] = self.top[table] + 1
        self.t[table][new] = {"id": new, **row}
        return new

    def role(self, actor):
        return self.t["users"].get(actor, {}).get("role")

    def owns(self, actor, boat):
        return boat in self.t["boats"] and self.t["boats"][boat]["captain_id"] == actor

    def of_boat(self, name, boat):
        return [r for r in self.t[name].values() if r["boat_id"] == boat]

    def post(self, seq, actor, route, target, b):
        has = lambda *names: all(b.get(n) for n in names)
        boats = self.t["boats"]
        if route == "register":
            if not has("username", "password_hash", "name"):
                return "missing_field"
            if b.get("role") not in ("captain", "angler"):
                return "bad_value"
            if any(u["username"] == b["username"] for u in self.t["users"].values()):
                return "duplicate"
            self.add("users", username=b["username"], role=b["role"])
            return "ok"
        if self.role(actor) != "captain":
            return "wrong_role"
        if route == "boat_create":
            if not has("name", "boat_type", "seats"):
                return "missing_field"
            if (number(b["seats"]) or 0) < 1:
                return "bad_value"
            self.add("boats", captain_id=actor, name=b["name"], seats=number(b["seats"]), cover_image=None,
                     charter_min_people=number(b.get("charter_min_people")), facilities=b.get("facilities"))
            return "ok"
        if route in CHILDREN:
            table = self.t[CHILDREN[route]]
            row = table.get(int(b["child_id"]))
            if row is None or not self.owns(actor, row["boat_id"]):
                return "not_found"
            del table[row["id"]]
            boat = boats[row["boat_id"]]
            if route == "image_delete" and boat["cover_image"] == row["filename"]:
                left = self.of_boat("boat_images", boat["id"])
                boat["cover_image"] = min(left, key=lambda r: r["id"])["filename"] if left else None
            return "ok"
        if route == "import_save":
            boat = int(b["target_boat_id"]) if b.get("target_boat_id") else None
            if boat is not None and not self.owns(actor, boat):
                return "not_found"
            if boat is None and not b.get("boat_name"):
                return "missing_field"
            if boat is None and not number(b.get("seats")) or b.get("trip_dates") and not b.get("price_per_seat"):
                return "bad_value"
            if boat is None:
                boat = self.add("boats", captain_id=actor, name=b["boat_name"], seats=number(b["seats"]), cover_image=None,
                                charter_min_people=number(b.get("charter_min_people")), facilities=b.get("facilities"))
            elif b.get("facilities"):
                boats[boat]["facilities"] = b["facilities"]
            for i, name in enumerate(b.get("boarding_names", [])):
                self.add("boarding_points", boat_id=boat, name=name, sort_order=i)
            for i, date in enumerate(b.get("trip_dates", [])):
                self.add("trips", (seq, i), boat_id=boat, depart_date=date, status="recruiting", min_people=None,
                         available_seats=number(b.get("seats")) or 10)
            return "ok"
        files = b.get("files", [])
        if route in ("image_upload", "catch_add") and len(files) > 10:
            return "bad_value"
        if not self.owns(actor, target):
            return "not_found"
        boat = boats[target]
        if route == "boat_update":
            if not has("name", "boat_type", "seats"):
                return "missing_field"
            if number(b["seats"]) is None:
                return "bad_value"
            boat.update(name=b["name"], seats=number(b["seats"]), facilities=b.get("facilities"),
                        charter_min_people=number(b.get("charter_min_people")))
        elif route == "boarding_point_add":
            if not has("name"):
                return "missing_field"
            self.add("boarding_points", boat_id=target, name=b["name"], sort_order=0)
        elif route == "area_add":
            if not has("name", "longitude", "latitude"):
                return "missing_field"
            self.add("boat_areas", boat_id=target, name=b["name"])
        elif route in ("image_upload", "catch_add"):
            if not files:
                return "missing_field"
            for i, _ in enumerate(files):
                name = f"u{seq}-{i}.jpg"
                if route == "catch_add":
                    self.add("catches", boat_id=target, photo=name)
                else:
                    self.add("boat_images", boat_id=target, filename=name)
                    boat["cover_image"] = boat["cover_image"] or name
        elif route == "image_cover":
            image = self.t["boat_images"].get(int(b["child_id"]))
            if image is None or image["boat_id"] != target:
                return "not_found"
            boat["cover_image"] = image["filename"]
        elif route == "trip_publish":
            if not has("depart_date", "price_per_seat", "available_seats"):
                return "missing_field"
            if number(b["available_seats"]) < 1:
                return "bad_value"
            if number(b["available_seats"]) > boat["seats"]:
                return "over_capacity"
            self.add("trips", (seq, 0), boat_id=target, depart_date=b["depart_date"], status="recruiting",
                     min_people=number(b.get("min_people")) or boat["charter_min_people"],
                     available_seats=number(b["available_seats"]))
        elif route == "boat_delete":
            sailings = {r["id"] for r in self.of_boat("trips", target)}
            if any(r["trip_id"] in sailings for r in self.t["bookings"].values()):
                return "bad_state"
            if self.deletes:
                del boats[target]
                for name in (*CHILDREN.values(), "trips"):
                    self.t[name] = {k: r for k, r in self.t[name].items() if r["boat_id"] != target}
        return "ok"

    def command(self, actor, action, trip_id, booking_id, seats):
        role, trips, bookings = self.role(actor), self.t["trips"], self.t["bookings"]
        active = ("pending", "confirmed")
        if action == "submit":
            if role != "angler":
                return "wrong_role"
            if any(r["trip_id"] == trip_id and r["angler_id"] == actor and r["status"] in active for r in bookings.values()):
                return "duplicate"
            trip = trips.get(trip_id)
            if trip is None:
                return "not_found"
            if trip["status"] not in ("recruiting", "confirmed"):
                return "trip_not_open"
            if seats > trip["available_seats"]:
                return "not_enough_seats"
            bookings[booking_id] = {"id": booking_id, "trip_id": trip_id, "angler_id": actor, "seats_booked": seats,
                                    "status": "pending"}
            return "ok"
        booking = bookings.get(booking_id)
        if action == "cancel":
            if role is None:
                return "wrong_role"
            if booking is None or booking["angler_id"] != actor:
                return "not_found"
        elif role != "captain":
            return "wrong_role"
        trip = trips.get(booking["trip_id"] if booking else trip_id if action == "close_trip" else None)
        if action != "cancel" and (trip is None or not self.owns(actor, trip["boat_id"])):
            return "not_found"
        if action == "close_trip":
            trip["status"] = "closed"
            return "ok"
        if action == "confirm":
            if booking["status"] != "pending":
                return "bad_state"
            if booking["seats_booked"] > trip["available_seats"]:
                return "not_enough_seats"
            trip["available_seats"] -= booking["seats_booked"]
            trip["status"] = "full" if trip["available_seats"] == 0 else trip["status"]
            booking["status"] = "confirmed"
            return "ok"
        if booking["status"] not in active:
            return "bad_state"
        if booking["status"] == "confirmed":
            trip["available_seats"] += booking["seats_booked"]
            trip["status"] = "confirmed" if trip["status"] == "full" else trip["status"]
        booking["status"] = "cancelled"
        return "ok"


def run(site, log):
    found = {}
    for seq, kind, args in log:
        found[seq] = site.post(seq, *args) if kind == "post" else site.command(*args)
    return found


def bundle(spark, tables, log):
    """The same rows as DataFrames."""
    def frame(name, rows):
        default = {"created_at": T0, "name": "n", "boat_type": "t", "password_hash": "h", "price_per_seat": 100.0,
                   "longitude": 1.0, "latitude": 2.0, "sort_order": 0}
        return spark.createDataFrame([tuple(row.get(f, default.get(f)) for f in schemas.ALL[name].fieldNames())
                                      for row in rows], schemas.ALL[name])

    posts = [{"seq": seq, "ts": T0, "actor_id": a[0], "route": a[1], "target_id": a[2], "body": json.dumps(a[3])}
             for seq, kind, a in log if kind == "post"]
    commands = [{"seq": seq, "ts": T0, "received_at": T0, "actor_id": a[0], "action": a[1], "trip_id": a[2],
                 "booking_id": a[3], "seats_booked": str(a[4])} for seq, kind, a in log if kind == "command"]
    frames = {name: frame(name, rows) for name, rows in tables.items()}
    return Tables(spark, None, {**frames, "form_posts": frame("form_posts", posts),
                                "ledger_commands": frame("ledger_commands", commands + commands[:3])})


def random_site(rng):
    boats = range(1, 7)
    tables = {
        "users": [{"id": i, "username": f"u{i}", "role": "captain" if i < 4 else "angler"} for i in range(1, 9)],
        "boats": [{"id": i, "captain_id": 1 + i % 3, "name": "b", "seats": 12, "charter_min_people": 4,
                   "cover_image": f"i{i * 10}.jpg" if i % 2 else None} for i in boats],
        "boat_images": [{"id": i * 10 + k, "boat_id": i, "filename": f"i{i * 10 + k}.jpg"} for i in boats for k in range(2)],
        "boarding_points": [{"id": i, "boat_id": i, "name": "p"} for i in boats],
        "boat_areas": [{"id": i, "boat_id": i, "name": "a"} for i in boats],
        "catches": [{"id": i, "boat_id": i, "photo": "c"} for i in boats],
        "trips": [{"id": i, "boat_id": i, "depart_date": "2026-08-01", "status": "recruiting", "available_seats": 6}
                  for i in boats],
        "bookings": [{"id": 1, "trip_id": 1, "angler_id": 5, "seats_booked": 2, "status": "cancelled"}]}
    routes = ["register", "boat_create", "boat_update", "boarding_point_add", "area_add", "catch_add", "image_upload",
              "image_cover", "trip_publish", "trip_publish", "boat_delete", "import_save", "import_save", *CHILDREN]
    log = []
    for seq in range(1, 221):
        actor, boat = rng.choice([1, 1, 2, 2, 3, 3, 4, 9, 77, None]), rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 50])
        if rng.random() < 0.3:
            action = rng.choice(["submit", "submit", "confirm", "cancel", "reject", "close_trip"])
            someone = rng.choice([5, 6, 7, 8, 9] if action in ("submit", "cancel") else [1, 2, 3, 4])
            booking = seq + 1000 if action == "submit" else rng.choice([1, *range(1001, 1000 + seq + 1)])
            if action not in ("submit", "close_trip"):
                made = [a[3] for _, kind, a in log if kind == "command" and a[1] == "submit"]
                booking = rng.choice(made) if made else 1
            trip = rng.choice([2, 3, 4, 5, 6, 7, 8, 9, 10, 400])
            if action not in ("submit", "close_trip"):
                trip = next((a[2] for _, k, a in log if k == "command" and a[1] == "submit" and a[3] == booking), trip)
            log.append((seq, "command", (someone, action, trip, None if action == "close_trip" else booking,
                                         rng.randint(1, 5))))
            continue
        route = rng.choice(routes)
        child = rng.choice([*range(10, 80)]) if route.startswith("image") else rng.randint(1, 12)
        body = {"name": rng.choice(["x", "y", ""]), "boat_type": "t", "seats": str(rng.choice([2, 4, 12])),
                "charter_min_people": str(rng.randint(1, 5)), "longitude": "1", "latitude": "2", "child_id": str(child),
                "facilities": rng.choice(["", "f", "g"]), "available_seats": str(rng.randint(1, 9)), "price_per_seat": "9",
                "depart_date": "2026-08-02",
                "files": [{"path": "p", "original_name": "a.jpg", "mime_type": "image/jpeg", "size_bytes": 5}] * rng.randint(0, 2)}
        if route == "register":
            actor, body = None, {"username": rng.choice(["u1", "v", "w", "z"]), "password_hash": "h", "name": "n",
                                 "role": rng.choice(["captain", "angler", "king"])}
        if route == "import_save":
            body |= {"target_boat_id": rng.choice(["", str(boat)]), "boat_name": rng.choice(["", "new"]),
                     "boarding_names": ["q", "r"][:rng.randint(0, 2)], "trip_dates": ["2026-08-03", "2026-08-04"][:rng.randint(0, 2)]}
        if route not in ("trip_publish", "import_save"):
            body.pop("price_per_seat", None)
        target = None if route in ("register", "boat_create", "import_save") else boat
        log.append((seq, "post", (actor, route, target, body)))
    return tables, log


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_applying_every_request_in_order(spark, seed):
    tables, log = random_site(random.Random(seed))
    # Ids of new sailings count those published on boats that were deleted before.
    undeleted = Site(tables)
    run(undeleted, log)
    ids = {key: i for i, key in enumerate(undeleted.born, start=max(r["id"] for r in tables["trips"]) + 1)}
    site = Site(tables, ids)
    wanted = run(site, log)

    result = site_replay.replay_site(bundle(spark, tables, log))
    got = {r.seq: r.reason for r in result.report.collect()} | {r.seq: r.outcome for r in result.outcomes.collect()}
    assert {s: (got.get(s), w, log[s - 1]) for s, w in wanted.items() if got.get(s) != w} == {}
    assert len(got) == len(log)
    columns = {"users": ["username", "role"], "boats": ["captain_id", "name", "seats", "cover_image", "charter_min_people", "facilities"],
               "boat_images": ["boat_id", "filename"], "boarding_points": ["boat_id", "sort_order"],
               "boat_areas": ["boat_id"], "catches": ["boat_id", "photo"],
               "trips": ["boat_id", "depart_date", "available_seats", "status", "min_people"],
               "bookings": ["trip_id", "angler_id", "seats_booked", "status"]}
    for name, shown in columns.items():
        rows = {r.id: [r[c] or None for c in shown] for r in result.tables[name].collect()}
        assert rows == {i: [r.get(c) or None for c in shown] for i, r in site.t[name].items()}, name


def test_requests_see_what_earlier_ones_left(spark):
    tables, _ = random_site(random.Random(0))
    full = {"name": "n", "boat_type": "t", "seats": "4"}
    sailing = {"depart_date": "2026-08-02", "price_per_seat": "9", "available_seats": "8"}
    steps = [(2, "image_delete", None, {"child_id": "10"}, "ok"), (2, "image_cover", 1, {"child_id": "10"}, "not_found"),
             (2, "trip_publish", 1, sailing, "ok"), (2, "boat_update", 1, full, "ok"),
             (2, "trip_publish", 1, sailing, "over_capacity"), (3, "boat_delete", 2, {}, "ok"),
             (3, "image_delete", None, {"child_id": "20"}, "not_found"),
             (3, "import_save", None, {"target_boat_id": "2"}, "not_found"), (3, "boat_delete", 2, {}, "not_found")]
    log = [(i, "post", step[:4]) for i, step in enumerate(steps, start=1)]
    result = site_replay.replay_site(bundle(spark, tables, log), commands=False)
    assert [r.reason for r in result.report.orderBy("seq").collect()] == [step[4] for step in steps]
    assert result.outcomes is None and result.tables["boats"].where("id = 2").count() == 0


def test_a_deleted_boats_commands_are_refused_without_reading_the_log_again(spark):
    tables, _ = random_site(random.Random(0))
    requests = [("close_trip", 3, None, 1, "ok"), (None, "boat_delete"), ("submit", 5, 900, 0, "bad_value"),
                ("submit", 5, 900, 2, "not_found"), ("submit", 5, 901, 2, "not_found"), ("submit", 1, 902, 2, "wrong_role"),
                ("cancel", 5, 900, 1, "not_found"), ("confirm", 5, 900, 1, "wrong_role"),
                ("reopen_trip", 3, None, 1, "not_found"), ("sink_trip", 3, None, 1, "bad_value")]
    log = [(seq, "command", (r[1], r[0], 2, r[2], r[3])) if r[0] else (seq, "post", (3, "boat_delete", 2, {}))
           for seq, r in enumerate(requests, start=1)]
    outcomes = site_replay.replay_site(bundle(spark, tables, log)).outcomes
    assert {r.seq: r.outcome for r in outcomes.collect()} == {
        seq: r[4] for seq, r in enumerate(requests, start=1) if r[0]}
    # Only the few sailings of deleted boats are joined to the outcomes.
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Aggregate" not in plan
