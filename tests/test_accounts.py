"""Accounts are grouped over chains of shared phone numbers; all numbers here are made up."""

import random

from tidebook.operators.accounts import link_accounts

USERS = "id long, phone string"
BOATS = "captain_id long, contact_phone string, whatsapp_link string"


def groups(spark, users, boats):
    found = link_accounts(spark.createDataFrame(users, USERS), spark.createDataFrame(boats, BOATS))
    return {row.user_id: (row.group_id, row.accounts) for row in found.collect()}


def test_numbers_are_compared_by_their_digits(spark):
    users = [(1, "+852 5555-0001"), (2, None), (3, "5555 0002"), (4, ""), (5, "1234567"), (6, "1234567"), (7, None)]
    boats = [(2, "85255550001", "https://wa.me/55550002"), (9, "55550002", None), (7, "", "５５５５０００２")]
    assert groups(spark, users, boats) == {
        1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_a_long_chain_and_a_number_shared_by_many(spark):
    ids = list(range(1, 401))
    random.Random(3).shuffle(ids)
    chain, crowd = ids[:200], ids[200:]
    users = [(user, f"{10_000_000 + at}") for at, user in enumerate(chain)] + [(user, "99999999") for user in crowd]
    boats = [(user, f"{10_000_001 + at}", None) for at, user in enumerate(chain)]
    want = {user: (min(part), 200) for part in (chain, crowd) for user in part}
    assert groups(spark, users, boats) == want


def test_no_accounts(spark):
    assert groups(spark, [], []) == {}


def test_links_are_followed_without_broadcasts(spark):
    """Small tables, which Spark would broadcast by itself; the numbers are made up."""
    from tidebook.operators.accounts import link_accounts
    users = spark.createDataFrame([(1, "5550 0001"), (2, "55500001"), (3, "55500002")], "id long, phone string")
    boats = spark.createDataFrame([(2, "55500002", None)], "captain_id long, contact_phone string, whatsapp_link string")
    linked = link_accounts(users, boats)
    assert sorted(map(tuple, linked.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()
