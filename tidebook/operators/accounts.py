"""Accounts that belong together because they share a phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.functions.components import components

LEAST_DIGITS = 8         # anything shorter is no phone number


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def link_accounts(users: DataFrame, boats: DataFrame) -> DataFrame:
    """Every account with the group it belongs to: user_id, group_id, accounts.

    An account's numbers are its own phone and the contact numbers of its
    boats, compared by their digits.  Accounts that share one are linked, and
    links carry on through any chain.  A group is named after its lowest
    account id.

    All holders of a number are linked to its lowest holder only, so a number
    that very many accounts share adds one link an account, not one a pair.
    """
    owned = boats.join(users.select(F.col("id").alias("captain_id")).hint("merge"), "captain_id", "left_semi")
    contacts = owned.select("captain_id", F.explode(F.array("contact_phone", "whatsapp_link")).alias("text"))
    numbers = (users.select(F.col("id").alias("user_id"), _digits("phone").alias("number"))
               .union(contacts.select("captain_id", _digits("text")))
               .where(F.length("number") >= LEAST_DIGITS).distinct())
    lowest = numbers.groupBy("number").agg(F.min("user_id").alias("b"), F.count("*").alias("holders"))
    links = (numbers.join(lowest.where("holders > 1").hint("merge"), "number")
             .select(F.col("user_id").alias("a"), "b"))
    grouped = (users.select(F.col("id").alias("user_id"))
               .join(components(links).withColumnRenamed("id", "user_id").hint("merge"), "user_id", "left")
               .withColumn("root", F.coalesce("root", "user_id")))
    named = grouped.groupBy("root").agg(F.min("user_id").alias("group_id"), F.count("*").alias("accounts"))
    return grouped.join(named.hint("merge"), "root").select("user_id", "group_id", "accounts")


# Reference SQL (DuckDB), used by the tests: walks from every account over all shared numbers.
LINK_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
  SELECT id AS user_id, phone AS text FROM users
  UNION ALL SELECT captain_id, contact_phone FROM boats WHERE captain_id IN (SELECT id FROM users)
  UNION ALL SELECT captain_id, whatsapp_link FROM boats WHERE captain_id IN (SELECT id FROM users)
), numbers AS (
  SELECT DISTINCT user_id, regexp_replace(text, '[^0-9]', '', 'g') AS number FROM held
  WHERE length(regexp_replace(text, '[^0-9]', '', 'g')) >= 8
), links AS (
  SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM numbers x JOIN numbers y USING (number)
), reached AS (
  SELECT id AS a, id AS b FROM users
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a
"""
