"""Data-quality job: every row that breaks a declared table rule.

The marketplace tables declare NOT NULL columns, primary keys, a unique
username, CHECK lists and foreign keys.  Parquet enforces none of them, so
this job lists each broken (table, row, rule, column) with joins and
aggregates: duplicates by a per-key count, dangling references by anti
joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

NOT_NULL = {
    "users": ["id", "username", "password_hash", "role", "name", "created_at"],
    "boats": ["id", "captain_id", "name", "boat_type", "seats", "created_at"],
    "boat_images": ["id", "boat_id", "filename", "created_at"],
    "boarding_points": ["id", "boat_id", "name", "sort_order", "created_at"],
    "boat_areas": ["id", "boat_id", "name", "longitude", "latitude", "created_at"],
    "trips": ["id", "boat_id", "depart_date", "available_seats", "price_per_seat", "status",
              "created_at"],
    "catches": ["id", "boat_id", "photo", "created_at"],
    "bookings": ["id", "trip_id", "angler_id", "seats_booked", "status", "created_at"],
}

CHECKS = {
    ("users", "role"): ("captain", "angler"),
    ("trips", "status"): ("recruiting", "confirmed", "full", "closed"),
    ("bookings", "status"): ("pending", "confirmed", "cancelled", "completed"),
}

FOREIGN_KEYS = [
    ("boats", "captain_id", "users"), ("boat_images", "boat_id", "boats"),
    ("boarding_points", "boat_id", "boats"), ("boat_areas", "boat_id", "boats"),
    ("trips", "boat_id", "boats"), ("catches", "boat_id", "boats"),
    ("bookings", "trip_id", "trips"), ("bookings", "angler_id", "users"),
]


def _rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` value occurs more than once."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(counts.filter(F.col("_n") > 1).select(key), key, "left_semi")


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL and CHECK violations of one table in a single pass.

    Each row yields the array of (rule, column) it breaks, which is then
    exploded, so the table is scanned once whatever the number of rules.
    """
    found = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                 F.lit(c).alias("column_name")))
             for c in NOT_NULL[table]]
    for (t, column), allowed in CHECKS.items():
        if t == table:
            bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
            found.append(F.when(bad, F.struct(F.lit("check").alias("rule"),
                                              F.lit(column).alias("column_name"))))
    broken = F.filter(F.array(*found), lambda x: x.isNotNull())
    return (df.select("id", F.explode(broken).alias("v"))
            .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                    F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name")))


def check_constraints(tables: dict) -> DataFrame:
    """One row per (table, row, rule, column) broken, over the eight tables in ``tables``."""
    parts = []
    for table in NOT_NULL:
        df = tables[table]
        parts.append(_row_rules(df, table))
        parts.append(_rows(_repeated(df, "id"), table, "primary_key", "id"))
    parts.append(_rows(_repeated(tables["users"], "username"), "users", "unique", "username"))
    for table, column, parent in FOREIGN_KEYS:
        df = tables[table]
        keys = tables[parent].select(F.col("id").alias(column)).filter(F.col(column).isNotNull())
        dangling = df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(_rows(dangling, table, "foreign_key", column))
    return reduce(DataFrame.unionByName, parts)


def _reference_sql() -> str:
    """DuckDB SQL listing the same violations, one SELECT per declared rule."""
    parts = []
    for table, columns in NOT_NULL.items():
        for column in columns:
            parts.append(f"SELECT '{table}' AS table_name, id AS row_id, 'not_null' AS rule, "
                         f"'{column}' AS column_name FROM {table} WHERE {column} IS NULL")
        parts.append(f"SELECT '{table}', id, 'primary_key', 'id' FROM {table} WHERE id IN "
                     f"(SELECT id FROM {table} GROUP BY id HAVING COUNT(*) > 1)")
    parts.append("SELECT 'users', id, 'unique', 'username' FROM users WHERE username IN "
                 "(SELECT username FROM users GROUP BY username HAVING COUNT(*) > 1)")
    for (table, column), allowed in CHECKS.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}', id, 'check', '{column}' FROM {table} "
                     f"WHERE {column} NOT IN ({values})")
    for table, column, parent in FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', id, 'foreign_key', '{column}' FROM {table} t "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.id = t.{column})")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _reference_sql()
