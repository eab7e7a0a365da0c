"""Typed loading: strict dates, redelivered rows removed, and a load report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidebook.functions.dates import is_bad_date, strict_date
from tidebook.sources import schemas
from tidebook.sources.tables import read_table

# Tables whose rows may be delivered more than once (exact copies).
REDELIVERED = ("ledger_commands", "observations")
# The raw exports of the site; reviews and bulk uploads come from elsewhere.
RAW = (*schemas.MARKETPLACE, "ledger_commands", "form_posts", "announcements", "observations")
# Text columns holding a typed date.
DATE_COLUMNS = {"trips": "depart_date", "catches": "shot_date"}


def typed_table(raw: DataFrame, name: str) -> DataFrame:
    """The table as later jobs want it: repeats dropped, dates as DATE."""
    df = raw.dropDuplicates() if name in REDELIVERED else raw
    if name in DATE_COLUMNS:
        col = DATE_COLUMNS[name]
        df = df.withColumn(col, strict_date(F.col(col)))
    return df


def typed_tables(spark: SparkSession, path: str) -> dict:
    """Every table read and typed (see :func:`typed_table`)."""
    return {n: typed_table(read_table(spark, path, n), n) for n in schemas.ALL}


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """Per raw table: rows read, rows kept after dropping repeats, and bad dates.

    One aggregate per table; a redelivered copy is a row equal in every
    column to another, so rows kept is the count of distinct whole rows.
    """
    parts = []
    for name in RAW:
        raw = read_table(spark, path, name)
        if name in REDELIVERED:
            kept = F.count_distinct(F.struct(*raw.columns))
        else:
            kept = F.count(F.lit(1))
        if name in DATE_COLUMNS:
            bad = F.coalesce(F.sum(F.when(is_bad_date(F.col(DATE_COLUMNS[name])), 1)), F.lit(0))
        else:
            bad = F.lit(0)
        parts.append(raw.agg(F.lit(name).alias("table_name"),
                             F.count(F.lit(1)).alias("rows_read"),
                             kept.cast("long").alias("rows_kept"),
                             bad.cast("long").alias("bad_dates")))
    return reduce(DataFrame.unionByName, parts)


def _load_report_sql() -> str:
    parts = []
    for name in RAW:
        kept = (f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))" if name in REDELIVERED
                else "COUNT(*)")
        if name in DATE_COLUMNS:
            c = DATE_COLUMNS[name]
            bad = (f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce("
                   f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
                   f"try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false))")
        else:
            bad = "0"
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
                     f"CAST({kept} AS BIGINT) AS rows_kept, CAST({bad} AS BIGINT) AS bad_dates "
                     f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_TABLES_SQL = _load_report_sql()
