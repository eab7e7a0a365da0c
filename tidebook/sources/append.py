"""Appending rows to a table the way the database's defaults would.

New rows get ids above the table's high-water mark in the order of the
given columns, and the declared defaults fill what they leave out:
``created_at`` is the insert time, a sailing starts ``recruiting``, a
booking ``pending`` and a boarding point's ``sort_order`` is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidebook.operators.changes import high_water, number_rows
from tidebook.sources import schemas

# Declared column defaults besides id and created_at.
DEFAULTS = {
    "trips": {"status": "recruiting"},
    "bookings": {"status": "pending"},
    "boarding_points": {"sort_order": 0},
}


def append_rows(table: DataFrame, rows: DataFrame, name: str, now, order=("seq",)) -> DataFrame:
    """``table`` with ``rows`` appended under new ids and declared defaults.

    ``rows`` carries any of the table's columns except ``id`` plus the
    ``order`` columns that fix the id order; a missing or null
    ``created_at``, ``status`` or ``sort_order`` takes its default.
    """
    schema = schemas.MARKETPLACE[name]
    numbered = number_rows(rows, high_water(table), order=tuple(order))
    defaults = dict(DEFAULTS.get(name, {}))
    cols = []
    for f in schema.fields:
        given = F.col(f.name) if f.name in numbered.columns else F.lit(None)
        if f.name == "created_at":
            value = F.coalesce(given.cast("timestamp"), F.lit(now).cast("timestamp"))
        elif f.name in defaults:
            value = F.coalesce(given.cast(f.dataType), F.lit(defaults[f.name]).cast(f.dataType))
        else:
            value = given.cast(f.dataType)
        cols.append(value.alias(f.name))
    return table.unionByName(numbered.select(*cols))
