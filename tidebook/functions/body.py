"""Decoding the untyped JSON bodies of form posts.

Bodies are JSON objects of string fields as a browser posts them.  Each
field is read as a string: a JSON string gives its text, any other JSON
value (array, number, object) gives its raw JSON text.  A body that does
not parse counts as an empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tidebook.functions.text import trim_ws


def fields(body: Column, names) -> Column:
    """Struct of the named fields, each a string or null."""
    if not names:
        return F.lit(None).cast("struct<unused:string>")
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(body, ddl)


def string_list(raw: Column) -> Column:
    """A list field: a JSON array of strings, or one bare string as a one-item list.

    Missing gives an empty list.  Non-string array items are kept as their
    JSON text; null items stay null.
    """
    parsed = F.from_json(raw, "array<string>")
    return (F.when(raw.isNull(), F.array().cast("array<string>"))
            .when(F.ltrim(raw).startswith("[") & parsed.isNotNull(), parsed)
            .otherwise(F.array(raw)))


def decimal_id(raw: Column) -> Column:
    """An id written as a decimal integer (surrounding white space allowed)."""
    text = trim_ws(raw)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long"))
