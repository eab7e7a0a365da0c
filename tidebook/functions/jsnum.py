"""Reading numbers from untyped form text the way the site does.

The site reads form fields with JavaScript's ``parseInt`` and
``parseFloat``: leading white space is skipped and the longest numeric
prefix counts, so ``12x`` is 12.  Anything without a prefix is NaN, which
is null here.
"""

from pyspark.sql import Column, functions as F

from tidebook.functions.text import WS

INT_PREFIX = f"^{WS}*([+-]?[0-9]+)"
FLOAT_PREFIX = (f"^{WS}*([+-]?(?:Infinity|(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
                r"(?:[eE][+-]?[0-9]+)?))")


def js_int(text: Column) -> Column:
    """parseInt: INT, or null where JavaScript gives NaN."""
    digits = F.regexp_extract(text, INT_PREFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))


def js_float(text: Column) -> Column:
    """parseFloat: DOUBLE, or null where JavaScript gives NaN."""
    prefix = F.regexp_extract(text, FLOAT_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("double"))


def nonzero(col: Column) -> Column:
    """Null for 0 as well as for null (the site drops optional zeros)."""
    return F.when(col != 0, col)
