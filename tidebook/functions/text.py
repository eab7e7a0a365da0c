"""Text helpers: Unicode white space, announcement cleaning, SQL LIKE.

Spark's ``\\s`` and ``trim`` miss Unicode spaces such as U+3000, so white
space is spelled out as an explicit class: the characters JavaScript's
``\\s`` covers.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# JavaScript white space and line terminators, as a Java regex class body.
WS_CHARS = (r"\t\n\x{0B}\f\r\x{20}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")
WS = f"[{WS_CHARS}]"

# Code points an announcement loses before extraction: emoji and symbol
# blocks, variation selectors, the zero-width joiner, the alarm clock sign
# and the Markdown asterisk.
STRIP_CLASS = (r"[\x{1F000}-\x{1FFFF}\x{2600}-\x{27BF}\x{2190}-\x{21FF}"
               r"\x{2B00}-\x{2BFF}\x{FE00}-\x{FE0F}\x{200D}\x{23F0}*]")

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+\\z", "")


def is_blank(col: Column) -> Column:
    """True for null or text made only of white space."""
    return col.isNull() | (F.length(trim_ws(col)) == 0)


def clean_text(col: Column) -> Column:
    """Strip emoji and decoration, make full-width parentheses ASCII, trim."""
    stripped = F.regexp_replace(col, STRIP_CLASS, "")
    return trim_ws(F.translate(stripped, "（）", "()"))


def present(col: Column) -> Column:
    """Neither null nor the empty string ('0' and ' ' are present)."""
    return col.isNotNull() & (col != "")


def empty_to_null(col: Column) -> Column:
    """The value, or null when it is null or ''."""
    return F.when(present(col), col)


def fold_ascii(col: Column) -> Column:
    """Lower-case ASCII letters only, as SQLite's LIKE folds case."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def fold_ascii_str(text: str) -> str:
    """A Python string with ASCII letters lower-cased (as fold_ascii does in Spark)."""
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def like_contains(col: Column, needle: str) -> Column:
    """SQL ``col LIKE '%needle%'`` with SQLite semantics.

    ``%`` and ``_`` in the needle stay wildcards, a backslash is literal
    and only ASCII letters compare case-insensitively.  Null never matches.
    """
    pattern = "%" + fold_ascii_str(needle).replace("\\", "\\\\") + "%"
    return F.coalesce(fold_ascii(col).like(pattern), F.lit(False))


def first_match(col: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost match (or one of its groups) of a Java regex; null if none."""
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))
