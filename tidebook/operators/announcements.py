"""Structured drafts from pasted charter announcements.

Captains paste free-text announcements (Traditional and Simplified
Chinese, emoji, full-width punctuation).  Each extractor here is a column
expression over the whole text, so a corpus of any size is processed with
narrow, codegen-friendly projections and no Python.  Extractors that work
line by line use higher-order array functions over the split lines and
keep their per-text results inside arrays, which lets the same code run on
a stream (no ranking window is needed to keep the first line of a date).

Patterns are Java regular expressions.  ``WS`` stands for Unicode white
space (Spark's ``\\s`` misses U+3000); ``[0-9]`` for ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidebook.session import spread
from tidebook.functions.text import (
    STRIP_CLASS, WS, WS_CHARS, clean_text, first_match, is_blank, trim_ws,
)

DEFAULT_YEAR = 2026

# Harbours the extractor recognises as boarding points, in report order.
DEFAULT_PORTS = ["嘉亨灣", "嘉亨湾", "三家村", "三家邨", "西灣河", "筲箕灣", "香港仔", "青衣",
                 "长洲", "长洲碼頭", "北澳碼頭", "東涌灣", "石角村", "鯉灣", "白沙渡", "漁港東岸",
                 "南堤", "西汀碼頭", "龍尾灣", "青洲", "青洲碼頭", "珊瑚角", "大潭口", "浮標灣"]

# Facility terms the extractor recognises, in report order.
DEFAULT_FACILITY_TERMS = ["頂流機", "顶流机", "洗手間", "洗手间", "熱水", "热水", "微波爐",
                          "微波炉", "GPS", "測深機", "测深机", "衛星", "卫星", "WiFi", "wifi",
                          "炮架", "電攪", "电搅", "活魚艙", "活鱼舱", "床位", "導航", "导航",
                          "廚房", "厨房", "休息艙", "雷达"]

# Import defaults for a new boat drafted from an announcement.
DRAFT_SEATS = "18"
DRAFT_BOAT_TYPE = "出海艇"

HAN = r"\x{4E00}-\x{9FA5}"
TIME = f"[0-9]{{1,2}}[:：][0-9]{{2}}{WS}*(?:am|pm)?"

PRICE_AFTER_MARK = f"(?i)(?:HK\\$|HKD|\\$|￥|¥){WS}*([0-9]{{2,5}})"
PRICE_PER_SEAT = f"([0-9]{{3,5}}){WS}*/{WS}*位"

NAME_LABEL = f"船{WS}*名{WS}*[:：]?{WS}*([{HAN}A-Za-z0-9]{{2,8}})"
NAME_NUMBERED = f"[{HAN}]{{1,6}}[0-9]*[號号]"
NAME_BRACKETED = r"[【\[]([^】\]]{1,10}[號号]?)[】\]]"

MONTH_DAY_CJK = f"([0-9]{{1,2}}){WS}*月{WS}*([0-9]{{1,2}})"
MONTH_DAY_SLASH = f"([0-9]{{1,2}}){WS}*/{WS}*([0-9]{{1,2}})"

STATUS_RECRUITING = f"(?s)組{WS}*團|组{WS}*团|欠.*位"
STATUS_FULL = f"包{WS}*船|包{WS}*团"
STATUS_CONFIRMED = f"成{WS}*團|成{WS}*团"

INCLUDES_LABEL = f"(?:包含|包)[:：]{WS}*([^。\\n]+)"
INCLUDES_ITEM = "(?:杯麵|飲用水|南極蝦)[^。\\n]*"

WHATSAPP = r"(?i)https?://wa\.me/[0-9]+"
WECHAT = f"(?i)(?:微信|wechat){WS}*[:：]?{WS}*([A-Za-z0-9_-]{{4,30}})"
PHONE = "852[0-9]{8}|1[3-9][0-9]{9}"

TIMES = (f"(?i)({TIME}){WS}*(?:出發|出发)[\\s\\S]{{0,20}}?(?:翌日|次日|明日)?{WS}*"
         f"({TIME}){WS}*(?:回程|回岸|返)")


def texts(announcements: DataFrame) -> DataFrame:
    """Announcements with text (null texts have nothing to extract)."""
    rows = announcements.filter(F.col("text").isNotNull())
    return rows if rows.isStreaming else spread(rows)


# --- whole-text extractors -------------------------------------------------

def price_of(raw: Column) -> Column:
    """Seat price after a currency mark, else before '/位'; digits only."""
    digits = F.coalesce(first_match(raw, PRICE_AFTER_MARK, 1), first_match(raw, PRICE_PER_SEAT, 1))
    return digits.cast("double")


def boat_name_of(raw: Column) -> Column:
    """Boat name by the first matching rule: label, numbered form, brackets."""
    labelled = F.regexp_replace(F.regexp_extract(raw, NAME_LABEL, 1), "船\\z", "")
    return (F.when(raw.rlike(NAME_LABEL), labelled)
            .when(raw.rlike(NAME_NUMBERED), F.regexp_extract(raw, NAME_NUMBERED, 0))
            .when(raw.rlike(NAME_BRACKETED), F.regexp_extract(raw, NAME_BRACKETED, 1)))


def inclusions_of(clean: Column) -> Column:
    """What the price includes: after an inclusion label, else from a food or bait item."""
    labelled = F.regexp_extract(clean, INCLUDES_LABEL, 1)
    item = F.regexp_extract(clean, INCLUDES_ITEM, 0)
    return (F.when(clean.rlike(INCLUDES_LABEL), trim_ws(labelled))
            .when(clean.rlike(INCLUDES_ITEM), trim_ws(item)))


def facilities_of(clean: Column, terms=None) -> Column:
    """Dictionary terms present in the text, comma-joined in dictionary order."""
    terms = list(dict.fromkeys(terms or DEFAULT_FACILITY_TERMS))
    found = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(clean, t))
    return F.nullif(F.array_join(found, ","), F.lit(""))


def contacts_of(clean: Column) -> Column:
    """WhatsApp link, WeChat id and phone in the cleaned text, each leftmost."""
    return F.struct(first_match(clean, WHATSAPP, 0).alias("whatsapp_link"),
                    first_match(clean, WECHAT, 1).alias("wechat"),
                    first_match(clean, PHONE, 0).alias("contact_phone"))


def _tidy_time(t: Column) -> Column:
    return trim_ws(F.regexp_replace(t, "：", ":"))


def times_of(clean: Column) -> Column:
    """Departure and return times stated together; both or neither."""
    hit = clean.rlike(TIMES)
    return F.struct(F.when(hit, _tidy_time(F.regexp_extract(clean, TIMES, 1))).alias("depart_time"),
                    F.when(hit, _tidy_time(F.regexp_extract(clean, TIMES, 2))).alias("return_time"))


def _port_pattern(port: str) -> str:
    quoted = "\\Q" + port + "\\E"
    return f"(?i)({TIME}){WS}*{quoted}|{quoted}[{WS_CHARS}:：]*({TIME})"


def boarding_points_of(clean: Column, ports=None) -> Column:
    """Array of (name, depart_time, map_link) for dictionary ports in the text."""
    found = []
    for port in dict.fromkeys(ports or DEFAULT_PORTS):
        pattern = _port_pattern(port)
        time = F.coalesce(first_match(clean, pattern, 1), first_match(clean, pattern, 2))
        tidy = F.regexp_replace(F.regexp_replace(time, "：", ":"), WS, "")
        found.append(F.when(F.contains(clean, F.lit(port)),
                            F.struct(F.lit(port).alias("name"), tidy.alias("depart_time"),
                                     F.lit(None).cast("string").alias("map_link"))))
    return F.filter(F.array(*found), lambda p: p.isNotNull())


# --- line extractors ---------------------------------------------------------

def lines_of(raw: Column) -> Column:
    """The text's lines (split on line feeds), each cleaned."""
    return F.transform(F.split(raw, "\n", -1), clean_text)


def status_of(line: Column) -> Column:
    """Sailing status from a cleaned line's keywords, highest priority first."""
    return (F.when(line.rlike(STATUS_RECRUITING), "recruiting")
            .when(line.rlike(STATUS_FULL), "full")
            .when(line.rlike(STATUS_CONFIRMED), "confirmed")
            .otherwise("recruiting"))


def _range_end(line: Column, month_s: Column, day_s: Column, sep: str) -> Column:
    """E of 'M<sep>D-E' for the matched M and D strings, or null."""
    pattern = F.concat(month_s, F.lit(f"{WS}*{sep}{WS}*"), day_s, F.lit(f"{WS}*-{WS}*([0-9]{{1,2}})"))
    return F.nullif(F.call_function("regexp_extract", line, pattern, F.lit(1)), F.lit(""))


def line_records(raw: Column, year: int = DEFAULT_YEAR) -> Column:
    """Array of (line_no, line, status, dates) for every line of a text.

    ``line`` is cleaned; ``dates`` is an array of (day, depart_date) named
    on it: month and day come from the first 'M月D', else the first 'M/D',
    and a '-E' after them (the range pattern is built from the matched
    digits) expands to days D..E, none when E < D.  Each step is its own
    ``transform`` so every regular expression runs once per line.
    """
    step1 = F.transform(lines_of(raw), lambda line, i: F.struct(
        i.alias("line_no"), line.alias("line"),
        F.regexp_extract(line, MONTH_DAY_CJK, 1).alias("cm"),
        F.regexp_extract(line, MONTH_DAY_CJK, 2).alias("cd")))
    step2 = F.transform(step1, lambda r: F.struct(
        r["line_no"].alias("line_no"), r["line"].alias("line"),
        F.when(r["cm"] != "", r["cm"]).otherwise(
            F.regexp_extract(r["line"], MONTH_DAY_SLASH, 1)).alias("m"),
        F.when(r["cm"] != "", r["cd"]).otherwise(
            F.regexp_extract(r["line"], MONTH_DAY_SLASH, 2)).alias("d")))
    step3 = F.transform(step2, lambda r: F.struct(
        r["line_no"].alias("line_no"), r["line"].alias("line"), r["m"].alias("m"),
        r["d"].alias("d"), r["m"].try_cast("int").alias("month"),
        r["d"].try_cast("int").alias("day")))
    step4 = F.transform(step3, lambda r: F.struct(
        r["line_no"].alias("line_no"), r["line"].alias("line"), r["m"].alias("m"),
        r["d"].alias("d"), r["month"].alias("month"), r["day"].alias("day"),
        F.coalesce(r["month"].between(1, 12) & r["day"].between(1, 31), F.lit(False))
        .alias("valid")))
    step5 = F.transform(step4, lambda r: F.struct(
        r.alias("r"),
        F.when(r["valid"], F.coalesce(_range_end(r["line"], r["m"], r["d"], "月"),
                                      _range_end(r["line"], r["m"], r["d"], "/"))
               ).try_cast("int").alias("end")))
    no_days = F.array().cast("array<int>")
    return F.transform(step5, lambda z: F.struct(
        z["r"]["line_no"].alias("line_no"), z["r"]["line"].alias("line"),
        status_of(z["r"]["line"]).alias("status"),
        F.transform(
            F.when(~z["r"]["valid"], no_days)
            .when(z["end"].isNull(), F.array(z["r"]["day"]))
            .when(z["end"] >= z["r"]["day"], F.sequence(z["r"]["day"], z["end"]))
            .otherwise(no_days),
            lambda d: F.struct(d.alias("day"), F.format_string(
                "%d-%02d-%02d", F.lit(year), z["r"]["month"], d).alias("depart_date"))
        ).alias("dates")))


def trips_of(raw: Column, year: int = DEFAULT_YEAR) -> Column:
    """Array of (depart_date, status, note): the first line for each date.

    Candidates come in line order, then day order; one fold over them keeps
    a candidate only when no kept one has its date, so each text is read
    once and the per-text work is linear in candidates times kept dates.
    """
    per_line = F.transform(line_records(raw, year), lambda r: F.transform(
        r["dates"], lambda d: F.struct(
            d["depart_date"].alias("depart_date"), r["status"].alias("status"),
            F.substring(r["line"], 1, 60).alias("note"))))
    empty = F.array().cast("array<struct<depart_date:string,status:string,note:string>>")
    return F.aggregate(
        F.flatten(per_line), empty,
        lambda kept, x: F.when(F.exists(kept, lambda k: k["depart_date"] == x["depart_date"]),
                               kept).otherwise(F.concat(kept, F.array(x))))


# --- jobs --------------------------------------------------------------------

def read_announcements(announcements: DataFrame):
    """Split the paste log into (kept, rejected): blank texts are rejected.

    Kept rows are copied unchanged (text untrimmed); rejected ones carry
    their doc_id and the reason ``blank``.
    """
    blank = is_blank(F.col("text"))
    kept = announcements.filter(~blank).select("doc_id", "actor_id", "text", "received_at")
    rejected = announcements.filter(blank).select("doc_id", F.lit("blank").alias("reason"))
    return kept, rejected


def clean_texts(announcements: DataFrame) -> DataFrame:
    """One cleaned text per announcement with text."""
    return texts(announcements).select("doc_id", clean_text(F.col("text")).alias("text"))


def extract_price(announcements: DataFrame) -> DataFrame:
    """Seat price per announcement, read from the raw text."""
    return texts(announcements).select("doc_id", price_of(F.col("text")).alias("price_per_seat"))


def extract_boat_name(announcements: DataFrame) -> DataFrame:
    """Boat name per announcement, read from the raw text."""
    return texts(announcements).select("doc_id", boat_name_of(F.col("text")).alias("boat_name"))


def extract_trip_dates(announcements: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per announcement line and date it names."""
    return (texts(announcements)
            .select("doc_id", F.explode(line_records(F.col("text"), year)).alias("r"))
            .select("doc_id", F.col("r.line_no").cast("int").alias("line_no"),
                    F.explode("r.dates").alias("d"))
            .select("doc_id", "line_no", F.col("d.depart_date").alias("depart_date")))


def classify_trip_status(announcements: DataFrame) -> DataFrame:
    """Status of every non-empty cleaned line."""
    lines = texts(announcements).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line"))
    return (lines.select("doc_id", F.col("line_no").cast("int"),
                         clean_text(F.col("line")).alias("clean"))
            .filter(F.col("clean") != "")
            .select("doc_id", "line_no", status_of(F.col("clean")).alias("status")))


def extract_trips(announcements: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Dated sailings per announcement: first line per date, status and note."""
    return (texts(announcements)
            .select("doc_id", F.explode(trips_of(F.col("text"), year)).alias("t"))
            .select("doc_id", "t.depart_date", "t.status", "t.note"))


def _cleaned(announcements: DataFrame) -> DataFrame:
    return texts(announcements).select("doc_id", clean_text(F.col("text")).alias("clean"))


def extract_boarding_points(announcements: DataFrame, ports=None) -> DataFrame:
    """One row per dictionary harbour named, in dictionary order."""
    return (_cleaned(announcements)
            .select("doc_id", F.posexplode(boarding_points_of(F.col("clean"), ports))
                    .alias("position", "p"))
            .select("doc_id", F.col("position").cast("int"), "p.name", "p.depart_time",
                    "p.map_link"))


def extract_inclusions(announcements: DataFrame) -> DataFrame:
    """What the price includes, per announcement."""
    return _cleaned(announcements).select(
        "doc_id", inclusions_of(F.col("clean")).alias("price_includes"))


def extract_facilities(announcements: DataFrame, terms=None) -> DataFrame:
    """Facility terms named, comma-joined in dictionary order."""
    return _cleaned(announcements).select(
        "doc_id", facilities_of(F.col("clean"), terms).alias("facilities"))


def extract_contacts(announcements: DataFrame) -> DataFrame:
    """WhatsApp link, WeChat id and phone per announcement."""
    return _cleaned(announcements).select("doc_id", contacts_of(F.col("clean")).alias("c")).select(
        "doc_id", "c.whatsapp_link", "c.wechat", "c.contact_phone")


def extract_times(announcements: DataFrame) -> DataFrame:
    """Departure and return times stated together, per announcement."""
    return _cleaned(announcements).select("doc_id", times_of(F.col("clean")).alias("t")).select(
        "doc_id", "t.depart_time", "t.return_time")


def extract_announcements(announcements: DataFrame, year: int = DEFAULT_YEAR, ports=None,
                          terms=None) -> DataFrame:
    """One nested record per text; other input columns pass through.

    The text is cleaned once and every extractor reads that projection.
    """
    base = texts(announcements)
    passthrough = [c for c in base.columns if c != "text"]
    staged = base.withColumn("_clean", clean_text(F.col("text")))
    clean = F.col("_clean")
    return staged.select(
        *passthrough,
        F.struct(boat_name_of(F.col("text")).alias("name")).alias("boat"),
        price_of(F.col("text")).alias("price_per_seat"),
        inclusions_of(clean).alias("price_includes"),
        facilities_of(clean, terms).alias("facilities"),
        times_of(clean).alias("times"),
        boarding_points_of(clean, ports).alias("boarding_points"),
        contacts_of(clean).alias("contacts"),
        trips_of(F.col("text"), year).alias("trips"))


# Reference SQL (DuckDB, RE2 regular expressions), used by the tests.
def _clean_sql(col: str) -> str:
    return (f"regexp_replace(translate(regexp_replace({col}, '{STRIP_CLASS}', '', 'g'), "
            f"'（）', '()'), '^{WS}+|{WS}+\\z', '', 'g')")

READ_ANNOUNCEMENTS_SQL = f"""
SELECT doc_id, actor_id, text, received_at FROM announcements
WHERE text IS NOT NULL AND regexp_replace(text, '^{WS}+|{WS}+\\z', '', 'g') <> ''
"""

CLEAN_TEXT_SQL = f"""
SELECT doc_id, {_clean_sql('text')} AS text FROM announcements WHERE text IS NOT NULL
"""

EXTRACT_PRICE_SQL = f"""
SELECT doc_id, CAST(coalesce(nullif(regexp_extract(text, '{PRICE_AFTER_MARK}', 1), ''),
                             nullif(regexp_extract(text, '{PRICE_PER_SEAT}', 1), '')) AS DOUBLE)
       AS price_per_seat
FROM announcements WHERE text IS NOT NULL
"""

_TERMS_SQL = ", ".join(f"'{t}'" for t in DEFAULT_FACILITY_TERMS)

EXTRACT_FACILITIES_SQL = f"""
WITH c AS (SELECT doc_id, {_clean_sql('text')} AS clean FROM announcements
           WHERE text IS NOT NULL)
SELECT doc_id, nullif(array_to_string(list_filter([{_TERMS_SQL}], lambda t: contains(clean, t)),
                                      ','), '') AS facilities
FROM c
"""

EXTRACT_CONTACTS_SQL = f"""
WITH c AS (SELECT doc_id, {_clean_sql('text')} AS clean FROM announcements
           WHERE text IS NOT NULL)
SELECT doc_id, nullif(regexp_extract(clean, '{WHATSAPP}', 0), '') AS whatsapp_link,
       nullif(regexp_extract(clean, '{WECHAT}', 1), '') AS wechat,
       nullif(regexp_extract(clean, '{PHONE}', 0), '') AS contact_phone
FROM c
"""

CLASSIFY_TRIP_STATUS_SQL = f"""
WITH l AS (
  SELECT doc_id, unnest(range(0, len(lines))) AS line_no, unnest(lines) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM announcements
        WHERE text IS NOT NULL)
), c AS (SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, {_clean_sql('line')} AS clean
         FROM l)
SELECT doc_id, line_no,
       CASE WHEN regexp_matches(clean, '{STATUS_RECRUITING}') THEN 'recruiting'
            WHEN regexp_matches(clean, '{STATUS_FULL}') THEN 'full'
            WHEN regexp_matches(clean, '{STATUS_CONFIRMED}') THEN 'confirmed'
            ELSE 'recruiting' END AS status
FROM c WHERE clean <> ''
"""

EXTRACT_BOAT_NAME_SQL = f"""
SELECT doc_id, CASE
    WHEN regexp_matches(text, '{NAME_LABEL}')
      THEN regexp_replace(regexp_extract(text, '{NAME_LABEL}', 1), '船\\z', '')
    WHEN regexp_matches(text, '{NAME_NUMBERED}') THEN regexp_extract(text, '{NAME_NUMBERED}', 0)
    WHEN regexp_matches(text, '{NAME_BRACKETED}') THEN regexp_extract(text, '{NAME_BRACKETED}', 1)
  END AS boat_name
FROM announcements WHERE text IS NOT NULL
"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+\\z', '', 'g')"


EXTRACT_INCLUSIONS_SQL = f"""
WITH c AS (SELECT doc_id, {_clean_sql('text')} AS clean FROM announcements WHERE text IS NOT NULL)
SELECT doc_id, CASE
    WHEN regexp_matches(clean, '{INCLUDES_LABEL}')
      THEN {_trim_sql(f"regexp_extract(clean, '{INCLUDES_LABEL}', 1)")}
    WHEN regexp_matches(clean, '{INCLUDES_ITEM}')
      THEN {_trim_sql(f"regexp_extract(clean, '{INCLUDES_ITEM}', 0)")}
  END AS price_includes
FROM c
"""

EXTRACT_TIMES_SQL = f"""
WITH c AS (SELECT doc_id, {_clean_sql('text')} AS clean FROM announcements WHERE text IS NOT NULL)
SELECT doc_id,
  CASE WHEN regexp_matches(clean, '{TIMES}')
       THEN {_trim_sql(f"replace(regexp_extract(clean, '{TIMES}', 1), '：', ':')")} END AS depart_time,
  CASE WHEN regexp_matches(clean, '{TIMES}')
       THEN {_trim_sql(f"replace(regexp_extract(clean, '{TIMES}', 2), '：', ':')")} END AS return_time
FROM c
"""


def _line_days_sql(year: int = DEFAULT_YEAR) -> str:
    """Rows (doc_id, line_no, line, day, depart_date) of every dated line."""
    rng = f"{WS}*-{WS}*([0-9]{{1,2}})"
    return f"""
l AS (
  SELECT doc_id, unnest(range(0, len(lines))) AS line_no, unnest(lines) AS raw
  FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM announcements
        WHERE text IS NOT NULL)
), c AS (SELECT doc_id, line_no, {_clean_sql('raw')} AS line FROM l
), m AS (
  SELECT *, CASE WHEN regexp_extract(line, '{MONTH_DAY_CJK}', 1) <> ''
                 THEN regexp_extract(line, '{MONTH_DAY_CJK}', 1)
                 ELSE regexp_extract(line, '{MONTH_DAY_SLASH}', 1) END AS ms,
            CASE WHEN regexp_extract(line, '{MONTH_DAY_CJK}', 1) <> ''
                 THEN regexp_extract(line, '{MONTH_DAY_CJK}', 2)
                 ELSE regexp_extract(line, '{MONTH_DAY_SLASH}', 2) END AS ds
  FROM c
), v AS (
  SELECT *, try_cast(ms AS INTEGER) AS mo, try_cast(ds AS INTEGER) AS dy FROM m
), w AS (
  SELECT *, coalesce(mo BETWEEN 1 AND 12 AND dy BETWEEN 1 AND 31, false) AS valid,
         try_cast(coalesce(
           nullif(regexp_extract(line, ms || '{WS}*月{WS}*' || ds || '{rng}', 1), ''),
           nullif(regexp_extract(line, ms || '{WS}*/{WS}*' || ds || '{rng}', 1), ''))
           AS INTEGER) AS e
  FROM v
), d AS (
  SELECT doc_id, line_no, line, mo,
         CASE WHEN NOT valid THEN CAST([] AS BIGINT[]) WHEN e IS NULL THEN [CAST(dy AS BIGINT)]
              WHEN e >= dy THEN range(dy, e + 1) ELSE CAST([] AS BIGINT[]) END AS days
  FROM w
), x AS (SELECT doc_id, line_no, line, mo, unnest(days) AS day FROM d
), dated AS (
  SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line, day,
         printf('%d-%02d-%02d', {year}, mo, day) AS depart_date FROM x
)"""


EXTRACT_TRIP_DATES_SQL = f"""
WITH {_line_days_sql()}
SELECT doc_id, line_no, depart_date FROM dated
"""

EXTRACT_TRIPS_SQL = f"""
WITH {_line_days_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, depart_date ORDER BY line_no, day) AS rn
  FROM dated
)
SELECT doc_id, depart_date,
       CASE WHEN regexp_matches(line, '{STATUS_RECRUITING}') THEN 'recruiting'
            WHEN regexp_matches(line, '{STATUS_FULL}') THEN 'full'
            WHEN regexp_matches(line, '{STATUS_CONFIRMED}') THEN 'confirmed'
            ELSE 'recruiting' END AS status,
       left(line, 60) AS note
FROM ranked WHERE rn = 1
"""



def _boarding_points_sql(ports=None) -> str:
    parts = []
    for k, port in enumerate(dict.fromkeys(ports or DEFAULT_PORTS)):
        pattern = _port_pattern(port)
        time = (f"coalesce(nullif(regexp_extract(clean, '{pattern}', 1), ''), "
                f"nullif(regexp_extract(clean, '{pattern}', 2), ''))")
        parts.append(f"SELECT doc_id, {k} AS k, '{port}' AS name, "
                     f"regexp_replace(replace({time}, '：', ':'), '{WS}', '', 'g') AS depart_time "
                     f"FROM c WHERE contains(clean, '{port}')")
    found = "\n  UNION ALL\n  ".join(parts)
    return f"""
WITH c AS (SELECT doc_id, {_clean_sql('text')} AS clean FROM announcements WHERE text IS NOT NULL),
f AS (
  {found}
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY k) - 1 AS INTEGER) AS position,
       name, depart_time, CAST(NULL AS VARCHAR) AS map_link
FROM f
"""


EXTRACT_BOARDING_POINTS_SQL = _boarding_points_sql()
