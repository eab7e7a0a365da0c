"""Announcement extraction on small hand-written texts.

The announcements below are made up for the tests; the phone numbers and
ids in them belong to nobody.
"""

import datetime as dt

from tidebook.operators import announcements as ann


def docs(spark, *texts):
    rows = [(i + 1, 7, t, dt.datetime(2026, 6, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, actor_id long, text string, received_at timestamp")


def by_doc(df, col):
    return {r["doc_id"]: r[col] for r in df.collect()}


def test_clean_text(spark):
    out = by_doc(ann.clean_texts(docs(spark, "✅ **8/1**（六）", "　 a‍ ⏰b \n", None)), "text")
    assert out == {1: "8/1(六)", 2: "a b"}


def test_clean_text_is_idempotent(spark):
    d = docs(spark, " 🎣**船名：海風**（包船）　\n 8/1 ✅ ")
    once = ann.clean_texts(d)
    twice = ann.clean_texts(once.withColumn("actor_id", once.doc_id))
    assert by_doc(once, "text") == by_doc(twice, "text")


def test_price(spark):
    out = by_doc(ann.extract_price(docs(spark, "hk$ 2500", "480/位", "$5", "$1,200/位", "HKD980 起",
                                        "¥ 48000000", "none")), "price_per_seat")
    assert out == {1: 2500.0, 2: 480.0, 3: None, 4: 200.0, 5: 980.0, 6: 48000.0, 7: None}


def test_boat_name(spark):
    out = by_doc(ann.extract_boat_name(docs(spark, "船名：海風船", "海風3號船", "6月28號",
                                            "【海風】", "[潮瑚4號]", "no name")), "boat_name")
    assert out == {1: "海風", 2: "海風3號", 3: "月28號", 4: "海風", 5: "潮瑚4號", 6: None}


def test_trip_dates(spark):
    d = docs(spark, "8/1-3 成團", "6/30-7/1", "25(四)", "2026/6/28", "8月1日-3日", "2月31",
             "x\n 8月 5 欠2位")
    rows = sorted((r.doc_id, r.line_no, r.depart_date) for r in ann.extract_trip_dates(d).collect())
    assert rows == [(1, 0, "2026-08-01"), (1, 0, "2026-08-02"), (1, 0, "2026-08-03"),
                    (5, 0, "2026-08-01"), (6, 0, "2026-02-31"), (7, 1, "2026-08-05")]


def test_status(spark):
    d = docs(spark, "8月5 欠2位成團\n8/6 包船\n8/6 包團\n成 團\n\n✅\n組 團")
    rows = sorted((r.line_no, r.status) for r in ann.classify_trip_status(d).collect())
    assert rows == [(0, "recruiting"), (1, "full"), (2, "recruiting"), (3, "confirmed"),
                    (6, "recruiting")]


def test_trips_keep_first_line_per_date(spark):
    d = docs(spark, "8/7 成團\n8/7 包船\n8/1-3 成團\n8/2 包船")
    rows = sorted((r.depart_date, r.status, r.note) for r in ann.extract_trips(d).collect())
    assert rows == [("2026-08-01", "confirmed", "8/1-3 成團"), ("2026-08-02", "confirmed", "8/1-3 成團"),
                    ("2026-08-03", "confirmed", "8/1-3 成團"), ("2026-08-07", "confirmed", "8/7 成團")]


def test_boarding_points(spark):
    d = docs(spark, "8：30 am三家村", "嘉亨灣 12:00\n三家村 12:10", "长洲碼頭")
    rows = sorted((r.doc_id, r.position, r.name, r.depart_time) for r in
                  ann.extract_boarding_points(d).collect())
    assert rows == [(1, 0, "三家村", "8:30am"), (2, 0, "嘉亨灣", "12:00"), (2, 1, "三家村", "12:00"),
                    (3, 0, "长洲", None), (3, 1, "长洲碼頭", None)]


def test_inclusions_facilities_contacts_times(spark):
    d = docs(spark, "包含：冰、餌。其他自備", "WiFi GPS 熱水", "WIFI",
             "https://wa.me/85200000000 微信: demo_id",
             "9:00am 出發 翌日 7:00am 回程", "9:00 出發", "杯麵、飲用水 \n x")
    inc = by_doc(ann.extract_inclusions(d), "price_includes")
    assert inc[1] == "冰、餌" and inc[7] == "杯麵、飲用水" and inc[2] is None
    fac = by_doc(ann.extract_facilities(d), "facilities")
    assert fac[2] == "熱水,GPS,WiFi" and fac[3] is None
    c = {r.doc_id: (r.whatsapp_link, r.wechat, r.contact_phone) for r in ann.extract_contacts(d).collect()}
    assert c[4] == ("https://wa.me/85200000000", "demo_id", "85200000000")
    t = {r.doc_id: (r.depart_time, r.return_time) for r in ann.extract_times(d).collect()}
    assert t[5] == ("9:00am", "7:00am") and t[6] == (None, None)


def test_read_announcements_rejects_blank(spark):
    d = docs(spark, "ok", "　 \n", "", None)
    kept, rejected = ann.read_announcements(d)
    assert sorted(r.doc_id for r in kept.collect()) == [1]
    assert sorted(r.doc_id for r in rejected.collect()) == [2, 3, 4]


def test_extract_announcements_nested(spark):
    d = docs(spark, "【海風】\nHK$ 850/位\n8/1 成團\n8/1 包船\n嘉亨灣 7:00")
    r = ann.extract_announcements(d).collect()[0]
    assert r.boat.name == "海風" and r.price_per_seat == 850.0
    assert [(t.depart_date, t.status) for t in r.trips] == [("2026-08-01", "confirmed")]
    assert [(p.name, p.depart_time) for p in r.boarding_points] == [("嘉亨灣", "7:00")]
    assert r.actor_id == 7
