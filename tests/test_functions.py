"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import functions as F

from corvid.functions import columns as C


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_si_count(spark):
    values = ["987", "1.2 k", "3.4 M", "4.1 M", " 12 ", "1.2k", "2 G", "", "-", "1.2 K", "12.", "1,200", None, "0.5 k"]
    got = _one(spark, C.parse_si_count("v"), values)
    assert got == [987, 1200, 3400000, 4100000, 12, 1200, 2000000000, None, None, None, None, None, None, 500]


def test_strip_footnotes_and_coerce(spark):
    got = _one(spark, C.strip_footnotes("v"), ["Kakkanora ", "Rulrukzoraria [n 1]", "[a]2022", "x [1] y [2]", None])
    assert got == ["Kakkanora", "Rulrukzoraria", "2022", "x  y", None]
    got = _one(spark, C.rescale_round(F.regexp_replace("v", ",", "")), ["2,104,265", "8,960", "—", "1,868"])
    assert got == [2104.27, 8.96, None, 1.87]


def test_extract_timestamp(spark):
    got = _one(spark, C.extract_timestamp("v"), [
        "2025-01-15 11:27:00 / 수정일: 2025-01-15 11:32:00", "posted 2025-01-14 12:45:00", "none", None,
        "2025-13-45 10:00:00",
    ])
    assert got == [dt.datetime(2025, 1, 15, 11, 27), dt.datetime(2025, 1, 14, 12, 45), None, None, None]


def test_parse_log_time_and_post_date(spark):
    got = _one(spark, C.parse_log_time("v"), ["2025-January-01-00-23-20", "2025-Foo-01-00-23-20", "x"])
    assert got == [dt.datetime(2025, 1, 1, 0, 23, 20), None, None]
    got = _one(spark, C.parse_post_date("v"), ["Mon Apr 06 22:19:45 PDT 2009", "Mon Apr 31 22:19:45 PDT 2009", "bad"])
    assert got == [dt.datetime(2009, 4, 6, 22, 19, 45), None, None]


def test_epoch_to_date_is_utc(spark):
    values = [0.0, 1704067199.5, 1704067200.0, 1717200000.0]
    got = _one(spark, C.epoch_to_date("v"), values, "v double")
    assert got == [dt.datetime.fromtimestamp(v, dt.timezone.utc).date() for v in values]


def test_percent_encode_matches_rfc3986(spark):
    values = ["Tesla ", "벤츠", "a+b/c~d*e.f-g_h", "플스5", "100%"]
    got = _one(spark, C.percent_encode("v"), values)
    assert got == [quote(v, safe="-_.~") for v in values]


def test_keyword_keys(spark):
    schema = "v array<string>"
    got = _one(spark, C.keyword_value("v"), [["Tesla X", "벤츠"], [], None], schema)
    assert got == ["Tesla_X|벤츠", "no_keyword", "no_keyword"]
    got = _one(spark, C.keyword_partition_key("v"), [["Tesla X", "벤츠"], []], schema)
    assert got == ["Tesla X-벤츠", "no_keyword"]


def test_array_add_unique(spark):
    df = spark.createDataFrame([(["a"], "b"), (["a"], "a"), (["a"], ""), (["a"], None)], "arr array<string>, v string")
    assert [r[0] for r in df.select(C.array_add_unique("arr", "v")).collect()] == [["a", "b"], ["a"], ["a"], ["a"]]


def test_like_ascii_ci(spark):
    got = _one(spark, C.like_ascii_ci("v", "%pan%"), ["Japan", "PANEL", "sPaN", "pän", "p_n", None])
    assert got == [True, True, True, False, False, None]


def test_fenced_json(spark):
    schema = "a int"
    fence = "`" * 3
    got = _one(spark, C.parse_fenced_json("v", schema), [f'{fence}json\n{{"a": 1}}\n{fence}', '{"a": 2}', "not json", ""])
    assert [None if r is None else r["a"] for r in got] == [1, 2, None, None]


def test_keyword_fanout_matches_python(spark, sf001):
    from corvid.plans import tracker
    from corvid.sources.tables import read_table

    want = set()
    for row in read_table(spark, sf001, "keyword_sets").collect():
        seen = []
        for kw in row.keywords or []:
            if kw is not None and kw not in seen:
                seen.append(kw)
        for kw in seen:
            for page in range(3):
                url = (f"https://forum.example.net/service/search?q={quote(kw, safe='-_.~')}"
                       f"&sort=recency&p={page}&boardCd=&isBoard=false")
                want.add((row.name, kw, page, url))
    got = {tuple(r) for r in tracker.keyword_fanout(spark, sf001).collect()}
    assert got == want and len(want) > 0


def test_http_date(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 23, 20),)], "t timestamp_ntz")
    assert df.select(C.to_http_date("t")).first()[0] == "Tue, 31 Dec 2024 15:23:20 GMT"


def test_shown_counts_are_cut_off_not_rounded(spark):
    got = _one(spark, C.parse_si_count("v"), ["1.9999999", "0.9999999999", "1.9999 k", "2.0000001 M"])
    assert got == [1, 0, 1999, 2000000]
