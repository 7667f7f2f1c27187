"""Table maintenance on snapshots, file scans and sinks, on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from corvid.functions.columns import concat_strings, extract_all_matches
from corvid.operators import tables as tb
from corvid.operators.quality import check_foreign_key, check_not_null, check_predicate, check_unique, not_in
from corvid.sources import scan_csv, scan_json, scan_text, sink_csv, sink_json, sink_parquet
from corvid.sources.sinks import conform


def _people(spark):
    return spark.createDataFrame(
        [(1, "Kim", "Ann", 30), (2, "Lee", None, 41), (3, None, "Bo", None)],
        "ID int, LastName string, FirstName string, Age int",
    )


def test_insert_update_delete(spark):
    people = _people(spark)
    new = spark.createDataFrame([(4, "Park")], "ID int, LastName string")
    grown = tb.insert_rows(people, new, {"Age": F.lit(20)})
    assert grown.filter("ID = 4").first().asDict() == {"ID": 4, "LastName": "Park", "FirstName": None, "Age": 20}
    older = tb.update_where(grown, F.col("Age") > 35, {"Age": F.col("Age") + 1, "FirstName": F.lit("X")})
    assert {r.ID: (r.Age, r.FirstName) for r in older.collect()}[2] == (42, "X")
    assert {r.ID: r.Age for r in older.collect()}[3] is None  # NULL condition: untouched
    kept = tb.delete_where(older, F.col("Age") < 25)
    assert sorted(r.ID for r in kept.collect()) == [1, 2, 3]
    assert tb.delete_where(older).count() == 0


def test_saved_query_and_view(spark):
    tb.create_view(_people(spark), "people_v")
    tb.define_saved_query(spark, "people_older_than", "a INT", "ID INT, Age INT",
                          "SELECT ID, Age FROM people_v WHERE Age > a")
    assert sorted(r.ID for r in spark.sql("SELECT * FROM people_older_than(35)").collect()) == [2]


def test_constraint_checks(spark):
    people = _people(spark)
    valid, rejected = check_not_null(people, ["LastName", "FirstName"])
    assert sorted(r.ID for r in valid.collect()) == [1]
    assert {r.ID: r.reason for r in rejected.collect()} == {2: "missing_FirstName", 3: "missing_LastName"}
    dupes = people.unionByName(spark.createDataFrame([(1, "Dup", "X", 1)], people.schema))
    kept, rej = check_unique(dupes, "ID", [F.col("Age")])
    assert sorted((r.ID, r.LastName) for r in kept.collect()) == [(1, "Dup"), (2, "Lee"), (3, None)]
    assert [(r.ID, r.LastName) for r in rej.collect()] == [(1, "Kim")]
    orders = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "OrderID int, PersonID int")
    assert [r.OrderID for r in check_foreign_key(orders, people, "PersonID", "ID").collect()] == [11]
    assert [r.ID for r in check_predicate(people, F.col("Age") >= 35).collect()] == [1]


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,)], "k int")
    assert sorted(r.k for r in not_in(left, right, "k", "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert not_in(left, with_null, "k", "k").count() == 0
    empty = spark.createDataFrame([], "k int")
    assert sorted((r.k is None, r.k) for r in not_in(left, empty, "k", "k").collect()) == [(False, 1), (False, 2), (True, None)]


def test_scan_csv_keeps_codes_as_text(spark, tmp_path):
    # Made-up country rows with a leading zero, a quoted comma, the code NA and empty regions.
    p = tmp_path / "c.csv"
    p.write_text('name,alpha-2,country-code,region\nA,AF,004,Asia\n"B, Isles",NA,010,""\nC,CX,162,\n', encoding="utf-8")
    rows = scan_csv(spark, str(p)).collect()
    assert [(r["name"], r["alpha-2"], r["country-code"], r["region"]) for r in rows] == [
        ("A", "AF", "004", "Asia"), ("B, Isles", "NA", "010", None), ("C", "CX", "162", None)
    ]


def test_scan_csv_encoded(spark, tmp_path):
    # Made-up ridership rows with Korean headers, stored as EUC-KR.
    p = tmp_path / "r.csv"
    p.write_bytes("출발,도착,인원\n강남,서울역,12\n".encode("euc-kr"))
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    rows = scan_csv(spark, str(p), schema="origin string, destination string, passengers long", encoding="EUC-KR").collect()
    assert [tuple(r) for r in rows] == [("강남", "서울역", 12)]


def test_scan_text_and_json(spark, tmp_path):
    t = tmp_path / "t.txt"
    t.write_text("first line\n\nthird line\n", encoding="utf-8")
    assert [r.value for r in scan_text(spark, str(t)).collect()] == ["first line", "", "third line"]
    assert scan_text(spark, str(t), whole=True).first().value == "first line\n\nthird line\n"
    j = tmp_path / "d.json"
    j.write_text('{"data": [{"id": "a", "n": 1}, {"id": "b", "n": 2}]}', encoding="utf-8")
    got = scan_json(spark, str(j), "id string, n int", field="data").collect()
    assert [tuple(r) for r in got] == [("a", 1), ("b", 2)]


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("w", 3), ("x", 1)], "word string, n long")
    sink_csv(df, str(tmp_path / "tsv"), sep="\t", header=False)
    back = spark.read.option("sep", "\t").schema("word string, n long").csv(str(tmp_path / "tsv"))
    assert sorted(map(tuple, back.collect())) == [("w", 3), ("x", 1)]
    assert sorted(map(tuple, sink_json(df, str(tmp_path / "j")).collect())) == [("w", 3), ("x", 1)]
    conformed = conform(df.withColumn("extra", F.lit(1)), "word string, n int, missing string")
    assert conformed.columns == ["word", "n", "missing"]
    assert sink_parquet(df, str(tmp_path / "p")).count() == 2


def test_concat_and_matches(spark):
    df = spark.createDataFrame([("a", "b", "x 1.2.3.4:80 y 5.6.7.8:8080"), ("a", None, "")], "p string, q string, t string")
    got = df.select(concat_strings("p", "q").alias("c"), extract_all_matches("t", r"\d+\.\d+\.\d+\.\d+:\d+").alias("m")).collect()
    assert [(r.c, r.m) for r in got] == [("ab", ["1.2.3.4:80", "5.6.7.8:8080"]), (None, [])]


def test_slot_metrics(spark):
    import datetime as dt

    from corvid.operators.enrich import slot_metrics

    t = dt.datetime(2025, 1, 1, 10, 0)
    views = spark.createDataFrame(
        [(t, 5), (t + dt.timedelta(minutes=4, seconds=59), 7), (t + dt.timedelta(minutes=5), 1)],
        "checked_at timestamp_ntz, view long",
    )
    labelled = spark.createDataFrame(
        [(t + dt.timedelta(minutes=1), "positive"), (t + dt.timedelta(minutes=2), "neutral"),
         (t + dt.timedelta(minutes=2), None), (t + dt.timedelta(minutes=12), "negative")],
        "checked_at timestamp_ntz, sentiment string",
    )
    got = {tuple(r) for r in slot_metrics(views, labelled).collect()}
    assert got == {
        (t, 12, 3, 1, 0, 1),
        (t + dt.timedelta(minutes=5), 1, 0, 0, 0, 0),
        (t + dt.timedelta(minutes=10), 0, 1, 0, 1, 0),
    }
