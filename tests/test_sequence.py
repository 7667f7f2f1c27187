"""Distributed ordered helpers against brute force on small data with a hot group."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from corvid.operators import sequence
from corvid.operators.sequence import assign_ids, carry_last, exact_percentiles, ordinal_positions


def _rows(n=2000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 50))  # many ties
        out.append((i, g, v))
    return out


def test_exact_percentiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None])
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert abs(got[g][name] - np.quantile(vals, q)) < 1e-9
        assert got[g]["n"] == len(vals)


def _assert_quartiles(spark, sizes):
    rnd = random.Random(3)
    values = {n: [rnd.choice([float(i), float(i % 7), rnd.random() * 1000]) for i in range(n)] for n in sizes}
    df = spark.createDataFrame([(n, v) for n, own in values.items() for v in own], "g int, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for n, own in values.items():
        np.testing.assert_allclose([got[n]["q25"], got[n]["q50"], got[n]["q75"]], np.quantile(own, [0.25, 0.5, 0.75]))


def test_percentiles_of_groups_of_every_size(spark):
    _assert_quartiles(spark, range(1, 201))


def test_percentiles_when_values_are_narrowed_down(spark, monkeypatch):
    monkeypatch.setattr(sequence, "MOST_SORTED", 10)
    monkeypatch.setattr(sequence, "NARROWING_PARTS", 5)
    _assert_quartiles(spark, [1, 9, 40, 1000, 30_000])


def test_ordinal_positions_dense(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    placed, sizes = ordinal_positions(df, ["g"], ["id"], num_partitions=5)
    got = sorted((r["g"] or "", r["id"], r["pos"]) for r in placed.collect())
    expect = []
    for g in sorted({(r[1] or "") for r in rows}):
        ids = sorted(r[0] for r in rows if (r[1] or "") == g)
        expect += [(g, i, p) for p, i in enumerate(ids)]
    assert got == sorted(expect)


def test_assign_ids(spark):
    df = spark.createDataFrame([(f"u{i:03d}",) for i in range(57)], "url string")
    got = sorted((r["id"], r["url"]) for r in assign_ids(df, ["url"], 101).collect())
    assert got == [(101 + i, f"u{i:03d}") for i in range(57)]


def test_carry_last_across_buckets(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(800):
        key = "hot" if rnd.random() < 0.7 else "cold"
        val = i if rnd.random() < 0.2 else None
        rows.append((key, i, val))
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = carry_last(df, ["k"], ["t"], F.col("v"), F.floor(F.col("t") / 37), "prev").collect()
    got = {(r["k"], r["t"]): r["prev"] for r in got}
    last = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, t)] == last.get(k), (k, t)
        if v is not None:
            last[k] = v
    back = carry_last(df, ["k"], ["t"], F.col("v"), F.floor(F.col("t") / 37), "next", ascending=False).collect()
    back = {(r["k"], r["t"]): r["next"] for r in back}
    nxt = {}
    for k, t, v in sorted(rows, key=lambda r: -r[1]):
        assert back[(k, t)] == nxt.get(k), (k, t)
        if v is not None:
            nxt[k] = v
