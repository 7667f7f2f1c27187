"""Trip profiling jobs against plain Python computations over the collected rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from corvid.operators.profile import corr_matrix, corr_matrix_wide
from corvid.plans import trips
from corvid.sources.tables import read_table

COLS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def test_histogram(spark, sf001):
    rows = read_table(spark, sf001, "trip_records").select(*COLS).collect()
    want = {}
    for c in COLS:
        vals = [r[c] for r in rows if r[c] is not None]
        lo, hi = min(vals), max(vals)
        w = (hi - lo) / 10
        counts = [0] * 10
        for v in vals:
            if w == 0:
                b = 1
            else:
                b = next(i for i in range(1, 11) if v < lo + i * w or i == 10)
            counts[b - 1] += 1
        for i in range(1, 11):
            want[(c, i)] = counts[i - 1]
    got = {(r.column_name, r.bin): r["count"] for r in trips.histogram(spark, sf001).collect()}
    assert got == want


def _pearson(xs, ys):
    n = len(xs)
    if n < 2:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    if sxx == 0 or syy == 0:
        return None
    return sxy / math.sqrt(sxx * syy)


def test_corr_with_target(spark, sf001):
    rows = read_table(spark, sf001, "trip_records").select(*COLS).collect()
    corr = {}
    for c in COLS[:-1]:
        pairs = [(r[c], r["total_amount"]) for r in rows if r[c] is not None and r["total_amount"] is not None]
        corr[c] = _pearson([p[0] for p in pairs], [p[1] for p in pairs])
    order = sorted(corr, key=lambda c: (corr[c] is None, -abs(corr[c]) if corr[c] is not None else 0, c))
    got = {r.column_name: (r.corr, r.strength_rank) for r in trips.corr_with_target(spark, sf001).collect()}
    for rank, c in enumerate(order, start=1):
        g, want = got[c], corr[c]
        assert g[1] == rank
        assert (g[0] is None and want is None) or abs(g[0] - want) < 1e-9


@pytest.mark.parametrize("width", [6, 60])
def test_corr_matrix_wide_equals_numpy(spark, width):
    rng = np.random.default_rng(width)
    values = rng.normal(1e6, 1, (700, 1)) + rng.normal(0, 1, (700, width)) * np.arange(1, width + 1)
    values[:, 2] = 7.1  # constant
    given = rng.random((700, width)) > 0.2
    given[:, 0], given[1:, 4] = True, False  # complete, and a single value
    names = [f"v{i}" for i in range(width)]
    rows = [[float(v) if g else None for v, g in zip(*row)] for row in zip(values, given)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(5)
    got = {(r.col_a, r.col_b): r["corr"] for r in corr_matrix_wide(df, names).collect()}
    assert len(got) == width * width
    for i in range(width):
        for j in range(width):
            both = given[:, i] & given[:, j]
            corr = got[names[i], names[j]]
            if 2 in (i, j) or 4 in (i, j):
                assert corr is None
            else:
                assert abs(corr - np.corrcoef(values[both, i], values[both, j])[0, 1]) < 1e-9


def test_corr_matrix_wide_of_odd_rows(spark):
    rows = [(1.0, 2.0, None), (2.0, float("nan"), None), (4.0, 5.0, 1.0), (None, 1.0, 3.0)]
    schema = "a double, b double, c double"
    for df in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        got, want = (sorted(map(str, f(df, ["a", "b", "c"]).collect())) for f in (corr_matrix_wide, corr_matrix))
        assert got == want


def test_factor_correlations(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records").select("tpep_pickup_datetime", "tip_amount", "payment_type").collect()
    got = {(r.measure, r.factor): r["corr"] for r in trips.factor_correlations(spark, sf0001).collect()}
    assert len(got) == 6 * 36
    flags = {
        "hour_17": lambda r: None if r[0] is None else r[0].hour == 17,
        "weekday_6": lambda r: None if r[0] is None else r[0].weekday() == 6,
        "payment_1": lambda r: None if r[2] is None else r[2] == 1,
    }
    for name, flag in flags.items():
        pairs = [(r[1], float(flag(r))) for r in rows if r[1] is not None and flag(r) is not None]
        assert abs(got["tip_amount", name] - _pearson(*zip(*pairs))) < 1e-9
