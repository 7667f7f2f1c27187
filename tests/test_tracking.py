"""The change-tracking fold against a plain sequential model of the upsert rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from corvid.operators.tracking import STATE_SCHEMA, track_changes
from corvid.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2025, 1, 1)
THRESHOLD = 100


def _si(text):
    import re
    from decimal import Decimal

    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?) *([kMG]?)", text.strip())
    if not m:
        return None
    mult = {"": 1, "k": 1000, "M": 10**6, "G": 10**9}[m.group(2)]
    return int(Decimal(m.group(1)) * mult)


def model(state_rows: list[dict], obs_rows: list[dict], threshold: int) -> dict:
    """Plain sequential model: validate, sort per url, apply the rules row by row."""
    state = {r["url"]: dict(r, keywords=list(r["keywords"] or [])) for r in state_rows}
    valid = []
    for o in obs_rows:
        view = _si(o["view_text"])
        if o["url"] is None or o["checked_at"] is None or o["status"] not in ("CHANGED", "FAILED", "BANNED"):
            continue
        if o["status"] == "CHANGED" and (
            o["post_id"] is None or view is None or o["comment_count"] is None
            or o["created_at"] is None or o["keyword"] is None
        ):
            continue
        valid.append(dict(o, view=view))

    def key(o):
        keys = (o["checked_at"], o["view"], o["comment_count"], o["keyword"], o["status"], o["post_id"], o["created_at"])
        return tuple((v is not None, v) for v in keys)

    new_urls = []
    for o in sorted(valid, key=lambda o: (o["url"], key(o))):
        s = state.get(o["url"])
        kw = o["keyword"]
        if s is None:
            if None in (o["post_id"], o["view"], o["comment_count"], o["created_at"], kw):
                continue
            state[o["url"]] = {
                "id": None, "url": o["url"], "post_id": o["post_id"], "status": o["status"],
                "comment_count": o["comment_count"], "view": o["view"], "created_at": o["created_at"],
                "checked_at": o["checked_at"], "keywords": [kw] if kw else [],
            }
            new_urls.append(o["url"])
        elif s["status"] in ("FAILED", "BANNED"):
            if o["status"] in ("FAILED", "BANNED"):
                s["status"], s["checked_at"] = o["status"], o["checked_at"]
        elif o["view"] is not None and o["comment_count"] is not None:
            new_kw = bool(kw) and kw not in s["keywords"]
            if o["view"] - s["view"] > threshold or o["comment_count"] > s["comment_count"] or new_kw:
                s.update(status=o["status"], view=o["view"], comment_count=o["comment_count"],
                         created_at=o["created_at"], checked_at=o["checked_at"])
                if new_kw:
                    s["keywords"].append(kw)
    top = max([r["id"] for r in state_rows] or [0])
    for i, url in enumerate(sorted(new_urls), start=1):
        state[url]["id"] = top + i
    return state


def _compare(spark, state_rows, obs_rows):
    state = spark.createDataFrame(pd.DataFrame(state_rows, columns=SCHEMAS["tracker_state"].names), SCHEMAS["tracker_state"])
    obs = spark.createDataFrame(pd.DataFrame(obs_rows, columns=SCHEMAS["forum_observations"].names), SCHEMAS["forum_observations"])
    got = {r["url"]: r.asDict() for r in track_changes(state, obs, THRESHOLD).collect()}
    want = model(state_rows, obs_rows, THRESHOLD)
    assert set(got) == set(want)
    for url, w in want.items():
        g = got[url]
        for k in ("id", "post_id", "status", "comment_count", "view", "created_at", "checked_at", "keywords"):
            assert g[k] == w[k], (url, k, g[k], w[k])


def _obs(url, minute, view_text, cc, kw, status="CHANGED", post_id="1"):
    return {
        "url": url, "post_id": post_id, "status": status, "view_text": view_text, "comment_count": cc,
        "created_at": T0, "checked_at": T0 + dt.timedelta(minutes=minute), "keyword": kw,
    }


def test_edge_cases(spark):
    # Made-up state and observations covering each rule.
    state = [
        {"id": 5, "url": "A", "post_id": "1", "status": "UNCHANGED", "comment_count": 1, "view": 100,
         "created_at": T0, "checked_at": T0, "keywords": ["k1"]},
        {"id": 9, "url": "B", "post_id": "2", "status": "BANNED", "comment_count": 0, "view": 50,
         "created_at": T0, "checked_at": T0, "keywords": []},
    ]
    obs = [
        _obs("A", 1, "200", 1, "k1"),          # rise equal to the threshold: skipped
        _obs("A", 2, "250", 1, "k1"),          # rise above: accepted
        _obs("A", 3, "300", 1, "k1"),          # small rise from the accepted baseline: skipped
        _obs("A", 4, "361", 1, "k1"),          # small rises add up past the baseline: accepted
        _obs("A", 5, "300", 2, "k1"),          # views fall but comments rise: accepted
        _obs("A", 6, "300", 2, ""),            # empty keyword: nothing new
        _obs("A", 7, "0.3 k", 2, "k2"),        # new keyword: accepted and appended
        _obs("A", 8, "300", 2, "k2"),          # repeated keyword: skipped
        _obs("A", 8, "300", 2, "k2"),          # exact repeat
        _obs("A", 9, "-", 2, "k3"),            # bad view: rejected by validation
        _obs("B", 1, "9 k", 5, "k1"),          # stored BANNED: a CHANGED row does not apply
        _obs("B", 2, None, None, None, "FAILED"),  # FAILED applies: status and time only
        _obs("C", 1, None, None, "k1", "FAILED"),  # unknown url without counts: not inserted
        _obs("C", 2, "10", 0, "", post_id="3"),    # inserted with no keywords
        _obs("D", 1, "10", 0, None, post_id="4"),  # missing keyword: rejected
        _obs("E", 1, "1.5 k", 2, "k9", "BANNED", post_id="5"),  # complete BANNED row inserts a BANNED url
        _obs("A", 10, "900", 2, "k4", "FAILED"),   # accepted FAILED row blocks A
        _obs("A", 11, "5000", 9, "k5"),            # blocked: a CHANGED row does not apply
        _obs("A", 12, None, None, None, "BANNED"),  # blocked: BANNED applies (status and time)
    ]
    _compare(spark, state, obs)


def test_matches_model_on_tables(spark, sf0001):
    state = read_table(spark, sf0001, "tracker_state").toPandas().to_dict("records")
    obs = read_table(spark, sf0001, "forum_observations").toPandas()
    obs = obs.astype(object).where(obs.notna(), None).to_dict("records")
    for r in state:
        r["keywords"] = list(r["keywords"]) if r["keywords"] is not None else None
        for k in ("created_at", "checked_at"):
            r[k] = r[k].to_pydatetime() if r[k] is not None else None
    for r in obs:
        for k in ("created_at", "checked_at"):
            r[k] = r[k].to_pydatetime() if r[k] is not None else None
        if r["comment_count"] is not None:
            r["comment_count"] = int(r["comment_count"])
    _compare(spark, state, obs)


def test_streamed_batches_equal_one_batch(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from corvid.streaming.jobs import track_changes_stream

    obs = read_table(spark, sf0001, "forum_observations")
    cut = obs.select(F.percentile_approx("checked_at", 0.5)).first()[0]
    folder = str(tmp_path / "obs")
    obs.filter(F.col("checked_at") < cut).coalesce(1).write.parquet(folder)
    out = str(tmp_path / "run")
    first = track_changes_stream(spark, sf0001, out, THRESHOLD, folder=folder)
    assert first.count() > 0
    # A second poll lands later: the restarted stream applies only the new file.
    obs.filter(~(F.col("checked_at") < cut)).coalesce(1).write.mode("append").parquet(folder)
    final = track_changes_stream(spark, sf0001, out, THRESHOLD, folder=folder)
    whole = track_changes(read_table(spark, sf0001, "tracker_state"), obs, THRESHOLD)
    # New urls keep the id of the call that first saw them, so only the other columns agree.
    others = [c for c in final.columns if c != "id"]
    assert sorted(map(tuple, final.select(*others).collect())) == sorted(map(tuple, whole.select(*others).collect()))
    assert final.select("id").distinct().count() == final.count()
    again = track_changes_stream(spark, sf0001, out, THRESHOLD, folder=folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def _random_case(seed: int):
    """Made-up state and observations for the test: random views, counts, statuses and gaps."""
    import random

    rnd = random.Random(seed)
    state = [
        {"id": 3, "url": "S1", "post_id": "1", "status": "UNCHANGED", "comment_count": 0, "view": 50,
         "created_at": T0, "checked_at": T0, "keywords": ["k1"]},
        {"id": 7, "url": "S2", "post_id": "2", "status": "CHANGED", "comment_count": 2, "view": 400,
         "created_at": T0, "checked_at": T0, "keywords": []},
    ]
    obs = []
    for url in ["S1", "S2", "N1", "N2"]:
        view = rnd.randint(0, 300)
        for i in range(60):
            view = max(0, view + rnd.randint(-40, 90))
            text = rnd.choice([str(view)] * 4 + [f"{view / 1000:.1f} k", "-"])
            status = rnd.choices(["CHANGED", "FAILED", "BANNED"], [8, 1, 1])[0]
            obs.append({
                "url": url, "post_id": None if rnd.random() < 0.1 else "9", "status": status,
                "view_text": text, "comment_count": None if rnd.random() < 0.15 else rnd.randint(0, 5),
                "created_at": None if rnd.random() < 0.1 else T0,
                "checked_at": T0 + dt.timedelta(minutes=i // rnd.choice([1, 1, 2])),
                "keyword": rnd.choice(["k1", "k2", "k3", "k4", "", "", None]),
            })
    return state, obs


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_random_sequences(spark, seed):
    state, obs = _random_case(seed)
    _compare(spark, state, obs)


def test_many_new_urls_get_distinct_ids(spark):
    # Made-up observations: one for each new url, with an extra column; one url ends in a failure without a post id.
    obs = spark.range(50_000).selectExpr(
        "concat('https://n/', id) url", "string(id) post_id", "'CHANGED' status", "'5' view_text", "1L comment_count",
        "timestamp_ntz'2025-01-01' created_at", "timestamp_ntz'2025-01-02' checked_at", "'k' keyword", "id extra",
    )
    failed = obs.limit(1).selectExpr(
        "url", "string(null) post_id", "'FAILED' status", "'7' view_text", "2L comment_count", "created_at",
        "timestamp_ntz'2025-01-03' checked_at", "keyword", "extra",
    )
    state = spark.createDataFrame([], STATE_SCHEMA)
    got = track_changes(state, obs.unionByName(failed), THRESHOLD)
    assert got.count() == got.select("id").distinct().count() == 50_000
    assert got.filter("post_id is null").count() == 0
