"""Change tracking: merge polled observations into the tracked-post state.

The upsert rule is a fold over each url's observations in order (the baseline
is the last *accepted* observation, so ``lag`` cannot express it):

1. Unknown url: insert it if post_id, view, comment_count, created_at and keyword
   are all present, with ``keywords = [keyword]`` (``[]`` for an empty keyword).
2. Stored status FAILED or BANNED: only a FAILED or BANNED observation applies,
   setting status and checked_at.
3. Otherwise skip observations lacking view or comment_count; update when views
   rose by more than the threshold, comments rose, or the keyword is non-empty and
   new: status, view, comment_count, created_at and checked_at are overwritten and
   the keyword appended if absent.
4. Skipped observations change nothing, not even checked_at.

Plan: state rows and valid observations are unioned, hash-partitioned by url and
sorted inside each task (state row first, then observations in order), and one
``mapInPandas`` pass streams through each task's rows carrying only the current
url's state, so memory stays constant however many observations a url has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.quality import validate_observations
from corvid.operators.sequence import assign_ids
from corvid.session import checkpoint_root, ship_package

BLOCKED = {"FAILED", "BANNED"}

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("post_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("comment_count", T.LongType()), T.StructField("view", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("checked_at", T.TimestampNTZType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])
# The fold also returns the time of the last observation it considered per url,
# which a stream uses to ignore observations that arrive late.
FOLD_SCHEMA = T.StructType([*STATE_SCHEMA.fields, T.StructField("last_seen", T.TimestampNTZType())])

# Observation order per url: the rule's keys (NULLs first), then tie-breakers that
# make the order total for rows that differ elsewhere.
ORDER = ["checked_at", "view", "comment_count", "keyword", "status", "post_id", "created_at"]


def is_missing(v) -> bool:
    return v is None or (not isinstance(v, (list, str)) and pd.isna(v))


def apply_observation(st: dict | None, ob: dict, threshold: int) -> dict | None:
    """One step of the fold on plain dicts; returns the new state (or the same object)."""
    kw = None if is_missing(ob["keyword"]) else ob["keyword"]
    if st is None:
        if any(is_missing(ob[k]) for k in ("post_id", "view", "comment_count", "created_at")) or kw is None:
            return None
        return {
            "id": None, "url": ob["url"], "post_id": ob["post_id"], "status": ob["status"],
            "comment_count": int(ob["comment_count"]), "view": int(ob["view"]),
            "created_at": ob["created_at"], "checked_at": ob["checked_at"],
            "keywords": [kw] if kw != "" else [],
        }
    if st["status"] in BLOCKED:
        if ob["status"] in BLOCKED:
            st["status"], st["checked_at"] = ob["status"], ob["checked_at"]
        return st
    if is_missing(ob["view"]) or is_missing(ob["comment_count"]):
        return st
    view, cc = int(ob["view"]), int(ob["comment_count"])
    new_kw = kw is not None and kw != "" and kw not in st["keywords"]
    rose = (not is_missing(st["view"]) and view - int(st["view"]) > threshold) or (
        not is_missing(st["comment_count"]) and cc > int(st["comment_count"])
    )
    if rose or new_kw:
        st["status"], st["view"], st["comment_count"] = ob["status"], view, cc
        st["created_at"], st["checked_at"] = ob["created_at"], ob["checked_at"]
        if new_kw:
            st["keywords"] = [*st["keywords"], kw]
    return st


def _ts(v):
    return None if v is None or is_missing(v) else pd.Timestamp(v)


def _column(pdf: pd.DataFrame, name: str) -> list:
    """A column as a Python list with None for missing values (vectorised)."""
    col = pdf[name]
    return col.astype(object).where(col.notna(), None).tolist()


def _fold(threshold: int):
    """The fold as a tight loop over plain column lists (no per-row dicts or pandas calls).

    It implements exactly the rules of ``apply_observation``; times are compared as
    integer nanoseconds and only the rows that change a state are materialised.
    """
    names = FOLD_SCHEMA.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        url = None
        st = None  # [id, post_id, status, comment_count, view, created_at, checked_at, keywords]
        kwset: set = set()
        before = seen = None  # integer nanoseconds
        seen_ts = None

        def emit(out):
            if st is not None:
                out.append({
                    "id": st[0], "url": url, "post_id": st[1], "status": st[2], "comment_count": st[3],
                    "view": st[4], "created_at": _ts(st[5]), "checked_at": _ts(st[6]), "keywords": st[7],
                    "last_seen": seen_ts,
                })

        for pdf in batches:
            out: list = []
            n = len(pdf)
            urls, kinds = pdf["url"].tolist(), pdf["_kind"].tolist()
            views, ccs = _column(pdf, "view"), _column(pdf, "comment_count")
            kws, statuses, post_ids = _column(pdf, "keyword"), pdf["status"].tolist(), _column(pdf, "post_id")
            created = pdf["created_at"].to_numpy()
            checked = pdf["checked_at"].to_numpy()
            checked_ns = checked.astype("datetime64[ns]").view("i8").tolist()
            for i in range(n):
                if urls[i] != url:
                    emit(out)
                    url, st, kwset, before, seen, seen_ts = urls[i], None, set(), None, None, None
                if kinds[i] == 0:
                    row = pdf.iloc[i]
                    kw_list = [] if row["keywords"] is None else list(row["keywords"])
                    st = [row["id"], row["post_id"], row["status"], row["comment_count"], row["view"],
                          row["created_at"], row["checked_at"], kw_list]
                    kwset = set(kw_list)
                    if not is_missing(row["last_seen"]):
                        seen_ts = row["last_seen"]
                        before = seen = pd.Timestamp(seen_ts).value
                    continue
                t = checked_ns[i]
                if before is not None and t <= before:
                    continue  # not later than what an earlier run already applied
                kw, view, cc, status = kws[i], views[i], ccs[i], statuses[i]
                if st is None:
                    if None not in (post_ids[i], view, cc, kw) and not is_missing(created[i]):
                        st = [None, post_ids[i], status, int(cc), int(view), created[i], checked[i],
                              [kw] if kw != "" else []]
                        kwset = set(st[7])
                elif st[2] in BLOCKED:
                    if status in BLOCKED:
                        st[2], st[6] = status, checked[i]
                elif view is not None and cc is not None:
                    new_kw = kw is not None and kw != "" and kw not in kwset
                    if new_kw or (st[4] is not None and view - st[4] > threshold) or (
                        st[3] is not None and cc > st[3]
                    ):
                        st[2], st[3], st[4], st[5], st[6] = status, int(cc), int(view), created[i], checked[i]
                        if new_kw:
                            st[7] = [*st[7], kw]
                            kwset.add(kw)
                if seen is None or t > seen:
                    seen, seen_ts = t, checked[i]
            yield pd.DataFrame(out, columns=names)
        out = []
        emit(out)
        if out:
            yield pd.DataFrame(out, columns=names)

    return run


def track_changes(
    state: DataFrame,
    observations: DataFrame,
    threshold: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """The next state snapshot: one row per url, existing ids kept, new ids above the maximum.

    ``observations`` are raw rows: they are validated here and only rows without
    a reason are applied. The sorted rows of a url stream through its task in constant
    memory, however many there are.
    """
    spark = state.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = validate_observations(observations).filter(F.col("reason").isNull())
    obs = valid.select(
        F.lit(1).alias("_kind"), "url", "post_id", "status", "view", "comment_count", "created_at",
        "checked_at", "keyword",
    )
    st = state.select(
        F.lit(0).alias("_kind"), "url", "post_id", "status", "view", "comment_count", "created_at",
        "checked_at", F.lit(None).cast("string").alias("keyword"), "id", "keywords",
        F.lit(None).cast("timestamp_ntz").alias("last_seen"),
    )
    both = st.unionByName(obs, allowMissingColumns=True)
    ordered = both.repartition(n, "url").sortWithinPartitions("url", "_kind", *ORDER)
    # The fold feeds two branches (kept ids, new ids); checkpointing runs it once.
    folded = ordered.mapInPandas(_fold(threshold), FOLD_SCHEMA).checkpoint()
    max_id = state.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    kept = folded.filter(F.col("id").isNotNull())
    new = assign_ids(folded.filter(F.col("id").isNull()).drop("id"), ["url"], max_id + 1)
    cols = STATE_SCHEMA.names
    return kept.select(*cols).unionByName(new.select(*cols))
