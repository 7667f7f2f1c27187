"""Jobs over fetched pages: forum posts, comments, links, reviews, GDP tables, snapshots.

Page parsing runs once per page on the executors (``mapInPandas``); everything
else (typing, defaults, joins to the tracker, latest-fetch choice) is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.columns import (
    extract_timestamp,
    parse_si_count,
    plain_int,
    rescale_round,
    strip_footnotes,
    try_cast,
)
from corvid.operators.html import extract_listing, extract_posts, extract_reviews, extract_tables
from corvid.operators.nearest import nearest_names
from corvid.operators.sequence import carry_last
from corvid.operators import text as tx
from corvid.operators.text import inflected_term_count, lexicon_term_count
from corvid.operators.windows import first_n_mean, latest_per_key
from corvid.plans.common import load
from corvid.session import checkpoint_root, run_dir, ship_package
from corvid.sources.sinks import export_csv, sink_json, sink_parquet

# Page layouts of the monitored sites.
FORUM_ROOT = "https://forum.example.net"
POST_URL = r"^https://forum\.example\.net/service/board/park/([0-9]+)$"
REVIEW_URL = r"^https://reviews\.example\.com/teacher/([0-9]+)\?page=([0-9]+)$"
GDP_URL = "https://wiki.example.org/wiki/List_of_countries_by_GDP_(nominal)"
REGION_URL = "https://wiki.example.org/wiki/List_of_countries_and_territories_by_the_United_Nations_geoscheme"
WORLD_ROW = "World"
#: Korean particles that may follow a noun without a space.
PARTICLES = "이 가 은 는 을 를 의 에 에서 에게 와 과 도 만 로 으로 까지 부터 보다 에서는 에도".split()


def good_fetch() -> F.Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def post_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches of forum post pages, with the post id taken from the url."""
    return pages.filter(good_fetch() & F.col("url").rlike(POST_URL)).withColumn(
        "post_id", F.regexp_extract("url", POST_URL, 1)
    )


def parsed_posts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Post pages with their parsed fields (one Python pass per page)."""
    ship_package(spark)
    return extract_posts(post_pages(pages), ["page_id", "url", "post_id", "fetched_at"])


def _count(text_col: str, absent_default: int | None = 0) -> F.Column:
    c = F.col(text_col)
    return F.when(c.isNull(), F.lit(absent_default).cast("bigint")).otherwise(plain_int(c))


def post_details(parsed: DataFrame, state: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed post rows: the page's view count, else the tracker's, else NULL; likes and
    comment count 0 when the element is absent."""
    tracked_views = state.select(F.col("url").alias("_turl"), F.col("view").alias("_tview"))
    return parsed.join(tracked_views, F.col("url") == F.col("_turl"), "left").select(
        "page_id", "url", "post_id", "fetched_at", "title", "content",
        F.coalesce(plain_int("view_text"), F.col("_tview")).alias("view"),
        _count("like_text").alias("like"),
        _count("reply_text").alias("comment_count"), *extra,
    )


def post_comments(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Visible comments in page order with their first timestamp and likes (0 if absent)."""
    c = parsed.select("page_id", "post_id", "fetched_at", *extra, F.explode("comments").alias("c"))
    return c.select(
        "page_id", "post_id", *extra, F.col("c.comment_no").alias("comment_no"), F.col("c.content").alias("content"),
        extract_timestamp(F.col("c.timestamp_text")).alias("created_at"),
        F.when(F.col("c.like_text").isNull(), F.lit(0).cast("bigint")).otherwise(plain_int(F.col("c.like_text"))).alias("like"),
        "fetched_at",
    )


def forum_post_details(spark: SparkSession, root: str) -> DataFrame:
    pages, state = load(spark, root, "fetched_pages", "tracker_state")
    return post_details(parsed_posts(spark, pages), state)


def forum_post_comments(spark: SparkSession, root: str) -> DataFrame:
    pages = load(spark, root, "fetched_pages")
    return post_comments(parsed_posts(spark, pages)).drop("fetched_at")


def forum_related_links(spark: SparkSession, root: str) -> DataFrame:
    """Related-post links in page order as absolute URLs (site-relative hrefs get the site root)."""
    parsed = parsed_posts(spark, load(spark, root, "fetched_pages"))
    links = parsed.select("page_id", F.explode("links").alias("l"))
    href = F.col("l.href")
    return links.select(
        "page_id", F.col("l.position").alias("position"), F.col("l.text").alias("text"),
        F.when(href.startswith("/"), F.concat(F.lit(FORUM_ROOT), href)).otherwise(href).alias("url"),
    )


def keyword_texts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Titles, bodies and comments of all post pages as ``text``, and the distinct tracked keywords."""
    pages, sets = load(spark, root, "fetched_pages", "keyword_sets")
    parsed = parsed_posts(spark, pages)
    own = F.concat(F.array("title", "content"), F.coalesce("comments.content", F.array().cast("array<string>")))
    texts = parsed.select(F.explode(own).alias("text")).filter(F.col("text").isNotNull())
    lexicon = sets.select(F.explode("keywords").alias("keyword")).select(F.trim("keyword").alias("keyword"))
    return texts, lexicon.filter(F.col("keyword").isNotNull()).distinct()


def keyword_mentions(spark: SparkSession, root: str) -> DataFrame:
    """How often each tracked keyword appears as a token in post titles, bodies and comments."""
    texts, lexicon = keyword_texts(spark, root)
    return lexicon_term_count(texts, "text", lexicon)


def keyword_inflected_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each tracked keyword, also where a Korean particle follows or keywords are joined."""
    texts, lexicon = keyword_texts(spark, root)
    return inflected_term_count(texts, "text", lexicon, PARTICLES)


def review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Non-pinned reviews per (teacher, no) from the latest fetch holding them, with the
    subject name from the latest page-1 fetch of the teacher."""
    ship_package(spark)
    pages = load(spark, root, "fetched_pages")
    lists = pages.filter(good_fetch() & F.col("url").rlike(REVIEW_URL)).select(
        "page_id", "fetched_at", "html",
        F.regexp_extract("url", REVIEW_URL, 1).cast("bigint").alias("teacher_id"),
        F.regexp_extract("url", REVIEW_URL, 2).cast("int").alias("page_no"),
    )
    parsed = extract_reviews(lists, ["page_id", "fetched_at", "teacher_id", "page_no"])
    rows = parsed.select("teacher_id", "fetched_at", "page_id", F.explode("rows").alias("r")).select(
        "teacher_id", "fetched_at", "page_id",
        plain_int(F.trim(F.col("r.no_text"))).alias("no"),
        F.trim(F.col("r.text")).alias("text"),
        try_cast(F.trim(F.col("r.date_text")), "date").alias("review_date"),
    ).filter(F.col("no").isNotNull())
    latest = latest_per_key(rows, ["teacher_id", "no"], ["fetched_at", "page_id"], ["text", "review_date"])
    subjects = latest_per_key(
        parsed.filter(F.col("page_no") == 1).withColumn("subject", F.trim("subject")),
        ["teacher_id"], ["fetched_at", "page_id"], ["subject"],
    )
    return latest.join(subjects, "teacher_id", "left").select("teacher_id", "no", "subject", "text", "review_date")


def review_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviews as Parquet, export that table as CSV with a header, and return what the export holds."""
    out = run_dir(spark, "review_csv_export")
    reviews = review_rows(spark, root).select(
        "teacher_id", F.col("subject").alias("teacher_name"), "no", "text", F.col("review_date").alias("date")
    )
    return export_csv(sink_parquet(reviews, f"{out}/parquet"), f"{out}/csv")


def listing_observations(spark: SparkSession, pages: DataFrame, days: int = 14) -> DataFrame:
    """Search-listing pages to observations: url, post id, created time, views, comment count.

    The keyword is the page url's ``q`` parameter; the poll time is the fetch time;
    a missing comment count is 0 and views accept the ``k``/``M``/``G`` suffixes. Posts
    that were over ``days`` old when the page was fetched are left out.
    """
    ship_package(spark)
    items = extract_listing(pages.filter(good_fetch()), ["page_id", "url", "fetched_at"])
    href = F.col("href")
    recent = extract_timestamp("time_text") >= F.col("fetched_at") - F.make_interval(days=F.lit(days))
    return items.filter(F.coalesce(recent, F.lit(True))).select(
        F.when(href.startswith("/"), F.concat(F.lit(FORUM_ROOT), href)).otherwise(href).alias("url"),
        "post_id",
        F.lit("CHANGED").alias("status"),
        "view_text",
        F.when(F.col("reply_text").isNull(), F.lit(0).cast("bigint")).otherwise(plain_int(F.trim("reply_text")))
        .alias("comment_count"),
        extract_timestamp("time_text").alias("created_at"),
        F.col("fetched_at").alias("checked_at"),
        F.url_decode(F.regexp_extract(F.col("url"), r"[?&]q=([^&]*)", 1)).alias("keyword"),
        parse_si_count("view_text").alias("view"),
    )


def forum_listing_extract(spark: SparkSession, root: str) -> DataFrame:
    """Observations from the stored search-listing pages."""
    return listing_observations(spark, load(spark, root, "listing_pages"))


def review_top_terms(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Per teacher, the k most frequent whitespace words of their reviews (ties by word)."""
    reviews = review_rows(spark, root).filter(F.col("text").isNotNull())
    words = tx.explode_tokens(reviews, tx.whitespace_tokens("text"), ["teacher_id", "subject"])
    counts = tx.count_terms(words, ["teacher_id", "subject"])
    return tx.top_terms(counts, ["teacher_id"], k).select("teacher_id", "subject", "rank", "word", "n")


# --- GDP and region tables ------------------------------------------------------


def _latest_good(pages: DataFrame, url: str) -> DataFrame:
    cands = pages.filter(good_fetch() & (F.col("url") == url))
    latest = latest_per_key(cands.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"], ["page_id"])
    return cands.join(latest.select("page_id"), "page_id", "left_semi")


def _amount(c: str) -> F.Column:
    """Millions with thousands commas to billions, rounded half up to 2 places."""
    return rescale_round(F.regexp_replace(F.col(c), ",", ""), 1000, 2)


def gdp_rows(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Cleaned country rows of the latest GDP page: header rows and the World row skipped."""
    ship_package(spark)
    rows = extract_tables(_latest_good(pages, GDP_URL), ["page_id"], "wikitable").filter(F.col("row_no") > 2)
    cell = [strip_footnotes(F.try_element_at("cells", F.lit(i + 1))) for i in range(7)]
    body = rows.select("page_id", F.col("row_no").alias("_pos"), *[c.alias(f"c{i}") for i, c in enumerate(cell)])
    body = body.filter(~F.col("c0").eqNullSafe(WORLD_ROW))
    w = Window.partitionBy("page_id").orderBy("_pos")
    pairs = []
    for suffix, (a, y) in zip("abc", [("c1", "c2"), ("c3", "c4"), ("c5", "c6")]):
        amount, year = _amount(a), try_cast(y, "int")
        # A dash spanning both cells, or either cell unparseable, leaves the pair empty.
        both = amount.isNotNull() & year.isNotNull()
        pairs += [F.when(both, amount).alias(f"gdp_{suffix}"), F.when(both, year).alias(f"year_{suffix}")]
    return body.select(F.row_number().over(w).alias("row_no"), F.col("c0").alias("country"), *pairs)


def region_rows(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Cleaned rows of the latest region page's first table, header skipped."""
    ship_package(spark)
    rows = extract_tables(_latest_good(pages, REGION_URL), ["page_id"], None).filter(F.col("row_no") > 1)
    return rows.select(
        F.col("row_no"), strip_footnotes(F.try_element_at("cells", F.lit(1))).alias("name"),
        strip_footnotes(F.try_element_at("cells", F.lit(4))).alias("continent"),
    )


def gdp_table(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """GDP rows with each country's continent (first matching region row; exact name match)."""
    regions = region_rows(spark, pages)
    first = regions.groupBy("name").agg(F.min_by("continent", "row_no").alias("continent"))
    return gdp_rows(spark, pages).join(first, F.col("country") == F.col("name"), "left").drop("name")


def indicator_etl_html(spark: SparkSession, root: str) -> DataFrame:
    """The clean per-country GDP table (billions, 2 dp) with continents, written as JSON records."""
    pages = load(spark, root, "fetched_pages")
    table = gdp_table(spark, pages).select(
        "row_no", "country", "gdp_a", "year_a", "gdp_b", "year_b", "gdp_c", "year_c", "continent"
    )
    return sink_json(table, f"{run_dir(spark, 'indicator_etl_html')}/gdp")


def gdp_first_n_mean(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per continent, the mean GDP of exactly the first n countries in page order."""
    table = gdp_table(spark, load(spark, root, "fetched_pages"))
    return first_n_mean(table, "continent", "gdp_a", ["row_no"], n).withColumnRenamed("mean_value", "mean_gdp")


def country_name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Names present in only one of the GDP and region tables (exact, case-sensitive)."""
    pages = load(spark, root, "fetched_pages")
    g = gdp_rows(spark, pages).select(F.col("country").alias("g")).distinct()
    r = region_rows(spark, pages).select(F.col("name").alias("r")).distinct()
    both = g.join(r, F.col("g") == F.col("r"), "full")
    return both.filter(F.col("g").isNull() | F.col("r").isNull()).select(
        F.coalesce("g", "r").alias("name"),
        F.when(F.col("r").isNull(), "gdp_only").otherwise("region_only").alias("side"),
    )


def country_name_counterparts(spark: SparkSession, root: str) -> DataFrame:
    """Each unmatched country name with the most similar unmatched name of the other table."""
    checkpoint_root(spark)
    return nearest_names(country_name_reconciliation(spark, root).checkpoint())


# --- snapshots and write-back ---------------------------------------------------


def resolve_snapshots(pages: DataFrame) -> DataFrame:
    """Each fetch's effective body: fresh on 200, the latest earlier good body on 304, else ''.

    The "latest earlier good fetch" is carried per url in hour buckets, so a url
    fetched very often is spread over many tasks; only page ids are carried, and
    the bodies are joined back once.
    """
    hour = F.datediff(F.to_date("fetched_at"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("fetched_at")
    marked = pages.select(
        "page_id", "url", "fetched_at", "http_status",
        F.when(good_fetch(), F.col("page_id")).alias("_good_id"),
    )
    carried = carry_last(marked, ["url"], ["fetched_at", "page_id"], F.col("_good_id"), hour, "_saved_id")
    src = F.when(F.col("_good_id").isNotNull(), F.col("page_id")).when(F.col("http_status") == 304, F.col("_saved_id"))
    bodies = pages.filter(good_fetch()).select(F.col("page_id").alias("_src"), F.col("html").alias("_body"))
    out = carried.withColumn("_src_id", src).join(bodies, F.col("_src_id") == F.col("_src"), "left")
    source = (
        F.when(F.col("_good_id").isNotNull(), "fresh")
        .when((F.col("http_status") == 304) & F.col("_body").isNotNull(), "saved")
        .otherwise("none")
    )
    return out.select(
        "page_id", "url", "fetched_at", "http_status",
        F.coalesce(F.col("_body"), F.lit("")).alias("body"), source.alias("source"),
    )


def resolve_page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Effective bodies for every fetch; the latest fresh body per url is saved as its snapshot."""
    pages = load(spark, root, "fetched_pages")
    latest = latest_per_key(
        pages.filter(good_fetch()), ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at", "html"]
    )
    sink_parquet(latest, f"{run_dir(spark, 'resolve_page_snapshots')}/latest_snapshot")
    return resolve_snapshots(pages)


def apply_fetches(
    spark: SparkSession, state: DataFrame, pages: DataFrame, parsed_pages: DataFrame | None = None,
) -> DataFrame:
    """Write back each tracked url's latest detail fetch.

    Good page: status UNCHANGED, checked_at = fetch time, view from the page when
    it is a plain integer (else stored), comment count from the page (0 when
    absent). Any other latest fetch: BANNED with the fetch time. No fetch: unchanged.
    ``parsed_pages`` (``page_id, view_text, reply_text``) may hold pages a caller has
    already parsed; only good latest fetches missing from it are parsed here.
    """
    fetches = pages.select("url", "page_id", "fetched_at", "http_status", F.col("html").isNotNull().alias("_has_html"))
    fetches = fetches.join(state.select("url"), "url", "left_semi")
    latest = latest_per_key(fetches, ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at", "http_status", "_has_html"])
    good_ids = latest.filter((F.col("http_status") == 200) & F.col("_has_html")).select("page_id")
    cols = ["page_id", "view_text", "reply_text"]
    if parsed_pages is None:
        parsed = extract_posts(pages.join(good_ids, "page_id", "left_semi"), ["page_id"]).select(*cols)
    else:
        missing = good_ids.join(parsed_pages.select("page_id"), "page_id", "left_anti")
        rest = extract_posts(pages.join(missing, "page_id", "left_semi"), ["page_id"]).select(*cols)
        parsed = parsed_pages.select(*cols).unionByName(rest)
    last = latest.select(
        F.col("url").alias("_lurl"), F.col("page_id").alias("_lpid"), F.col("fetched_at").alias("_lat"),
        F.col("http_status").alias("_lst"), "_has_html",
    )
    j = state.join(last, F.col("url") == F.col("_lurl"), "left").join(
        parsed, F.col("_lpid") == F.col("page_id"), "left"
    )
    fetched = F.col("_lurl").isNotNull()
    good = fetched & (F.col("_lst") == 200) & F.col("_has_html")
    page_count = F.when(F.col("reply_text").isNull(), F.lit(0).cast("bigint")).otherwise(plain_int("reply_text"))
    return j.select(
        "id", "url", "post_id",
        F.when(good, F.lit("UNCHANGED")).when(fetched, F.lit("BANNED")).otherwise(F.col("status")).alias("status"),
        F.when(good, F.coalesce(page_count, F.col("comment_count"))).otherwise(F.col("comment_count")).alias("comment_count"),
        F.when(good, F.coalesce(plain_int("view_text"), F.col("view"))).otherwise(F.col("view")).alias("view"),
        "created_at",
        F.when(fetched, F.col("_lat")).otherwise(F.col("checked_at")).alias("checked_at"),
        "keywords",
    )


def forum_apply_fetches(spark: SparkSession, root: str) -> DataFrame:
    state, pages = load(spark, root, "tracker_state", "fetched_pages")
    return apply_fetches(spark, state, pages)


# Reference SQL (DuckDB) for the jobs that need no page parsing.
RESOLVE_PAGE_SNAPSHOTS_SQL = """
WITH p AS (
  SELECT *, (http_status = 200 AND html IS NOT NULL) AS good FROM fetched_pages),
s AS (
  SELECT p.*, (SELECT q.html FROM p q WHERE q.url = p.url AND q.good
                 AND (q.fetched_at < p.fetched_at OR (q.fetched_at = p.fetched_at AND q.page_id < p.page_id))
               ORDER BY q.fetched_at DESC, q.page_id DESC LIMIT 1) AS saved
  FROM p)
SELECT page_id, url, fetched_at, http_status,
       CASE WHEN good THEN html WHEN http_status = 304 THEN coalesce(saved, '') ELSE '' END AS body,
       CASE WHEN good THEN 'fresh' WHEN http_status = 304 AND saved IS NOT NULL THEN 'saved' ELSE 'none' END AS source
FROM s
"""
