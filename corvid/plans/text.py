"""Term-frequency jobs over labelled short posts and sentiment-scored comment threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.columns import parse_post_date
from corvid.operators import text as tx
from corvid.operators.quality import check_unique
from corvid.plans.common import load
from corvid.session import run_dir, ship_package
from corvid.sources.files import scan_text
from corvid.sources.sinks import sink_parquet

# Comments with this marker are left out of the polarity counts.
EXCLUDED_MARKER = "찜"
POSITIVE_AT, NEGATIVE_AT = 0.4, -0.6
# Stop words removed from every title's comments before polarity counts.
THREAD_STOP_WORDS = [
    "너무", "진짜", "그냥", "좀", "더", "이건", "이게", "ㅋㅋ", "근데", "아니", "왜", "이거", "걍", "이제", "한", "것",
]


#: Characters with the Unicode property White_Space, and the four separators U+001C to U+001F.
WHITE_SPACE = r"[\u0009-\u000D\u001C-\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def tweet_word_count(spark: SparkSession, root: str) -> DataFrame:
    return tx.word_count(load(spark, root, "tweets"), "text")


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words of the document corpus with their counts, exported as tab-separated lines and read back.

    A word holds no white space, so a line needs no quoting.
    """
    words = F.explode(F.split(F.col("text"), WHITE_SPACE))
    counts = tx.count_terms(load(spark, root, "documents").select(words.alias("word")).filter("word <> ''"), [])
    path = f"{run_dir(spark, 'document_word_count')}/counts"
    counts.select(F.concat_ws("\t", "word", "n")).write.text(path)
    line = F.split("value", "\t")
    return scan_text(spark, path).select(line[0].alias("word"), line[1].cast("bigint").alias("n"))


def thread_top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most common Unicode word tokens over every comment text."""
    threads = load(spark, root, "scored_threads")
    texts = threads.select(F.explode("comments").alias("c")).select(F.col("c.text").alias("text")).filter(
        F.col("text").isNotNull()
    )
    counts = tx.count_terms(tx.explode_tokens(texts, tx.regex_tokens("text", tx.UNICODE_WORD), [], "token"), [], "token")
    return tx.top_terms(counts, [], k, "token").select("rank", "token", "n")


def tweet_top_terms_by_class(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """Per target, the k most frequent lower-cased word tokens of length >= 3 without apostrophes."""
    tweets = load(spark, root, "tweets")
    toks = tx.explode_tokens(
        tweets, tx.regex_tokens(F.lower("text"), tx.WORD_WITH_APOSTROPHE), ["target"], "token"
    ).filter((F.length("token") >= 3) & ~F.col("token").contains("'"))
    ranked = tx.top_terms(tx.count_terms(toks, ["target"], "token"), ["target"], k, "token")
    return ranked.select("target", "rank", "token", "n")


def tweet_normalized_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lemmatised, stemmed tokens without stop words, one row per kept token of each post."""
    ship_package(spark)
    tweets, lemmas = load(spark, root, "tweets", "verb_lemmas")
    return tx.normalize_tokens(tweets, "text", ["id", "target"], lemmas=lemmas)


def tweet_normalized_top_terms(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """Per target, the k most frequent normalised tokens (ties by token), rank 1..k."""
    tokens = tweet_normalized_tokens(spark, root)
    counts = tx.count_terms(tokens, ["target"], "token")
    return tx.top_terms(counts, ["target"], k, "token").select("target", "rank", "token", "n")


def tweet_corpus_difference(spark: SparkSession, root: str) -> DataFrame:
    """Words of positive posts that never occur in negative posts, with their counts.

    Positive words are counted first, so the anti join sees one row per word.
    """
    tweets = load(spark, root, "tweets")
    words = tx.explode_tokens(tweets, tx.whitespace_tokens("text"), ["target"])
    positive = tx.count_terms(words.filter(F.col("target") == 4), [])
    negative = words.filter(F.col("target") == 0)
    return tx.remove_corpus_words(positive, negative).select("word", "n")


def thread_polarity_terms(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of clearly positive and negative comments per title, after stop words.

    The per-title list is the union of ``stopwords`` over all rows of the title.
    """
    threads = load(spark, root, "scored_threads")
    c = threads.select("title", F.explode("comments").alias("c")).select(
        "title", F.col("c.text").alias("text"), F.col("c.sentiment_score").alias("score")
    )
    c = c.filter(F.col("text").isNotNull() & F.col("score").isNotNull() & ~F.col("text").contains(EXCLUDED_MARKER))
    side = F.when(F.col("score") >= POSITIVE_AT, "positive").when(F.col("score") <= NEGATIVE_AT, "negative")
    c = c.withColumn("side", side).filter(F.col("side").isNotNull())
    words = tx.explode_tokens(c, F.split(F.col("text"), r"\s+"), ["title", "side"]).filter(F.col("word") != "")
    counts = tx.count_terms(tx.remove_stopwords(words, THREAD_STOP_WORDS), ["title", "side"])
    # Counted first, so the anti join sees one row per (title, side, word), not every token.
    title_stops = threads.select("title", F.explode("stopwords").alias("word"))
    return tx.remove_group_stopwords(counts, title_stops, "title").select("title", "side", "word", "n")


def tweet_daily_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per local date (as written in the text) and target; bad dates give NULL."""
    tweets = load(spark, root, "tweets")
    day = F.to_date(parse_post_date("date"))
    return tweets.groupBy(day.alias("day"), "target").agg(F.count_distinct("id").alias("posts"))


def tweet_unique_ids(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first row per id (by parsed date, NULL last, then target, user, text); reject the rest.

    The kept set is written as a side output; the rejected rows are returned.
    """
    tweets = load(spark, root, "tweets")
    ts = parse_post_date("date")
    order = [ts.isNull(), ts, F.col("target"), F.col("user"), F.col("text")]
    kept, rejected = check_unique(tweets, "id", order)
    sink_parquet(kept, f"{run_dir(spark, 'tweet_unique_ids')}/kept")
    return rejected


# Reference SQL (DuckDB).
TWEET_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS word FROM tweets)
WHERE word <> '' GROUP BY word
"""

THREAD_TOP_TERMS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(c.text, '[\p{L}\p{N}_]+')) AS token
           FROM (SELECT unnest(comments) AS c FROM scored_threads) WHERE c.text IS NOT NULL),
n AS (SELECT token, count(*) AS n FROM t GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM n ORDER BY n DESC, token LIMIT 100
"""

TWEET_TOP_TERMS_BY_CLASS_SQL = r"""
WITH t AS (SELECT target, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}'']+')) AS token FROM tweets),
n AS (SELECT target, token, count(*) AS n FROM t WHERE length(token) >= 3 AND token NOT LIKE '%''%'
      GROUP BY target, token),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY target ORDER BY n DESC, token) AS INTEGER) AS rank FROM n)
SELECT target, rank, token, n FROM r WHERE rank <= 200
"""

TWEET_CORPUS_DIFFERENCE_SQL = r"""
WITH w AS (SELECT target, unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS word FROM tweets)
SELECT word, count(*) AS n FROM w
WHERE target = 4 AND word <> '' AND word NOT IN (SELECT word FROM w WHERE target = 0 AND word <> '')
GROUP BY word
"""

THREAD_POLARITY_TERMS_SQL = r"""
WITH c AS (SELECT title, unnest(comments) AS c FROM scored_threads),
s AS (SELECT title, c.text AS text,
             CASE WHEN c.sentiment_score >= 0.4 THEN 'positive' WHEN c.sentiment_score <= -0.6 THEN 'negative' END AS side
      FROM c WHERE c.text IS NOT NULL AND c.sentiment_score IS NOT NULL AND NOT contains(c.text, '찜')),
w AS (SELECT title, side, unnest(regexp_split_to_array(text, '\s+')) AS word FROM s WHERE side IS NOT NULL),
ts AS (SELECT DISTINCT title, unnest(stopwords) AS word FROM scored_threads)
SELECT title, side, word, count(*) AS n FROM w
WHERE word <> '' AND word NOT IN ('너무', '진짜', '그냥', '좀', '더', '이건', '이게', 'ㅋㅋ', '근데', '아니', '왜', '이거', '걍', '이제', '한', '것')
  AND NOT EXISTS (SELECT 1 FROM ts WHERE ts.title = w.title AND ts.word = w.word)
GROUP BY title, side, word
"""

_TWEET_TS_SQL = r"""
CASE WHEN regexp_full_match(date, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [A-Z]{2,5} \d{4}')
     THEN try_strptime(substr(date, 5, 15) || ' ' || substr(date, length(date) - 3, 4), '%b %d %H:%M:%S %Y') END
"""

TWEET_DAILY_CLASS_COUNTS_SQL = f"""
SELECT CAST({_TWEET_TS_SQL} AS DATE) AS day, target, count(DISTINCT id) AS posts FROM tweets GROUP BY 1, 2
"""

TWEET_UNIQUE_IDS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TWEET_TS_SQL} NULLS LAST, target, "user", text,
                               date, flag) AS rn
  FROM tweets)
SELECT target, id, date, flag, "user", text FROM r WHERE rn > 1
"""
