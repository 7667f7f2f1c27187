"""Term-frequency operators: tokenising, stop words, per-class top terms, lexicon counts.

Tokens are produced with built-in split / regexp_extract_all and exploded, so
counting is an ordinary partial-then-final hash aggregate. Stop-word lists that
are data (another corpus, per-title lists) are applied with anti joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.operators.porter import stem
from corvid.operators.windows import top_k_per_group
from corvid.session import ship_package

# Whitespace for plain word counts: space, tab, newline and carriage return.
WHITESPACE = r"[ \t\n\r]+"
# Unicode word tokens: letters, digits and underscore.
UNICODE_WORD = r"[\p{L}\p{N}_]+"
# Lower-cased letter/digit/apostrophe runs used for per-class term counts.
WORD_WITH_APOSTROPHE = r"[\p{L}\p{N}']+"
# Characters kept for lexicon matching: Hangul syllables, ASCII letters and digits.
NOT_LEXICON_CHAR = r"[^\x{AC00}-\x{D7A3}A-Za-z0-9]"

# English stop words of the NLTK corpus, plus "get", "day" and "http" added for posts.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've", "you'll",
    "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "she's",
    "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "that'll", "these", "those", "am",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during",
    "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only",
    "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't",
    "should", "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't",
    "couldn", "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn",
    "needn't", "shan", "shan't", "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won",
    "won't", "wouldn", "wouldn't",
    "get", "day", "http",
]


def whitespace_tokens(text: Column | str) -> Column:
    """Tokens split on runs of whitespace, kept exactly (case, punctuation, entities)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, WHITESPACE), lambda t: t != "")


def regex_tokens(text: Column | str, pattern: str) -> Column:
    """Every match of ``pattern`` as an array of tokens."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str], name: str = "word") -> DataFrame:
    return df.select(*keep, F.explode(tokens).alias(name))


def count_terms(tokens: DataFrame, keys: list[str], name: str = "word") -> DataFrame:
    """Occurrences per (keys..., token)."""
    return tokens.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Whitespace word counts over all texts; repeated rows count each time."""
    return count_terms(explode_tokens(df, whitespace_tokens(text), []), [])


def top_terms(counts: DataFrame, keys: list[str], k: int, name: str = "word") -> DataFrame:
    """The k most frequent terms per key (ties by term ascending) with rank 1..k."""
    if not keys:
        top = counts.orderBy(F.col("n").desc(), F.col(name).asc()).limit(k)
        # The window orders the k rows kept by the limit.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(name).asc())))
    return top_k_per_group(counts, keys, [F.col("n").desc(), F.col(name).asc()], k)


def remove_stopwords(tokens: DataFrame, stop_words: list[str], name: str = "word") -> DataFrame:
    """Drop a fixed list (``isin``; duplicates among the remaining tokens are kept)."""
    return tokens.filter(~F.col(name).isin(*stop_words))


def remove_corpus_words(tokens: DataFrame, corpus_tokens: DataFrame, name: str = "word") -> DataFrame:
    """Drop every token that occurs anywhere in another corpus (anti join on its vocabulary)."""
    vocab = corpus_tokens.select(name).distinct()
    return tokens.join(vocab, name, "left_anti")


def remove_group_stopwords(tokens: DataFrame, stops: DataFrame, group: str, name: str = "word") -> DataFrame:
    """Drop tokens listed for their group, e.g. per-title stop words (anti join on both)."""
    return tokens.join(stops.select(group, name).distinct(), [group, name], "left_anti")


def lexicon_tokens(text: str) -> Column:
    """What is left between blanks once all but Hangul, ASCII letters and digits is blanked."""
    return F.filter(F.split(F.regexp_replace(F.col(text), NOT_LEXICON_CHAR, " "), " "), lambda token: token != "")


def lexicon_term_count(texts: DataFrame, text: str, lexicon: DataFrame, name: str = "keyword") -> DataFrame:
    """Count tokens equal to a lexicon entry after blanking all but Hangul, ASCII letters and digits."""
    toks = explode_tokens(texts, lexicon_tokens(text), [], name)
    return toks.join(lexicon.select(name).distinct(), name, "inner").groupBy(name).agg(
        F.count(F.lit(1)).alias("n")
    )


def cut_token(size: int, spans: dict[int, list[int]], tails: set[int]) -> list[tuple[int, int]]:
    """Cut a token into words, with at most one ending after them; start and end of each word.

    ``spans`` has, for each start, the ends of the words that fit there, and ``tails`` the
    places from which the rest is an ending. The fewest words win, then the longest first
    one, then the longest second one. Without a cut that leaves nothing over, there are none.
    """
    fewest: dict[int, int] = {place: 0 for place in (*tails, size) if place}
    chosen: dict[int, int] = {}
    for start in sorted(spans, reverse=True):
        ends = [end for end in spans[start] if end in fewest]
        if ends and start not in fewest:
            chosen[start] = min(ends, key=lambda end: (fewest[end], -end))
            fewest[start] = fewest[chosen[start]] + 1
    words, at = [], 0
    while at in chosen:
        words.append((at, chosen[at]))
        at = chosen[at]
    return words


@F.udf(T.ArrayType(T.StringType()))
def _words_in(token, spans, endings):
    ends: dict[int, list[int]] = {}
    for start, size in spans:
        ends.setdefault(start, []).append(start + size)
    tails = {len(token) - len(ending) for ending in endings if token.endswith(ending)}
    return [token[start:end] for start, end in cut_token(len(token), ends, tails)]


def inflected_term_count(texts: DataFrame, text: str, lexicon: DataFrame, endings: list[str], name: str = "keyword") -> DataFrame:
    """Count lexicon entries within tokens: joined to each other, and with one of ``endings`` after them.

    Tokens are those of ``lexicon_term_count``. Each distinct token is looked at once. Its
    parts, no longer than the longest entry, are joined with the lexicon, so a lexicon may
    have any size; a token is then cut into the entries found (see ``cut_token``).
    """
    ship_package(texts.sparkSession)
    words = lexicon.select(name).filter(F.length(name) > 0).distinct()
    longest = words.agg(F.max(F.length(name))).first()[0]
    if longest is None:
        return words.withColumn("n", F.lit(0).cast("long"))
    tokens = count_terms(explode_tokens(texts, lexicon_tokens(text), []), []).withColumnRenamed("word", "token")
    start = F.explode(F.sequence(F.lit(0), F.length("token") - 1)).alias("start")
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("token") - F.col("start")))).alias("size")
    parts = tokens.select("token", "n", start).select("*", size).withColumn(name, F.substr("token", F.col("start") + 1, "size"))
    spans = parts.join(words, name).groupBy("token", "n").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    cut = spans.filter(F.array_min("spans.start") == 0).select("n", F.explode(_words_in("token", "spans", F.lit(endings))).alias(name))
    return cut.groupBy(name).agg(F.sum("n").alias("n"))


@F.pandas_udf(T.StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    """Arrow-batched Porter stemmer over a column of distinct words."""
    return words.map(stem)


def normalize_tokens(
    df: DataFrame,
    text: str,
    keep: list[str],
    stop_words: list[str] = ENGLISH_STOP_WORDS,
    lemmas: DataFrame | None = None,
) -> DataFrame:
    """Tokens in order: tokenise, length >= 3, lower-case, lemmatise, stem, drop stop words,
    drop tokens containing an apostrophe or a full stop.

    Tokens are word runs, punctuation runs and contractions, which are split off:
    ``sister's`` gives ``sister`` and ``'s``, ``didn't`` gives ``did`` and ``n't``. ``lemmas`` is an optional ``(word, lemma)`` table; the stemmer runs once
    per distinct lemma and is joined back, so Python work grows with the vocabulary.
    Returns ``keep`` columns plus ``position`` (0-based within the text) and ``token``.
    """
    ship_package(df.sparkSession)
    pattern = r"[nN]'[tT](?!\p{L})|[\p{L}\p{N}_]+(?=[nN]'[tT](?!\p{L}))|[\p{L}\p{N}_]+|'\p{L}+|[^\p{L}\p{N}_\s]+"
    toks = df.select(*keep, F.posexplode(regex_tokens(text, pattern)).alias("position", "raw"))
    toks = toks.filter(F.length("raw") >= 3).withColumn("word", F.lower("raw"))
    if lemmas is not None:
        toks = toks.join(lemmas.select("word", "lemma"), "word", "left").withColumn(
            "word", F.coalesce(F.col("lemma"), F.col("word"))
        ).drop("lemma")
    vocab = toks.select("word").distinct().withColumn("token", porter_stem(F.col("word")))
    stemmed = toks.join(vocab, "word", "inner")
    out = stemmed.filter(~F.col("token").isin(*stop_words)).filter(
        ~F.col("token").contains("'") & ~F.col("token").contains(".")
    )
    return out.select(*keep, "position", "token")
