"""Nearest names, keywords within inflected words and the CSV export, against plain Python."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from corvid.operators.nearest import nearest_names
from corvid.operators.text import inflected_term_count
from corvid.plans import pages as P
from corvid.sources.sinks import export_csv


def _nearest(names):
    cut = lambda name: {name.lower()[i : i + 3] for i in range(max(1, len(name) - 2))}
    out = {}
    for name, side in names:
        found = [(-len(cut(name) & cut(x)) / len(cut(name) | cut(x)), x) for x, other in names if other != side]
        apart, best = min(found, default=(0, None))
        out[name] = (best, -apart) if apart else (None, None)
    return out


def test_nearest_names_equal_brute_force(spark):
    rnd = random.Random(5)
    parts = ["land", "stan", "Republic of ", "Île ", "ia", "North ", "ku", "ra", "mo", "x"]
    made = {"".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(300)} | {"", "a", "ab", "abc", "AB"}
    names = [(name, rnd.choice(["one", "two"])) for name in sorted(made)]
    got = {r.name: (r.counterpart, r.similarity) for r in nearest_names(spark.createDataFrame(names, "name string, side string")).collect()}
    assert got == _nearest(names)


def test_country_name_counterparts(spark, sf001):
    names = [tuple(r) for r in P.country_name_reconciliation(spark, sf001).collect()]
    got = {r.name: (r.counterpart, r.similarity) for r in P.country_name_counterparts(spark, sf001).collect()}
    assert len(names) > 5 and got == _nearest(names)


def _cut(token, keywords, endings):
    """The best cut among all of them."""
    found = []

    def walk(at, words):
        if words and token[at:] in endings:
            found.append(words)
        for word in keywords:
            if word and token.startswith(word, at):
                walk(at + len(word), [*words, word])

    walk(0, [])
    return min(found, key=lambda words: (len(words), [-len(w) for w in words]), default=[])


def _counts(texts, keywords, endings):
    counts = {}
    for token in itertools.chain(*(re.sub("[^가-힣A-Za-z0-9]", " ", text or "").split(" ") for text in texts)):
        for word in _cut(token, keywords, {"", *endings}) if token else []:
            counts[word] = counts.get(word, 0) + 1
    return counts


def test_keywords_within_words(spark):
    rnd = random.Random(6)
    keywords, endings = ["갤럭시", "갤럭시북", "북", "벤츠", "테슬라", "로", "a", "aa", "ab", "", "을"], ["을", "는", "로", "에서는"]
    texts = ["".join(rnd.choices([*keywords, *endings, " ", "!"], k=8)) for _ in range(400)] + [None, "", "갤럭시북을 벤츠테슬라는"]
    got = inflected_term_count(spark.createDataFrame([(t,) for t in texts], "text string"), "text", spark.createDataFrame([(k,) for k in keywords], "keyword string"), endings)
    assert {r.keyword: r.n for r in got.collect()} == _counts(texts, keywords, endings)


def test_inflected_mentions_of_tracked_keywords(spark, sf001):
    texts, lexicon = P.keyword_texts(spark, sf001)
    want = _counts([r.text for r in texts.collect()], [r.keyword for r in lexicon.collect()], P.PARTICLES)
    got = {r.keyword: r.n for r in P.keyword_inflected_mentions(spark, sf001).collect()}
    plain = {r.keyword: r.n for r in P.keyword_mentions(spark, sf001).collect()}
    assert got == want and all(got[k] >= n for k, n in plain.items())


def test_csv_export_keeps_every_value(spark, tmp_path):
    texts = ["a,b", 'say "x"', '"', "\\", "\\n", 'x\\"', "line\nbreak", "\r", "a\r\nb", " both ends ", "\t", "é 한글", "", None, "#", "id,text", "NULL", '""', "'"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = export_csv(table, str(tmp_path / "csv"), rows_per_file=4)
    assert {r.id: r.text for r in got.collect()} == dict(enumerate(texts))
    assert all(r.value == "id,text" for r in spark.read.text(str(tmp_path / "csv"), wholetext=True).select(F.split("value", "\n")[0].alias("value")).collect())


def test_review_export(spark, sf001):
    got = P.review_csv_export(spark, sf001)
    assert got.columns == ["teacher_id", "teacher_name", "no", "text", "date"]
    want = P.review_rows(spark, sf001).select("teacher_id", "subject", "no", "text", "review_date")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
