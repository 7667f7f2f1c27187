"""Tokenising helpers and the Porter stemmer."""

from __future__ import annotations

from corvid.operators.porter import stem
from corvid.operators.text import normalize_tokens, word_count


def test_porter_known_stems():
    cases = {
        "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agre",
        "hopping": "hop", "falling": "fall", "hissing": "hiss", "happy": "happi", "motoring": "motor",
        "generalization": "gener", "running": "run", "connections": "connect", "connected": "connect",
        "relational": "relat", "sky": "sky", "is": "is",
    }
    assert {w: stem(w) for w in cases} == cases


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("The the  &amp; Café\tcafé",), ("",), ("the\r\nend",)], "text string")
    got = {r["word"]: r["n"] for r in word_count(df, "text").collect()}
    assert got == {"The": 1, "the": 2, "&amp;": 1, "Café": 1, "café": 1, "end": 1}


def test_normalize_tokens(spark):
    df = spark.createDataFrame([(1, "I don't like running... Cats are connected to the http world!")], "id long, text string")
    plain = [r["token"] for r in normalize_tokens(df, "text", ["id"]).orderBy("position").collect()]
    # Stop words are dropped after stemming, so without a lemma for "are" its stem survives.
    assert plain == ["like", "run", "cat", "ar", "connect", "world"]
    lemmas = spark.createDataFrame([("are", "be")], "word string, lemma string")
    got = [r["token"] for r in normalize_tokens(df, "text", ["id"], lemmas=lemmas).orderBy("position").collect()]
    assert got == ["like", "run", "cat", "connect", "world"]


def test_normalized_top_terms_follow_token_counts(spark, sf0001):
    from collections import Counter

    from corvid.plans import text as plans_text

    tokens = plans_text.tweet_normalized_tokens(spark, sf0001).collect()
    counts = {}
    for r in tokens:
        counts.setdefault(r.target, Counter())[r.token] += 1
    want = []
    for target, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
        want += [(target, i, tok, n) for i, (tok, n) in enumerate(ranked, start=1)]
    got = [tuple(r) for r in plans_text.tweet_normalized_top_terms(spark, sf0001).collect()]
    assert sorted(got) == sorted(want)


def test_contractions_are_split_off(spark):
    df = spark.createDataFrame([(1, "my sister's birthday, John's guitar didn't")], "id long, text string")
    got = {r["token"] for r in normalize_tokens(df, "text", ["id"]).collect()}
    assert {"sister", "john", "guitar"} <= got and not any("'" in token for token in got)


def test_exported_word_counts_read_back_whole(spark, tmp_path):
    import re
    from collections import Counter

    from corvid.plans.text import document_word_count

    # Made-up texts with quotes, backslashes, a separator character and a no-break space.
    texts = ['say "hi" \\n "hi"', "a\x1cb\u00a0c\r\nd", None, "  ", "The the"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want = Counter(w for t in texts if t for w in re.split(r"[\s\x1c-\x1f]+", t) if w)
    assert {r.word: r.n for r in document_word_count(spark, str(tmp_path)).collect()} == want
