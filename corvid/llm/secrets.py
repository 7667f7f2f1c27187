"""Secrets in text: known forms, and strings that pass tests of randomness.

Known forms are assignments to names like ``password``, access keys that start with
``AKIA`` and long hexadecimal strings. Further strings of 20 characters or more with
letters and digits are candidates. From the characters that it uses follows the encoding
of a candidate, and against that alphabet stand three tests: chi-squared for equal
frequencies, the number of runs above and below the middle, and the correlation of
neighbours. Ordinary names and numbers fail them. The joint p-values of the whole table
are judged by length class at a fixed false-discovery rate; what is not dismissed as
ordinary counts as random, and so as a secret.

Everything runs as SQL expressions. A match is marked within its text by control
characters, and the lengths of the pieces between the marks give its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.tables import read_table

#: Kind, pattern before the value, pattern of the value, least length of the value.
FORMS = [
    ("assign", r"""((?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)""", r"([A-Za-z0-9+/_.=-]+)", 6),
    ("access", r"()", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"()", r"([0-9a-f]{24,})", 24),
]
CANDIDATE = ("random", r"()", r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,})", 20)
#: Share of true random strings among those dismissed as ordinary, at most.
FALSE_DISMISSALS = 0.01
#: Upper ends of the length classes that are judged apart.
LENGTHS = (28, 40, 80)
_BINS_PER_DECADE, _LAST_BIN = 20, 2000
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _pieces(text: Column, lead: str, value: str) -> Column:
    """The text cut before each of its leftmost matches that don't overlap; marks end the match and part its value."""
    return F.split(F.regexp_replace(text, lead + value, "\x01$1\x04$2\x02"), "\x01", -1)


def _spans(pieces: Column, rank: int, kind: str, least: int) -> Column:
    """The matches with their positions in characters; those with short values go."""

    def step(done: Column, piece: Column) -> Column:
        match = F.substring_index(piece, "\x02", 1)
        found = F.substring_index(match, "\x04", -1)
        start = done["at"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match) - 1).alias("end"),
            F.lit(kind).alias("kind"), found.alias("value"),
        )
        kept = F.when(F.length(found) >= least, F.array(span)).otherwise(F.array().cast(f"array<{_SPAN}>"))
        return F.struct((start + F.length(piece) - 2).alias("at"), F.concat(done["spans"], kept).alias("spans"))

    begin = F.struct(F.length(pieces[0]).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), begin, step, lambda done: done["spans"])


def _tail(z: str) -> str:
    """Upper tail of the normal distribution, by a logistic curve that is right to four digits."""
    return f"greatest(1e-60D, 1 / (1 + exp(least(150D, 1.5976 * {z} + 0.07056 * {z} * {z} * {z}))))"


def _tested(candidates: str) -> Column:
    """Candidates with letters and digits, with the joint p-value of the three tests as ``p``.

    Each ``transform`` adds fields that the next one uses, so that nothing is computed twice.
    """
    steps = f"""filter({candidates}, c -> c.value rlike '[0-9]' and c.value rlike '[A-Za-z]')
    | c -> struct(c as span, translate(rtrim('=', c.value), '-_', '+/') as v)
    | c -> struct(c.span, case
        when c.v rlike '^([0-9a-f]+|[0-9A-F]+)$' then struct(lower(c.v) as v, '0123456789abcdef' as letters)
        when c.v rlike '^[A-Z2-7]+$' then struct(c.v as v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567' as letters)
        when c.v rlike '^([0-9a-z]+|[0-9A-Z]+)$' then struct(lower(c.v) as v, '0123456789abcdefghijklmnopqrstuvwxyz' as letters)
        else struct(c.v as v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/' as letters) end as e)
    | c -> struct(c.span, double(length(c.e.letters)) as k, transform(regexp_extract_all(c.e.v, '.', 0), x -> double(locate(x, c.e.letters) - 1)) as x)
    | c -> struct(c.span, c.k, c.x, double(size(c.x)) as n, aggregate(c.x, 0D, (a, y) -> a + y) / size(c.x) as mean,
        aggregate(array_distinct(c.x), 0D, (a, y) -> a + pow(size(filter(c.x, z -> z = y)), 2)) as squares,
        double(size(filter(c.x, y -> y >= c.k / 2))) as high, slice(c.x, 1, size(c.x) - 1) as a, slice(c.x, 2, size(c.x) - 1) as b)
    | c -> struct(c.span, c.k, c.n, c.squares, 2 * c.high * (c.n - c.high) as mixed,
        1 + aggregate(zip_with(c.a, c.b, (y, z) -> int((y >= c.k / 2) <> (z >= c.k / 2))), 0D, (s, y) -> s + y) as runs,
        aggregate(zip_with(c.a, c.b, (y, z) -> (y - c.mean) * (z - c.mean)), 0D, (s, y) -> s + y)
          / greatest(1e-9D, aggregate(c.x, 0D, (s, y) -> s + pow(y - c.mean, 2))) as serial)
    | c -> struct(c.span, (c.k * c.squares / c.n - c.n - c.k + 1) / sqrt(2 * (c.k - 1) * (1 - 1 / c.n)) as uneven,
        if(c.mixed <= c.n, 9D, abs(c.runs - 1 - c.mixed / c.n) / sqrt(c.mixed * (c.mixed - c.n) / (c.n * c.n * (c.n - 1)))) as runs,
        abs(c.serial) * sqrt(c.n) as serial)
    | c -> struct(c.span, -ln({_tail('c.uneven')}) - ln(least(1D, 2 * {_tail('c.runs')})) - ln(least(1D, 2 * {_tail('c.serial')})) as x)
    | c -> struct(c.span, exp(-c.x) * (1 + c.x + c.x * c.x / 2) as p)""".split("\n    | ")
    out = steps[0]
    for step in steps[1:]:
        out = f"transform({out}, {step})"
    return F.expr(out)


def _length_class(value: str) -> str:
    return " + ".join(f"int(length({value}) > {end})" for end in LENGTHS)


def _bin(p: str) -> str:
    return f"int(least({_LAST_BIN}, -log10(greatest({p}, 1e-200D)) * {_BINS_PER_DECADE}))"


def _matched(docs: DataFrame, text_column: str, forms: dict[str, tuple[int, tuple[str, str, str, int]]]) -> DataFrame:
    """Add a column of spans for each form.

    Columns that are used several times are worked out once, each step from the one before.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    marks = "\x01\x02\x04"  # none of them is part of a match, nor is what they are replaced by
    plain = docs.withColumn("_plain", F.when(text.rlike(f"[{marks}]"), F.translate(text, marks, "\x03" * 3)).otherwise(text))
    cut = plain.withColumns({f"_cut{name}": _pieces(F.col("_plain"), form[1], form[2]) for name, (_, form) in forms.items()})
    spans = {name: _spans(F.col(f"_cut{name}"), rank, form[0], form[3]) for name, (rank, form) in forms.items()}
    return cut.withColumns(spans).drop("_plain", *(f"_cut{name}" for name in forms))


def fit_dismissals(docs: DataFrame, text_column: str = "text") -> list[int]:
    """For each length class, the p-value bin from which on candidates are dismissed as ordinary.

    The step-up rule for false discoveries over the p-values of all candidates of the
    table, counted in narrow bins, so that a bounded table of counts reaches the driver.
    """
    matched = _matched(docs.select(text_column), text_column, {"_candidates": (len(FORMS), CANDIDATE)})
    tested = matched.select(F.explode(_tested("_candidates")).alias("c"))
    counts = tested.groupBy(F.expr(_length_class("c.span.value")).alias("length"), F.expr(_bin("c.p")).alias("bin")).count().collect()
    limits = []
    for length in range(len(LENGTHS) + 1):
        own = sorted(((row.bin, row["count"]) for row in counts if row.length == length), reverse=True)
        total, seen, limit = sum(n for _, n in own), 0, _LAST_BIN + 1
        for at, n in own:  # from the smallest p-values up
            seen += n
            if 10 ** (-at / _BINS_PER_DECADE) <= FALSE_DISMISSALS * seen / total:
                limit = at
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``secrets``, an array of start, end and kind in text order, to every row.

    Positions count characters, the end is exclusive. Kinds are those of the known forms
    and ``random``. A null or empty text has none. An input column ``secrets`` is replaced.
    """
    limits = F.array(*map(F.lit, fit_dismissals(docs, text_column)))
    forms = {f"_{form[0]}": (rank, form) for rank, form in enumerate([*FORMS, CANDIDATE])}
    base = F.array_sort(F.concat(*(f"_{form[0]}" for form in FORMS)))
    apart = f"filter(_{CANDIDATE[0]}, c -> not exists(_base, b -> b.start < c.end and b.end > c.start))"
    matched = _matched(docs.drop("secrets"), text_column, forms).withColumn("_base", base)
    found = matched.withColumns({"_tested": _tested(apart), "_limits": limits})
    random = f"transform(filter(_tested, c -> {_bin('c.p')} < _limits[{_length_class('c.span.value')}]), c -> c.span)"
    spans = F.array_sort(F.concat("_base", F.expr(random)))
    return found.withColumn(
        "secrets", F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    ).drop(*forms, "_base", "_tested", "_limits")


def redact_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret; rows and all other columns stay as they are."""
    text = F.col(text_column)

    def step(done: Column, span: Column) -> Column:
        between = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], between).otherwise(done["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("secrets", begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    found = find_secrets(docs, text_column)
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each known form, a digest of their spans and all spans, for each of ``documents``."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in FORMS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != CANDIDATE[0])), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
