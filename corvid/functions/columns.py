"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs).

Values that must match the monitored sites exactly are stated as plain text:
the status vocabulary, the count suffixes and the URL layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Month names as written in English logs and dates, January first.
MONTHS_LONG = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTHS_SHORT = [m[:3] for m in MONTHS_LONG]



def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(col: ColumnOrName, dtype: str) -> Column:
    """CAST that yields NULL instead of raising on bad input."""
    return _c(col).try_cast(dtype)


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text (folded at plan time)."""
    return F.lit(text).cast("timestamp_ntz")


def concat_strings(*cols: ColumnOrName) -> Column:
    """SQL ``||``: NULL if any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_c(c) for c in cols])


def null_default(col: ColumnOrName, default) -> Column:
    """IFNULL / COALESCE with a literal or column default."""
    return F.coalesce(_c(col), default if isinstance(default, Column) else F.lit(default))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of raising."""
    return F.try_divide(_c(num), _c(den))


def strip_footnotes(col: ColumnOrName) -> Column:
    """Remove every ``[...]`` (shortest match) and trim surrounding spaces."""
    return F.trim(F.regexp_replace(_c(col), r"(?s)\[.*?\]", ""))


def coerce_numeric(col: ColumnOrName, dtype: str = "double", default=None) -> Column:
    """Text with thousands commas to a number; bad text becomes ``default`` (NULL by default)."""
    parsed = try_cast(F.regexp_replace(F.trim(_c(col)), ",", ""), dtype)
    if default is None:
        return parsed
    return F.coalesce(parsed, default if isinstance(default, Column) else F.lit(default).cast(dtype))


def rescale_round(col: ColumnOrName, divisor: int = 1000, dp: int = 2) -> Column:
    """Exact decimal rescale (e.g. millions to billions) rounded half up, as double."""
    dec = try_cast(_c(col), "decimal(38,6)")
    return F.round(dec / F.lit(divisor), dp).cast("double")


def plain_int(col: ColumnOrName) -> Column:
    """A plain digit string as bigint; anything else (signs, spaces, suffixes) is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+$"), try_cast(c, "bigint"))


def parse_si_count(col: ColumnOrName) -> Column:
    """Shown counts such as ``987``, ``1.2 k`` or ``3.4 M`` to a whole number.

    The trimmed text must be digits with optional ``.digits``, then optional spaces
    and one suffix ``k``, ``M`` or ``G`` (case-sensitive). The suffix moves the point
    to the right and what is left behind it is cut off, all on the digits as text, so
    ``4.1 M`` is 4,100,000 and ``1.9999999`` is 1 exactly.
    """
    t = F.trim(_c(col))
    pattern = r"^([0-9]+)(?:\.([0-9]+))? *([kMG]?)$"
    suffix = F.regexp_extract(t, pattern, 3)
    places = F.when(suffix == "k", 3).when(suffix == "M", 6).when(suffix == "G", 9).otherwise(0)
    moved = F.substring(F.rpad(F.regexp_extract(t, pattern, 2), 9, "0"), F.lit(1), places)
    return F.when(t.rlike(pattern), try_cast(F.concat(F.regexp_extract(t, pattern, 1), moved), "bigint"))


def extract_timestamp(col: ColumnOrName) -> Column:
    """The first ``yyyy-MM-dd HH:mm:ss`` in free text as ``timestamp_ntz``; NULL if none."""
    found = F.regexp_extract(_c(col), r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", 1)
    return try_cast(F.nullif(found, F.lit("")), "timestamp_ntz")


def epoch_to_date(col: ColumnOrName) -> Column:
    """Epoch seconds to the UTC calendar date, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(86400)).cast("int"))


def epoch_to_month(col: ColumnOrName) -> Column:
    """Epoch seconds to the UTC month as ``yyyy-MM``."""
    return F.date_format(epoch_to_date(col), "yyyy-MM")


def month_number(name: ColumnOrName, short: bool = False) -> Column:
    """1-12 for an English month name (``January`` or ``Jan``), NULL otherwise."""
    names = MONTHS_SHORT if short else MONTHS_LONG
    pos = F.array_position(F.array(*[F.lit(m) for m in names]), _c(name))
    return F.when(pos > 0, pos.cast("int"))


def make_ntz(year, month, day, hour, minute, second) -> Column:
    """``timestamp_ntz`` from parts; NULL when any part is NULL or the date is invalid."""
    parts = [_c(p).cast("int") if isinstance(p, (str, Column)) else F.lit(p) for p in
             (year, month, day, hour, minute, second)]
    return F.call_function("try_make_timestamp_ntz", *parts)


def parse_log_time(col: ColumnOrName) -> Column:
    """Run-log time ``yyyy-MMMM-dd-HH-mm-ss`` (English month names) to ``timestamp_ntz``."""
    pattern = r"^(\d{4})-([A-Za-z]+)-(\d{1,2})-(\d{1,2})-(\d{1,2})-(\d{1,2})$"
    t = F.trim(_c(col))
    g = [F.regexp_extract(t, pattern, i) for i in range(1, 7)]
    ts = make_ntz(try_cast(g[0], "int"), month_number(g[1]), try_cast(g[2], "int"),
                  try_cast(g[3], "int"), try_cast(g[4], "int"), try_cast(g[5], "int"))
    return F.when(t.rlike(pattern), ts)


def parse_post_date(col: ColumnOrName) -> Column:
    """Dates like ``Mon Apr 06 22:19:45 PDT 2009`` to wall time as written (``timestamp_ntz``).

    The zone token is kept as written, not applied: the result is the local wall
    time of the post. Text of another shape gives NULL.
    """
    pattern = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) [A-Z]{2,5} (\d{4})$"
    t = _c(col)
    g = [F.regexp_extract(t, pattern, i) for i in range(1, 7)]
    ts = make_ntz(try_cast(g[5], "int"), month_number(g[0], short=True), try_cast(g[1], "int"),
                  try_cast(g[2], "int"), try_cast(g[3], "int"), try_cast(g[4], "int"))
    return F.when(t.rlike(pattern), ts)


def to_http_date(col: ColumnOrName, from_zone: str = "Asia/Seoul") -> Column:
    """Wall time in ``from_zone`` to an HTTP date (``EEE, dd MMM yyyy HH:mm:ss GMT``)."""
    utc = F.convert_timezone(F.lit(from_zone), F.lit("UTC"), _c(col))
    return F.date_format(utc, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")


def array_add_unique(arr: ColumnOrName, value: ColumnOrName) -> Column:
    """Append ``value`` if it is non-empty and absent, keeping first-seen order."""
    a, v = _c(arr), _c(value)
    return F.when(v.isNull() | (v == "") | F.array_contains(a, v), a).otherwise(F.array_append(a, v))


def keyword_value(arr: ColumnOrName) -> Column:
    """Keywords as one column value: spaces to ``_``, joined by ``|``; ``no_keyword`` if empty."""
    a = _c(arr)
    joined = F.array_join(F.transform(a, lambda x: F.replace(x, F.lit(" "), F.lit("_"))), "|")
    return F.when(a.isNull() | (F.size(a) == 0), F.lit("no_keyword")).otherwise(joined)


def keyword_partition_key(arr: ColumnOrName) -> Column:
    """Keywords as a partition key: joined by ``-``; ``no_keyword`` if empty or NULL."""
    a = _c(arr)
    return F.when(a.isNull() | (F.size(a) == 0), F.lit("no_keyword")).otherwise(F.array_join(a, "-"))


def extract_all_matches(col: ColumnOrName, pattern: str) -> Column:
    """Every regex match (group 0) as an array, e.g. every ``ip:port`` in a page."""
    return F.regexp_extract_all(_c(col), F.lit(pattern), 0)


def strip_fence(col: ColumnOrName) -> Column:
    """Remove a surrounding Markdown code fence (three backticks, optional ``json`` tag)."""
    fence = "`" * 3
    c = F.trim(_c(col))
    inner = F.regexp_replace(c, rf"^{fence}[A-Za-z]*\s*", "")
    return F.trim(F.regexp_replace(inner, rf"\s*{fence}$", ""))


def parse_fenced_json(col: ColumnOrName, schema) -> Column:
    """Strip a Markdown fence and parse JSON with ``schema``; NULL when it does not parse.

    ``from_json`` turns malformed text into a struct of NULLs, so validity is
    checked first with ``try_parse_json``.
    """
    text = strip_fence(col)
    return F.when(F.try_parse_json(text).isNotNull(), F.from_json(text, schema, {"mode": "PERMISSIVE"}))


def percent_encode(col: ColumnOrName) -> Column:
    """RFC 3986 encoding of UTF-8 bytes: ``A-Z a-z 0-9 - _ . ~`` kept, others ``%XX``.

    ``url_encode`` follows HTML forms (space as ``+``, ``~`` escaped, ``*`` kept);
    the three replacements turn that into strict percent-encoding.
    """
    enc = F.url_encode(_c(col))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("*"), F.lit("%2A"))


def ascii_lower(col: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; every other character is kept exactly."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_c(col), upper, upper.lower())


def like_ascii_ci(col: ColumnOrName, pattern: str) -> Column:
    """SQL LIKE where ASCII letters match regardless of case (SQLite semantics)."""
    return ascii_lower(col).like(pattern.translate(str.maketrans(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
