"""Column expressions (see ``corvid.functions.columns``)."""

from corvid.functions.columns import (
    array_add_unique,
    ascii_lower,
    coerce_numeric,
    concat_strings,
    epoch_to_date,
    epoch_to_month,
    extract_all_matches,
    extract_timestamp,
    keyword_partition_key,
    keyword_value,
    like_ascii_ci,
    make_ntz,
    month_number,
    ntz,
    null_default,
    parse_fenced_json,
    parse_log_time,
    parse_post_date,
    parse_si_count,
    percent_encode,
    plain_int,
    rescale_round,
    safe_ratio,
    strip_fence,
    strip_footnotes,
    to_http_date,
    try_cast,
)

__all__ = [
    "array_add_unique", "ascii_lower", "coerce_numeric", "concat_strings", "epoch_to_date",
    "epoch_to_month", "extract_all_matches", "extract_timestamp", "keyword_partition_key",
    "keyword_value", "like_ascii_ci", "make_ntz", "month_number", "ntz", "null_default",
    "parse_fenced_json", "parse_log_time", "parse_post_date", "parse_si_count", "percent_encode",
    "plain_int", "rescale_round", "safe_ratio", "strip_fence", "strip_footnotes", "to_http_date",
    "try_cast",
]
