"""URL canonicalization: map equivalent URLs to a single normalized form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from starmart.llm.text import bind_once

TRACKING_PARAMETER = r"(?i)\A(utm_\w+|gclid|fbclid|msclkid)(=|\z)"

_URL_PARTS_PATTERN = (
    r"(?s)\A([A-Za-z][\w+.-]*://)([^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
# Percent-encoded unreserved characters ("-", ".", digits, letters, "_", "~") are safe to decode.
_UNRESERVED_ESCAPE = r"(?i)\A%(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL per RFC 3986, drop the fragment and tracking parameters, and sort the query.

    Schemes, host prefixes and trailing slashes are preserved, since servers may distinguish them.
    Returns null unless the input is an absolute URL.
    """
    trimmed = trim(url)
    scheme, user, host, path, query = (
        regexp_extract(trimmed, _URL_PARTS_PATTERN, n) for n in range(1, 6)
    )
    redundant_suffix = when(lower(scheme) == "https://", r"\.?(:443|:)?$").otherwise(
        r"\.?(:80|:)?$"
    )
    host = regexp_replace(lower(host), redundant_suffix, "")
    parameters = F.filter(
        split(_normalize_escapes(query), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    base_url = concat(
        lower(scheme), user, host, _remove_dot_segments(_normalize_escapes(path))
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(scheme != "", concat_ws("?", base_url, query))


def _normalize_escapes(text: Column) -> Column:
    """Decode unreserved percent-escapes and uppercase the rest. A bare "%" is left unchanged."""

    def normalize_escape(part: Column) -> Column:
        digits = substring(part, 2, 2)
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(digits).cast("string"), rest),
            )
            .when(
                part.rlike(r"\A%\p{XDigit}{2}"), concat(lit("%"), upper(digits), rest)
            )
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        dot_cases = when(segment == "..", parent).when(segment == ".", acc)
        return dot_cases.otherwise(array_append(acc, segment))

    def resolve_path(raw_path: Column) -> Column:
        segments = split(
            substr(regexp_replace(raw_path, r"(/\.\.?)\z", "$1/"), lit(2)), "/"
        )
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(~raw_path.contains("/.") & (raw_path != ""), raw_path).otherwise(
            concat(lit("/"), array_join(resolved, "/"))
        )

    return bind_once(path, resolve_path)
