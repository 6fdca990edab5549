"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    try_url_decode,
    when,
)

_URL_PATTERN = r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?(\[[^\]]*+\]|[^/?#:\\\s]*+)[^/?#\\]*+([^?#\s]*+)"
# Matches the TLD, or the last two labels for these second-level domains under a country-code TLD.
_PUBLIC_SUFFIX_PATTERN = (
    r"\.((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]++)$"
)
_NON_CONTENT_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or '' if absent. The scheme is optional."""
    return btrim(
        lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1)), lit(".")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the percent-decoded, lowercase path segments, dropping empty ones and resolving '.' and '..'."""
    path = regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    return aggregate(
        split(lower(decoded), r"[/\\]"), array().cast("array<string>"), resolve_segment
    )


def extract_public_suffix(host: Column) -> Column:
    """Return the public suffix, such as 'de' or 'co.uk', or '' for IP addresses and single-label hosts."""
    return regexp_extract(host, _PUBLIC_SUFFIX_PATTERN, 1)


def extract_registered_domain(host: Column) -> Column:
    """Return the registered domain including its public suffix, or the full host if it has no suffix."""
    suffix = extract_public_suffix(host)
    domain = when(suffix.contains("."), substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )
    return when(suffix == "", host).otherwise(domain)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from HTML."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag of the ``html`` element, such as 'de' for 'de-AT', or null if absent."""
    return nullif(lower(regexp_extract(html, _HTML_LANG_PATTERN, 1)), lit(""))
