"""SQL expressions that extract the host and path of a URL without failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and userinfo, the host or bracketed IP literal, an optional port, and the path.
_URL_PATTERN = (
    r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#\\]*@)?)?+"
    r"(\[[^\]/]*+\]|[^/?#\\:@\s]++)(?::\d*+)?(?:([/\\][^?#]*+).*|[?#].*|\s*)$"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without userinfo, port or trailing dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, percent-decoded and with `.` and `..` resolved."""
    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(" \t\r\n"))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.filter(
        F.split(decoded, r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)
