"""URL parsing and normalization. Malformed and null URLs return a value instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    when,
)

# Skips the scheme and user info, then captures host, port, path and query. All components are optional.
_URL_PATTERN = r"(?s)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*):?([^/?#]*)([^?#]*)\??([^#]*)"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if there is none."""
    return rtrim(_extract_url_part(url, 1), lit(". "))


def reversed_host(url: Column) -> Column:
    """Strip the `www.` prefix and reverse the host labels: `www.blog.example.com` becomes `com,example,blog`."""
    return concat_ws(
        ",", reverse(split(regexp_replace(host_of(url), r"^www\d*\.", ""), r"\."))
    )


def url_key(url: Column) -> Column:
    """Build a SURT-style key, such as `com,example)/page?a=1&b=2`, so pages from the same domain sort together.

    Equivalent URLs share a key: normalization ignores case, scheme, user info, `www.`, default ports, query
    parameter order and the fragment. Spaces and control characters become `%20`.
    """
    port, path, query = (_extract_url_part(url, group) for group in (2, 3, 4))
    key = concat(
        reversed_host(url),
        when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port)),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), concat_ws("&", sort_array(split(query, "&"))))
        ),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        lower(coalesce(url.cast("string"), lit(""))), _URL_PATTERN, group
    )
