"""URL parsing and normalization. A URL may be any string, so these functions never fail on malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HTTP_SCHEME_PATTERN = r"\A(?i:https?)://"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also change characters such as the Kelvin sign."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host and port, or return null if the URL is not HTTP(S)."""
    return F.when(
        url.rlike(_HTTP_SCHEME_PATTERN),
        ascii_lower(F.regexp_extract(url, _HTTP_SCHEME_PATTERN + "([^/?#]*)", 1)),
    )


def url_section(url: Column) -> Column:
    """Extract the first path segment (empty if there is no path), or return null if the URL is not HTTP(S)."""
    return F.when(
        url.rlike(_HTTP_SCHEME_PATTERN),
        F.regexp_extract(url, _HTTP_SCHEME_PATTERN + "[^/?#]*/([^/?#]*)", 1),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL: trim it, lowercase the host, and strip the scheme, query, fragment and trailing slashes."""
    trimmed = F.trim(url)
    path = F.regexp_extract(trimmed, _HTTP_SCHEME_PATTERN + "[^/?#]*+([^?#]*[^/?#])", 1)
    return F.coalesce(F.concat(url_host(trimmed), path), trimmed)
