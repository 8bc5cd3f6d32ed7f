"""Column expressions for parsing URLs, resolving links and extracting HTML attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> dict[str, Column]:
    """Split a URL after its first ``://`` into ``host`` (ASCII-lowercased), ``path`` and ``query`` (including ``?``).

    All parts are empty if the URL is null or has no ``://``.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": lower_ascii(host), "path": path, "query": query}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def resolve_link(link: Column, host: Column, path: Column) -> Column:
    """Resolve a link against a page's ``host`` and ``path``, returning the URL from ``://`` onward.

    Returns null for empty links, fragment-only links and non-HTTP(S) schemes.
    """
    base_dir = F.when(path == "", "/").otherwise(
        F.regexp_extract(path, r"(?s)\A.*/", 0)
    )
    base_path = (
        F.when(link.startswith("/"), "")
        .when(link.startswith("?"), path)
        .otherwise(base_dir)
    )
    target = F.concat(base_path, link)
    segments = F.split(
        F.regexp_replace(
            F.regexp_extract(target, r"\A/([^?#]*)", 1), r"(\A|/)(\.\.?)\z", "$1$2/"
        ),
        "/",
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(
            link.rlike(r"(?i)\A(https?:)?//"),
            F.regexp_replace(link, r"(?i)\A(https?:)?//", "://"),
        )
        .when(link.rlike(r"\A([A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .otherwise(
            F.concat(
                F.lit("://"),
                host,
                F.lit("/"),
                normalized_path,
                F.regexp_extract(target, r"(?s)[?#].*", 0),
            )
        )
    )


def extract_tag_attribute(tag: Column, name: str) -> Column:
    """Extract a quoted or unquoted attribute value from an HTML tag, or an empty string if it is missing."""
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return F.trim(
        F.replace(
            F.regexp_replace(value, r"""\A["']""", ""), F.lit("&amp;"), F.lit("&")
        )
    )


def strip_html_elements(html: Column, *tag_names: str) -> Column:
    """Replace each HTML comment and each element in ``tag_names`` with a space, even if it is unclosed."""
    return F.regexp_replace(
        html,
        rf"(?is)<(?:!--.*?(?:-->|\z)|({'|'.join(tag_names)})[\s>].*?(?:</\1\s*>|\z))",
        " ",
    )
