"""URL allow and block rules that also propagate to a blocked page's aliases. Uses DataFrame functions only.

URLs are aliases if redirects and canonical links connect them, in either direction and through
any number of other URLs, crawled or not. The scheme and fragment are ignored when comparing URLs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.llm.addresses import (
    lower_ascii,
    resolve_link,
    extract_tag_attribute,
    split_url,
    strip_html_elements,
)
from reviewtide.llm.runtime import join_lookup
from reviewtide.operators.graph import connected_components
from reviewtide.operators.scaling import (
    build_hot_key_condition,
    materialize,
    salted_join,
)

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules written like ``example.com/en/``, as rows of ``host``, ``path`` and ``verdict``."""
    rules = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict))
        for verdict, rule_strings in ((ALLOW, allow), (BLOCK, block))
        for host, slash, path in (rule.partition("/") for rule in rule_strings)
    ]
    rule_array = F.array(*rules).cast(
        "array<struct<host:string,path:string,verdict:string>>"
    )
    return spark.range(1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects``, from a crawler's log, has ``url`` and ``target``.
    A rule matches its host and all subdomains, by path prefix. The longest match takes precedence, with ties
    going to allow rules. A page with no matching rule is blocked if a rule blocks one of its aliases
    and no rule allows one; ``alias_rule`` is then the deciding rule. Any other page is allowed, including those
    with a null or malformed URL. Duplicate rows are preserved, and other columns are ignored.
    """
    parsed = pages.select(
        "page_id", "url", _extract_alias_links(F.col("html")).alias("links")
    ).withColumns(split_url(F.col("url")))
    parsed = materialize(
        parsed.select(
            "page_id", "host", "path", "links", _build_url_key().alias("address")
        )
    )
    sources = parsed.drop("page_id")
    if redirects is not None:
        parsed_redirects = redirects.select(
            "url", F.array("target").alias("links")
        ).withColumns(split_url(F.col("url")))
        sources = sources.unionByName(
            parsed_redirects.select(
                "host", "path", "links", _build_url_key().alias("address")
            )
        )
    target_url = resolve_link(F.col("link"), F.col("host"), F.col("path")).alias("url")
    links = (
        sources.filter(F.col("host") != "")
        .withColumn("link", F.explode("links"))
        .select("address", target_url)
    )
    edges = links.withColumns(split_url(F.col("url"))).filter(F.col("host") != "")
    edges = materialize(
        edges.select(
            F.col("address").alias("node"),
            _build_url_key().alias("other"),
            "host",
            "path",
        )
    )

    url_columns = ["address", "host", "path"]
    urls = (
        sources.select(url_columns)
        .union(edges.select("other", "host", "path"))
        .distinct()
    )
    components = connected_components(edges.select("node", "other")).toDF(
        "address", "root"
    )
    urls_with_rules = _with_matching_rule(materialize(urls), rules).join(
        components, "address", "left"
    )
    urls_with_rules = materialize(
        urls_with_rules.withColumn("root", F.coalesce("root", "address"))
    )
    # "allow" sorts before "block", so the minimum over a component is an allow verdict if there is one.
    component_verdicts = (
        urls_with_rules.filter(F.col("own").isNotNull())
        .groupBy("root")
        .agg(F.min("own").alias("inherited"))
    )
    url_verdicts = salted_join(
        urls_with_rules,
        component_verdicts,
        ["root"],
        build_hot_key_condition(urls_with_rules, ["root"]),
        "left",
    )
    return salted_join(
        parsed,
        url_verdicts,
        url_columns,
        build_hot_key_condition(parsed, url_columns),
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )


def _build_url_key() -> Column:
    return F.concat(
        "host", F.when(F.col("path") == "", "/").otherwise(F.col("path")), "query"
    )


def _extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        refresh_url = F.regexp_extract(
            extract_tag_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        return F.when(
            extract_tag_attribute(tag, "rel").rlike(r"(?i)(\A|\s)canonical(\s|\z)"),
            extract_tag_attribute(tag, "href"),
        ).when(
            F.lower(extract_tag_attribute(tag, "http-equiv")) == "refresh",
            F.trim(refresh_url),
        )

    tags = F.regexp_extract_all(
        strip_html_elements(html, "script"), F.lit(r"(?i)<(?:link|meta)\s[^<>]*>"), 0
    )
    return F.array_compact(F.transform(tags, extract_target))


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``own``, a struct with the ``verdict`` and ``rule`` of each URL's longest matching rule.

    Each URL is joined on its host suffixes, then on its path truncated to each prefix length in those suffixes' rules.
    This keeps the work from growing with the number of rules on a host.
    """
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    keys = lower_ascii(F.col("host")).alias("suffix"), F.coalesce(
        "path", F.lit("")
    ).alias("prefix")
    rules = materialize(
        valid_rules.groupBy(*keys).agg(F.min("verdict").alias("verdict"))
    )
    max_depth = rules.agg(F.max(_count_host_labels("suffix"))).first()[0] or 1
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    depth = F.explode(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    )
    suffixes = urls.withColumn("depth", depth).withColumn(
        "suffix", F.expr("substring_index(host, '.', -depth)")
    )
    candidates = join_lookup(suffixes, prefix_lengths, ["suffix"]).withColumn(
        "length", F.explode("lengths")
    )
    matches = join_lookup(
        candidates.withColumn("prefix", F.left("path", "length")),
        rules,
        ["suffix", "prefix"],
    )
    rule = F.concat("suffix", "prefix")
    best_match = F.min(
        F.struct(-F.length(rule), F.struct("verdict", rule.alias("rule")).alias("own"))
    )["own"]
    return urls.join(
        matches.groupBy(urls.columns).agg(best_match.alias("own")), urls.columns, "left"
    )


def _count_host_labels(host_column: str) -> Column:
    return F.size(F.split(host_column, r"\."))
