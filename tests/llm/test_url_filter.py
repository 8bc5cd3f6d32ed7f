from urllib.parse import urljoin

from pyspark.sql import functions as F

from reviewtide.llm.addresses import resolve_link
from reviewtide.llm.queries import ALLOWED_URLS, BLOCKED_URLS
from reviewtide.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpora import make_df, sort_rows, with_conflicting_columns

# All URLs and pages in this module are synthetic.
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_canonical_link_html(target):
    return f"<html><head><LINK href='{target}' rel=canonical></head>"


def make_meta_refresh_html(target):
    return f'<meta http-equiv="Refresh" content="0; URL={target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/a://b\n", "net", "/fr/a://b\n", "net/fr/", "block"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        (
            "http://" + "a." * 5000 + "net/es/",
            "a." * 5000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [(page_id, case[0], None) for page_id, case in cases_with_ids],
            PAGES_SCHEMA,
        )
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("alias_rule")
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )


def test_block_rules_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    cases = [
        (
            "http://a.test/1",
            make_canonical_link_html("https://bad.test/never-crawled"),
            "block",
            "bad.test/",
        ),
        ("https://a.test/1#top", "", "block", "bad.test/"),
        ("http://a.test/deep/2", make_meta_refresh_html("../1"), "block", "bad.test/"),
        ("http://a.test/1?other", None, "allow", None),
        (
            "http://bad.test/out",
            make_canonical_link_html("//mirror.test?a=1&amp;b=2"),
            "block",
            None,
        ),
        ("http://mirror.test/?a=1&b=2", "<link" * 20_000, "block", "bad.test/"),
        ("http://short.test/x", None, "block", "bad.test/"),
        (
            "http://bad.test/thief",
            make_canonical_link_html("http://good.test/page"),
            "block",
            None,
        ),
        ("http://good.test/page", None, "allow", None),
        (
            "http://b.test/print",
            make_canonical_link_html("http://good.test/page"),
            "allow",
            "good.test/",
        ),
        (
            "http://b.test/old",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
            "allow",
            None,
        ),
        (
            "http://b.test/styled",
            "<link rel=stylesheet href='http://bad.test/a.css'>",
            "allow",
            None,
        ),
        ("http://tied.test/", None, "allow", None),
        (None, make_canonical_link_html("http://bad.test/"), "allow", None),
        *(
            (
                f"http://chain.test/{n}",
                make_meta_refresh_html(f"/{n + 1}"),
                "block",
                "bad.test/",
            )
            for n in range(20)
        ),
    ]
    redirects = [
        ("http://short.test/x", "http://chain.test/0"),
        ("http://chain.test/20", "http://bad.test/"),
        (None, None),
    ]
    rules_df = build_rule_table(
        spark, allow=["good.test/", "tied.test/"], block=["bad.test/", "tied.test/"]
    )
    pages_df = make_df(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    verdicts = (
        apply_url_rules(
            pages_df, rules_df, make_df(spark, redirects, "url STRING, target STRING")
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.verdict, row.alias_rule) for row in verdicts] == [
        case[2:] for case in cases
    ]


def test_resolve_link_matches_browser_url_resolution(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x#s",
        "..",
        "../../../g",
        "g/.",
        "https://h/i",
    ]
    links_df = make_df(
        spark, [(link,) for link in [*links, "mailto:x", "#top", ""]], "link STRING"
    )
    resolved = [
        row[0]
        for row in links_df.select(
            resolve_link(F.col("link"), F.lit("a"), F.lit("/b/c/d"))
        ).collect()
    ]
    assert (
        resolved
        == [
            "://" + urljoin("http://a/b/c/d", link).partition("://")[2]
            for link in links
        ]
        + [None] * 3
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES_SCHEMA), build_rule_table(spark)
        ).collect()
        == []
    )
