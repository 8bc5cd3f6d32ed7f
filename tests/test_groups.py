"""Test linked URL groups and connected components against brute-force implementations."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reviewtide.operators import campaigns
from reviewtide.operators.campaigns import find_linked_groups
from reviewtide.operators.graph import connected_components
from reviewtide.operators.scaling import materialize
from tests.rows import make_df, collect_sorted


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    components_df = connected_components(
        make_df(spark, [*edges, (500, 500)], "node INT, other INT")
    )
    assert collect_sorted(components_df) == sorted(
        reference_component_roots(edges).items()
    )


@pytest.mark.parametrize(("min_shared", "few_minutes"), [(3, 5), (2, 3)])
def test_linked_groups_match_brute_force(spark, min_shared, few_minutes):
    rng = random.Random(min_shared)
    minutes_by_url = {}
    for url_index in range(90):
        candidate_minutes = range(url_index // 10 * 9, url_index // 10 * 9 + 10)
        minutes_by_url[f"u{url_index}"] = set(
            rng.sample(candidate_minutes, rng.choice([1, 2, 3, 3, 4, 5, 7]))
        )
    minutes_by_url |= {
        f"{url} twin": hit_minutes
        for url, hit_minutes in list(minutes_by_url.items())[::7]
    }
    minutes_by_url |= {
        "pair": {900, 901, 902},
        "pair twin": {900, 901, 902},
        "alone": set(range(800, 812)),
    }

    edges = [
        (a, b)
        for a, b in permutations(minutes_by_url, 2)
        if len(minutes_by_url[a] & minutes_by_url[b]) >= min_shared
    ]
    roots = reference_component_roots(edges)
    expected = [
        (
            url,
            root,
            list(roots.values()).count(root),
            sum(a == url for a, _ in edges),
            len(minutes_by_url[url]),
        )
        for url, root in sorted(roots.items())
    ]
    hits_df = make_df(
        spark,
        [
            (url, minute)
            for url, hit_minutes in minutes_by_url.items()
            for minute in hit_minutes
        ],
        "url STRING, minute BIGINT",
    )
    assert (
        collect_sorted(find_linked_groups(hits_df, min_shared, few_minutes)) == expected
    )


def test_counts_large_clique_without_enumerating_pairs(spark):
    num_urls = 20_000
    minutes = F.array(F.lit(-1), F.lit(-2), F.lit(-3), "id")
    hits_df = spark.range(num_urls).select(
        F.col("id").cast("string").alias("url"), F.explode(minutes).alias("minute")
    )
    groups_df = find_linked_groups(hits_df, min_shared=3)
    assert collect_sorted(
        groups_df.groupBy("group_url", "group_size", "links").count()
    ) == [("0", num_urls, num_urls - 1, num_urls)]


def test_materialized_row_count_is_linear_in_urls_for_dense_campaign(
    spark, monkeypatch
):
    rng = random.Random(0)
    num_urls = 300
    row_counts = []

    def count_and_materialize(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(campaigns, "materialize", count_and_materialize)
    hits = [
        (f"u{url_index}", minute)
        for url_index in range(num_urls)
        for minute in rng.sample(range(30), 12)
    ]
    groups_df = find_linked_groups(
        make_df(spark, hits, "url STRING, minute BIGINT"), min_shared=3
    )
    assert (
        collect_sorted(groups_df, "group_url", "group_size")
        == [("u0", num_urls)] * num_urls
    )
    assert max(row_counts) <= len(hits)
