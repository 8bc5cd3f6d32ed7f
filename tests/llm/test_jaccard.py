import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm import queries
from reviewtide.llm.arrays import sizes_to_bounds
from reviewtide.llm.divide_skip import InvertedIndex
from reviewtide.llm.jaccard import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    fetch_duckdb_rows,
    apply_random_edits,
    make_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_similarity(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


def components(rows, width, threshold):
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and jaccard_similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(str(threshold)):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def make_near_duplicate_chain(count):
    """Generate texts that are each a small edit of the previous one, so only neighbours are near duplicates."""
    rng = random.Random(1)
    texts = [generate_text(rng, 100)]
    while len(texts) < count:
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 2)))
    return list(zip(rng.sample(range(1000, 2000), count), texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=60),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_divide_skip_matches_linear_scan(sets, threshold):
    query, *sets = sets
    sizes = np.array(list(map(len, sets)))
    index = InvertedIndex(
        np.concatenate(list(map(list, sets))), sizes_to_bounds(sizes), sizes
    )
    batches = index.search(
        np.array(list(query)), len(query), threshold, np.ones(len(sets), bool)
    )
    expected = [
        (i, len(query & other))
        for i, other in enumerate(sets)
        if jaccard_similarity(query, other) >= threshold
    ]
    assert [match for batch in batches for match in zip(*batch)] == expected


@pytest.mark.parametrize(
    "width, threshold, shard_bytes", [(4, 0.85, 8000), (2, 0.5, 20_000)]
)
def test_components_match_brute_force_across_many_shards(
    spark, width, threshold, shard_bytes
):
    rows = make_edge_case_documents() + make_near_duplicate_chain(60)
    result = find_similar_components(
        with_conflicting_columns(make_df(spark, rows)), width, threshold, shard_bytes
    )
    assert sort_rows(result.collect()) == sort_rows(components(rows, width, threshold))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = sorted(make_near_duplicate_chain(50))
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    pairs, membership = find_similar_pairs(
        make_df(spark, [*rows, (5000, rows[0][1])]), shard_bytes=9000
    )
    shingle_sets = {
        doc_id: shingles(text, 5) for text, doc_id in min_id_by_text.items()
    }
    scored_pairs = (
        (a, b, jaccard_similarity(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(4, 5)
    ]
    assert sort_rows(pairs.collect()) == sort_rows(expected) != []
    assert dict(membership.collect()) == {
        doc_id: min_id_by_text[text] for doc_id, text in rows
    } | {5000: rows[0][0]}


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    text = "a b c d e f g h i"
    rows = [
        (2, text),
        (2, text),
        (3, text[:-2].upper()),
        (4, text[4:]),
        (5, None),
        (6, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows))
    )
    assert sort_rows(deduplicated_df.collect()) == [
        (*rows[i], *CONFLICTING_COLUMNS) for i in (0, 3, 4, 5)
    ]


def test_empty_input_returns_no_components(spark):
    assert find_similar_components(make_df(spark, [])).collect() == []


def test_near_duplicate_groups_matches_reference_sql(spark, corpus_dir):
    expected = fetch_duckdb_rows(queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
    assert sort_rows(
        queries.near_duplicate_groups(spark, corpus_dir).collect()
    ) == sort_rows(expected)
