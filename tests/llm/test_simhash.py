import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from reviewtide.llm.simhash import (
    compute_fingerprints,
    find_near_pairs,
    with_near_counts,
)
from reviewtide.operators.scaling import materialize
from reviewtide.session import session_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_df,
    sort_rows,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = set(split_words((text or "").lower()))
    fingerprint = ""
    for half in (b"high", b"low"):
        seed = xxhash.xxh64_intdigest(half, 42)
        weighted_hashes = [
            (xxhash.xxh64_intdigest(word.encode(), seed), len(word)) for word in words
        ]
        votes = (
            sum(
                weight if value >> bit & 1 else -weight
                for value, weight in weighted_hashes
            )
            for bit in range(64)
        )
        fingerprint += (
            f"{sum((vote > 0) << bit for bit, vote in enumerate(votes)):016x}"
        )
    return fingerprint


def distance(left, right):
    return (int(left, 16) ^ int(right, 16)).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    rows = make_edge_case_documents()
    result_df = compute_fingerprints(with_conflicting_columns(make_df(spark, rows)))
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *CONFLICTING_COLUMNS, reference_simhash(text)) for doc_id, text in rows
    )


def test_partition_assignment_is_independent_of_row_order(spark):
    def collect_partition_assignments(sort_order):
        docs_df = materialize(
            make_df(spark, make_edge_case_documents())
            .repartition(2, "text")
            .sortWithinPartitions(sort_order)
        )
        return sort_rows(
            compute_fingerprints(docs_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        asc_assignments = collect_partition_assignments(F.asc("doc_id"))
        desc_assignments = collect_partition_assignments(F.desc("doc_id"))
    assert len({partition_id for *_, partition_id in asc_assignments}) > 1
    assert asc_assignments == desc_assignments


def test_preserves_arbitrary_column_names(spark):
    docs_df = make_df(spark, [(1, "some words")]).withColumns(
        {"a`b": F.lit(2), "fingerprint": F.lit(3)}
    )
    expected = {"doc_id": 1, "a`b": 2, "fingerprint": reference_simhash("some words")}
    assert compute_fingerprints(docs_df).first().asDict() == expected


@pytest.mark.parametrize("radius, key_blocks", [(6, 2), (2, 1)])
def test_finds_each_pair_within_hamming_radius_exactly_once(spark, radius, key_blocks):
    rng = random.Random(radius)
    centres = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7)))
        for _ in range(300)
    )
    fingerprints = [f"{rng.choice(centres) ^ mask:032x}" for mask in flip_masks]
    fingerprints_df = with_conflicting_columns(
        make_df(
            spark, [(value,) for value in [*fingerprints, None]], "fingerprint STRING"
        )
    )

    expected_pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if distance(a, b) <= radius
    ]
    assert sort_rows(
        find_near_pairs(fingerprints_df, radius, key_blocks, tile=8).collect()
    ) == sort_rows(expected_pairs)
    expected_counts = [
        (
            a,
            *CONFLICTING_COLUMNS,
            sum(distance(a, b) <= radius for b in fingerprints) - 1,
        )
        for a in fingerprints
    ]
    actual_counts = with_near_counts(
        fingerprints_df, radius, key_blocks, tile=8
    ).collect()
    assert sort_rows(actual_counts) == sort_rows(
        [*expected_counts, (None, *CONFLICTING_COLUMNS, None)]
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert with_near_counts(compute_fingerprints(make_df(spark, []))).collect() == []
