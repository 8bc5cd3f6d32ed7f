import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewtide.llm.mixing import apply_mix, named_weights, plan_mix, cyclic_weights
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_df,
    sort_rows,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = cyclic_weights([5, 2, 1])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["Z", "a", "a", "é", "\uffff", "𝒳", "", None, None]
    return [(*row, rng.choice(sources)) for row in make_edge_case_documents()] + [
        (7, "", "wordless"),
        (8, "x y", "tiny"),
    ]


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_each_source_is_within_one_document_of_target_size(spark, rows):
    plan = plan_mix(make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), WEIGHTS).collect()
    rows_by_source = defaultdict(list)
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (row[0], row[2], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert sort_rows(
        plan_mix(
            make_df(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(3), WEIGHTS
        ).collect()
    ) == sort_rows(plan)


def test_apply_mix_replicates_full_rows_according_to_plan(spark, rows):
    docs = with_conflicting_columns(make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
    plan = plan_mix(docs, named_weights({"hot": 1, "a": 3}), share=0.5)
    mixed_rows = apply_mix(docs, plan).collect()
    expected_counts = Counter(
        (row.doc_id, row.size) for row in plan.collect() for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_rows)
        == expected_counts
    )
    assert {row.source for row in mixed_rows} == {"hot", "a"}
    assert set(map(tuple, mixed_rows)) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}


def test_spreads_duplicates_across_partitions_and_preserves_microsecond_precision(
    spark,
):
    rows = [(1, "same text", "web", micros) for micros in [0] * 300 + [1, 2]]
    docs = make_df(spark, rows, f"{SOURCED_DOCUMENTS_SCHEMA}, seen BIGINT").withColumn(
        "seen", F.timestamp_micros("seen")
    )
    mixed_df = apply_mix(docs, plan_mix(docs, WEIGHTS), copies_per_task=10)
    result = mixed_df.select(
        F.unix_micros("seen").alias("micros"), F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.micros for row in result) == {0: 300, 1: 1, 2: 1}
    assert max(Counter(row.task for row in result).values()) < 150


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], SOURCED_DOCUMENTS_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, WEIGHTS)).collect() == []
