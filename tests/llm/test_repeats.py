import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.llm import queries
from reviewtide.llm.arrays import to_byte_matrix
from reviewtide.llm.repeats import remove_repeats, with_repeated_spans
from reviewtide.llm.runtime import Workspace, repartition_for_compute, workspace
from reviewtide.llm.suffix_array import find_repeated_ranges
from reviewtide.llm.suffix_order import (
    DifferenceCoverOrder,
    DirectOrder,
    sampled_triples,
)
from reviewtide.session import session_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    fetch_duckdb_rows,
    make_df,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - min_length + 1):
            first_doc_by_ngram.setdefault(data[offset : offset + min_length], doc_id)
    for (doc_id, data), (_, text) in zip(encoded, rows):
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[data[offset : offset + min_length]] < doc_id
            ):
                repeat_mask[offset : offset + min_length] = b"x" * min_length
        yield doc_id, text, [match.span() for match in re.finditer(b"x+", repeat_mask)]


def collect_spans(df):
    return sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.repeated_spans)))
        for row in df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300),
    st.integers(5, 16),
)
def test_difference_cover_order_matches_lexicographic_prefix_order(values, depth):
    symbols = np.array(values, np.uint8)[:, None]
    triples = sampled_triples(symbols)
    sample_order = DirectOrder(DifferenceCoverOrder.sample_depth(depth), 3)
    sample_ranks = sample_order.group(
        sample_order.records(
            np.pad(triples, ((0, 9), (0, 0))), None, np.arange(len(triples))
        )
    )[0]
    order = DifferenceCoverOrder(depth, 1, 4)
    positions = np.arange(len(values) - depth + 1)
    records = order.records(symbols, to_byte_matrix(sample_ranks, ">u4"), positions)
    ranks, distinct_indices = order.group(records)

    prefixes = [bytes(values[offset : offset + depth]) for offset in positions]
    assert ranks.tolist() == list(map(sorted(set(prefixes)).index, prefixes))
    sorted_run = records[distinct_indices]
    run_indices = np.arange(len(distinct_indices))
    assert order.ranges_of(sorted_run, sorted_run[::3]).tolist() == list(
        run_indices // 3 + 1
    )
    assert order.ranges_of(sorted_run[::3], sorted_run).tolist() == list(
        run_indices[::3] + 1
    )


def test_spans_match_brute_force_across_many_blocks_and_ranges(spark):
    rows = make_edge_case_documents()
    result_df = with_repeated_spans(
        with_conflicting_columns(make_df(spark, rows)),
        block_bytes=1500,
        shard_bytes=9000,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "repeated_spans",
    ]
    assert collect_spans(result_df) == sort_rows(brute_force(rows, 50))


@pytest.mark.parametrize("length", [12, 170])
def test_spans_match_brute_force_at_different_recursion_depths(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=length // 2)) for _ in range(6)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 9))))
        for doc_id in range(40)
    ]
    result_df = with_repeated_spans(
        make_df(spark, rows), length, block_bytes=20 * length
    )
    assert collect_spans(result_df) == sort_rows(brute_force(rows, length))


def test_remove_repeats_respects_min_length_and_utf8_boundaries(spark):
    shared = "The quick brown fox jumps over the lazy dog again!"
    rows = [
        (1, f"é{shared}é"),
        (2, f"A©{shared}èB"),
        (3, f"-{shared[1:]}-"),
        (4, shared),
        (5, None),
        (6, ""),
    ]
    deduplicated_rows = remove_repeats(make_df(spark, rows)).collect()
    assert sort_rows(deduplicated_rows) == [
        rows[0],
        (2, "AB"),
        rows[2],
        (5, None),
        (6, ""),
    ]


def test_shuffles_results_without_reshuffling_blocks(spark, capsys):
    schema = "digest BINARY, first_id BIGINT, start BIGINT, locality BIGINT, pivot BIGINT, passage BINARY"
    passages_df = make_df(
        spark,
        [(bytes([n]), n, 7, n, n % 13, b"a shared line") for n in range(20)],
        schema,
    )
    with workspace(spark) as temp_workspace:
        ranges_df = find_repeated_ranges(passages_df, 12, temp_workspace)
        ranges_df.explain()
        assert sorted(map(tuple, ranges_df.collect())) == [
            (bytes([n]), 7, 20) for n in range(1, 20)
        ]
    plan = capsys.readouterr().out
    assert re.findall("Union|FileScan|Exchange", plan) == [
        "Union",
        "FileScan",
        "Exchange",
        "FileScan",
    ]


def test_duplicates_within_a_block_add_few_records_per_sort_level(spark, monkeypatch):
    run_sizes, original_save = [], Workspace.save

    def save_and_measure(self, *args, **kwargs):
        saved_df = original_save(self, *args, **kwargs)
        if "kind" in saved_df.columns:
            run_sizes.append(
                sum(
                    len(row.content)
                    for row in saved_df.filter("kind = 'run'").collect()
                )
            )
        return saved_df

    monkeypatch.setattr(Workspace, "save", save_and_measure)
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=4999))
    for num_copies in (2, 9):
        rows = [(doc_id, f"{passage}{doc_id}") for doc_id in range(num_copies)]
        with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            assert collect_spans(
                with_repeated_spans(make_df(spark, rows))
            ) == sort_rows(brute_force(rows, 50))
    two_copy_sizes, nine_copy_sizes = np.reshape(run_sizes, (2, -1))
    assert (nine_copy_sizes < 1.2 * two_copy_sizes).all()


def test_spans_match_brute_force_with_bucketing_disabled(spark):
    rows = make_edge_case_documents(seed=1, count=12)
    with session_settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        assert collect_spans(
            with_repeated_spans(make_df(spark, rows), 12)
        ) == sort_rows(brute_force(rows, 12))


def test_workspace_drops_catalog_tables_on_failure(spark):
    tables_before = spark.catalog.listTables("default")
    with pytest.raises(ZeroDivisionError), workspace(spark) as temp_workspace:
        assert (
            temp_workspace.save(
                repartition_for_compute(spark.range(9), "id"), spread_by="id"
            ).count()
            == 9
        )
        raise ZeroDivisionError
    assert spark.catalog.listTables("default") == tables_before


def test_empty_input_returns_no_spans(spark):
    assert with_repeated_spans(make_df(spark, [])).collect() == []


def test_repeated_bytes_matches_reference_sql(spark, corpus_dir):
    expected = fetch_duckdb_rows(queries.REPEATED_BYTES_SQL, corpus_dir)
    assert sort_rows(queries.repeated_bytes(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
