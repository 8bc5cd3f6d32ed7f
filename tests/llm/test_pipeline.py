import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reviewtide.llm.inputs import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_jaccard import components
from tests.llm.test_repeats import brute_force


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, tmp_path_factory):
    """Return the input rows (sample documents plus edge cases), followed by the output rows of each stage."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs = read_table(spark, corpus_dir, "documents")
    edge_case_rows = [
        (None,) * 5,
        (900, "", None, None, None),
        (901, docs.first().text, None, None, None),
    ]
    docs = with_conflicting_columns(
        docs.union(docs.limit(3)).union(
            spark.createDataFrame(edge_case_rows, docs.schema)
        )
    )
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs.collect())
    return results


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(rows[0].asDict()) for rows in stages[:-1]}) == 1


def test_quality_filter_matches_labels(stages, corpus_dir):
    retained_ids = {row.doc_id for row in stages[1]}
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) >= 0.95 * len(labels)


def test_deduplication_keeps_lowest_id_per_component(stages):
    membership = list(components([row[:2] for row in stages[1]], 5, 0.8))
    assert len(stages[2]) < len(stages[1])
    assert sorted(row.doc_id for row in stages[2] if row.text) == sorted(
        {min_id for _, size, min_id in membership if size}
    )


def test_removes_repeated_passages_and_leaves_other_documents_unchanged(stages):
    output_by_id = {row.doc_id: row for row in stages[3]}
    for doc_id, text, spans in brute_force([row[:2] for row in stages[2]], 50):
        data, offsets = (text or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        expected = "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        if expected:
            assert (output_by_id[doc_id].text, output_by_id[doc_id].n_chars) == (
                expected,
                len(expected),
            )
        else:
            assert (doc_id in output_by_id) == (not spans)


def test_packing_includes_every_mixed_row(stages):
    mixed_ids = sorted(row.doc_id for row in stages[4])
    assert len(set(mixed_ids)) < min(len(mixed_ids), len(stages[3]))
    assert (
        sorted(segment.doc_id for segment in stages[5] if segment.start == 0)
        == mixed_ids
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_batches([], pq.read_schema(f"{corpus_dir}/{name}")),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
