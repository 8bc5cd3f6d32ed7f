import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reviewtide.llm.cli import QUERIES, main
from reviewtide.llm.simhash import HAMMING_RADIUS
from tests.llm.test_simhash import distance, reference_simhash


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [
        query.__name__ for query in QUERIES if query.__name__ not in help_text
    ] == []


def test_writes_full_query_result(spark, corpus_dir, tmp_path):
    main(["document_fingerprints", corpus_dir, str(tmp_path / "result")], spark)
    docs = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    assert pq.read_table(tmp_path / "result").sort_by("doc_id").to_pylist() == [
        {
            "doc_id": doc_id,
            "fingerprint": a,
            "n_near": sum(
                distance(a, b) <= HAMMING_RADIUS for b in fingerprints.values()
            )
            - 1,
        }
        for doc_id, a in fingerprints.items()
    ]


def test_does_not_overwrite_existing_output_dir(spark, corpus_dir, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token_counts", corpus_dir, str(tmp_path)], spark)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]
