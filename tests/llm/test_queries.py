"""Test the corpus queries on full sample tables with production settings."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reviewtide.llm import queries
from reviewtide.llm.tokenizing import read_tokenizer
from tests.llm.corpora import fetch_duckdb_rows


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


def encode_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_token_counts_match_reference_tokenizer(spark, corpus_dir, texts):
    tokens_by_doc = encode_texts(texts, queries.COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(tokens), len(tokens) > 2048)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert sorted(queries.token_counts(spark, corpus_dir).collect()) == sorted(expected)


def test_packed_pieces_cover_all_documents_and_fill_sequences(spark, corpus_dir, texts):
    tokens_by_doc = {
        doc_id: np.array([*tokens, 0], "<u4")
        for doc_id, tokens in encode_texts(texts, queries.PACKING_TOKENIZER).items()
    }
    packed_counts = Counter()
    for piece in (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(packed_counts.total(), 1024)
        assert piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_source_mix_targets_match_reference_sql(spark, corpus_dir):
    mix = sorted(queries.source_mix(spark, corpus_dir).collect())
    expected = sorted(fetch_duckdb_rows(queries.SOURCE_TARGETS_SQL, corpus_dir))
    assert [row[:4] for row in mix] == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in mix)


def test_url_verdicts_match_reference_sql(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir).collect()
    rule_verdicts = [(*row[:4], row.verdict if row.rule else None) for row in verdicts]
    assert sorted(rule_verdicts) == sorted(
        fetch_duckdb_rows(queries.URL_RULES_SQL, corpus_dir)
    )
    assert {row.verdict for row in verdicts} == {"allow", "block"}


def test_nearest_neighbours_recall_against_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    query_mask = ids % 20 == 0
    scores = np.where(
        ids[query_mask, None] == ids, -np.inf, vectors[query_mask] @ vectors.T
    )
    nearest_ids = ids[np.argsort(-scores, axis=1, kind="stable")[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids[query_mask], nearest_ids)
        for vec_id in neighbour_ids
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, corpus_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)
