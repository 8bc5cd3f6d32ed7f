import json
import random
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewtide.llm.hilbert import hilbert_keys
from reviewtide.llm.packing import assemble_sequences, pack_documents
from reviewtide.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from reviewtide.llm.texts import TextBatch
from reviewtide.llm.token_counts import build_token_count_lookup, with_token_counts
from reviewtide.llm.tokenizing import CachedEncoder, pre_tokenize, read_tokenizer
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"
FRAGMENTS = [*SPACES, *".,'!aZ7éΣİ字\u0301\0", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def encoders(request):
    """Return the reference tokenizer and a CachedEncoder whose cache is small enough to fill repeatedly."""
    tokenizer_json = read_tokenizer(request.param)
    return Tokenizer.from_str(tokenizer_json), CachedEncoder(
        tokenizer_json, capacity=64
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=4,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, strings):
    tokenizer, encoder = encoders
    batch = TextBatch.of(pa.array(strings, pa.string()))
    starts, ends, text_offsets = pre_tokenize(batch)
    token_ids, token_offsets = encoder.ids(
        batch, starts, ends, batch.hashes(starts, ends)
    )
    assert [
        token_ids[start:end].tolist()
        for start, end in pairwise(token_offsets[text_offsets])
    ] == [encode_token_ids(tokenizer, text) for text in strings]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    tokenizer_config = json.loads(read_tokenizer(PACKING_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer("prefixed.json", str(tmp_path))


def test_token_counts_are_exact_and_shuffle_free_for_any_lookup(spark):
    tokenizer_json = read_tokenizer(COUNTING_TOKENIZER)
    rows = [*make_edge_case_documents(), (900, "".join(FRAGMENTS))]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs_df = with_conflicting_columns(make_df(spark, rows))
    empty_df = make_df(spark, [])
    for lookup in (
        build_token_count_lookup(docs_df, tokenizer_json, entries=100),
        build_token_count_lookup(empty_df, tokenizer_json),
    ):
        counts_df = with_token_counts(docs_df, tokenizer_json, lookup)
        assert sort_rows(counts_df.collect()) == sort_rows(
            (*row, *CONFLICTING_COLUMNS, len(encode_token_ids(tokenizer, row[1])))
            for row in rows
        )
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
        assert with_token_counts(empty_df, tokenizer_json, lookup).collect() == []


def test_lookup_contains_most_frequent_pre_tokens(spark):
    lookup = build_token_count_lookup(
        make_df(spark, [(1, " the the rare"), (2, " the")]),
        read_tokenizer(COUNTING_TOKENIZER),
        1,
    )
    batch = TextBatch.of(pa.array([" the", " rare"]))
    assert lookup.get(batch.hashes(batch.bounds[:-1], batch.bounds[1:])).tolist() == [
        1,
        0,
    ]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packing_round_trips_tokens_and_fills_sequences(spark):
    tokenizer_json = read_tokenizer(PACKING_TOKENIZER)
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    packed_df = pack_documents(
        with_conflicting_columns(make_df(spark, rows)), tokenizer_json, 96
    )
    token_stream, documents = [], []
    for _, pieces in groupby(
        packed_df.orderBy("sequence_id", "offset").collect(), lambda piece: piece.place
    ):
        doc_start = len(token_stream)
        for piece in pieces:
            assert (piece.sequence_id, piece.offset, piece.start) == (
                *divmod(len(token_stream), 96),
                len(token_stream) - doc_start,
            )
            assert 0 < piece.length == len(piece.ids) // 4 <= 96 - piece.offset
            token_stream += np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.doc_tokens == len(token_stream) - doc_start
        documents.append((piece.doc_id, token_stream[doc_start:]))
    assert sort_rows(documents) == sort_rows(
        (doc_id, [*encode_token_ids(tokenizer, text), 0]) for doc_id, text in rows
    )

    repacked_df = assemble_sequences(
        pack_documents(make_df(spark, rows[::-1]).repartition(3), tokenizer_json, 96)
    )
    assert (
        b"".join(row.ids for row in repacked_df.orderBy("sequence_id").collect())
        == np.array(token_stream, "<u4").tobytes()
    )


def test_packing_keeps_similar_documents_adjacent(spark):
    rng = random.Random(0)
    topics = [generate_text(rng, 12).split() for _ in range(8)]
    docs_df = make_df(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=300)))
            for doc_id in range(240)
        ],
    )
    pieces = (
        pack_documents(docs_df, read_tokenizer(PACKING_TOKENIZER))
        .filter("start = 0")
        .orderBy("place")
        .collect()
    )
    assert np.mean([a.doc_id % 8 == b.doc_id % 8 for a, b in pairwise(pieces)]) > 0.7


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_df(spark, []), read_tokenizer(PACKING_TOKENIZER)).collect()
        == []
    )
