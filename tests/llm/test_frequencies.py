import re

import pyarrow as pa
import pytest

from reviewtide.llm.frequencies import DeduplicatedCorpus
from reviewtide.llm.runtime import distribute_package
from tests.llm.corpora import make_df, sort_rows

ROWS = [
    (4, "a b"),
    (2, "a b"),
    (2, "a b"),
    (None, "a b"),
    (2, "b c"),
    (None, "d"),
    (7, None),
    (6, ""),
    (8, "e"),
]
EXPECTED_DEDUPLICATED = [
    ("a b", 2, [0, 2]),
    ("b c", 2, [2, 0]),
    ("d", None, [0]),
    ("", 6, []),
    ("e", 8, [0]),
]


def word_frequencies(spark, rows, shard_bytes):
    def hash_words(texts):
        words = texts.words()
        return texts.hashes(words.starts, words.ends), words.bounds

    def build_output(batch, texts, get_frequencies):
        hashes, bounds = hash_words(texts)
        counts = pa.ListArray.from_arrays(
            bounds.astype("i4"), get_frequencies(hashes).astype("i8")
        )
        return pa.table(
            {"text": batch["text"], "first_id": batch["first_id"], "counts": counts}
        )

    distribute_package(spark)
    corpus = DeduplicatedCorpus(make_df(spark, rows), shard_bytes)
    return corpus.map_with_frequencies(
        hash_words, build_output, "text STRING, first_id BIGINT, counts ARRAY<BIGINT>"
    )


def shuffle_keys(df, capsys):
    df.explain()
    return set(re.findall(r"hashpartitioning\((\w+)", capsys.readouterr().out))


def test_deduplicates_within_shards_without_extra_shuffle(spark, capsys):
    result = word_frequencies(spark, ROWS, shard_bytes=400)
    assert shuffle_keys(result, capsys) == {"shard", "stop"}
    assert sort_rows(result.collect()) == sort_rows(EXPECTED_DEDUPLICATED)


@pytest.mark.parametrize(
    "flood",
    [
        [(doc_id, "e") for doc_id in range(9, 500)],
        [(2, "a b")] * 300,
        [(None, None)] * 300,
    ],
)
def test_deduplicates_skewed_input_before_sharding(spark, capsys, flood):
    result = word_frequencies(spark, flood + ROWS, shard_bytes=400)
    assert "text" in shuffle_keys(result, capsys)
    assert sort_rows(result.collect()) == sort_rows(EXPECTED_DEDUPLICATED)
