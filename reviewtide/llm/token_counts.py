"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to the worker-local cache, and only cache misses are encoded. No row is ever shuffled by
pre-token, and the table affects only performance, never the counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import HashTable, group_sums
from reviewtide.llm.runtime import distribute_package, tree_aggregate
from reviewtide.llm.texts import BATCH_BYTES, TextBatch
from reviewtide.llm.tokenizing import CachedEncoder, pre_tokenize, worker_encoder

MAX_TABLE_ENTRIES = 1 << 17
MAX_ENTRY_BYTES = 48
_EMPTY_COUNTS = pa.schema({"pre_token": pa.binary(), "count": pa.int64()}).empty_table()


def build_token_count_lookup(
    docs: DataFrame, tokenizer: str, entries: int = MAX_TABLE_ENTRIES
) -> HashTable:
    """Build a token count lookup for the most frequent short pre-tokens in ``docs``, using 18 bytes per entry.

    The selection is approximate: each task keeps its own running top ``entries``, and only these lists are merged.
    """

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        counts = _EMPTY_COUNTS
        for _, texts in (
            sub_batch
            for batch in batches
            for sub_batch in TextBatch.of(batch["text"]).batches(8 * BATCH_BYTES)
        ):
            starts, ends, _ = pre_tokenize(texts)
            short_pre_tokens = (
                TextBatch(texts.data, np.append(0, ends))
                .to_arrow()
                .filter(ends - starts <= MAX_ENTRY_BYTES)
            )
            batch_counts = pa.Table.from_struct_array(short_pre_tokens.value_counts())
            counts = _merge_top_counts(
                counts, batch_counts.rename_columns(counts.column_names), entries
            )
        return counts

    counts = tree_aggregate(
        docs.select("text"),
        count_pre_tokens,
        partial(_merge_top_counts, entries=entries),
    )
    top_pre_tokens = TextBatch.of(counts["pre_token"])
    starts = top_pre_tokens.bounds[:-1]
    ends = top_pre_tokens.bounds[1:]
    lengths = np.diff(
        CachedEncoder(tokenizer, capacity=0).encode(top_pre_tokens, starts, ends)[1]
    )
    is_storable = (lengths > 0) & (lengths < 256)
    return HashTable(entries, np.uint8).add(
        top_pre_tokens.hashes(starts, ends)[is_storable], lengths[is_storable]
    )


def with_token_counts(docs: DataFrame, tokenizer: str, lookup: HashTable) -> DataFrame:
    """Add ``n_tokens``: each text's token count under a ``tokenizer`` definition, with no added tokens or truncation.

    ``lookup`` comes from :func:`build_token_count_lookup` with the same tokenizer, on this or any similar corpus.
    A null or empty text has no tokens, and a special token's string counts as that token. All rows and other
    columns are preserved.
    """
    distribute_package(docs.sparkSession)
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, lookup))

    @F.arrow_udf("long")
    def count_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(broadcast_state.value[0])
        table = broadcast_state.value[1]
        for column in columns:
            counts = np.zeros(len(column), np.int64)
            for rows, texts in TextBatch.of(column).batches():
                starts, ends, bounds = pre_tokenize(texts)
                hashes = texts.hashes(starts, ends)
                lengths = table.get(hashes).astype(np.int64)
                misses = np.flatnonzero(lengths == 0)
                lengths[misses] = encoder.lengths(
                    texts, starts[misses], ends[misses], hashes[misses]
                )
                counts[rows] = group_sums(lengths, bounds)
            yield pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens("text"))


def _merge_top_counts(counts: pa.Table, others: pa.Table, entries: int) -> pa.Table:
    combined = pa.concat_tables([counts, others]).combine_chunks()
    totals = combined.group_by("pre_token", use_threads=False).aggregate(
        [("count", "sum")]
    )
    top_indices = np.argsort(-totals["count_sum"].to_numpy())[:entries]
    return pa.table(
        {"pre_token": totals["pre_token"], "count": totals["count_sum"]}
    ).take(top_indices)
