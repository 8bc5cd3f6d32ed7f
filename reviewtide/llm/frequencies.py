"""Compute the document frequency of each text's hashed features, counted over distinct texts.

There are too many features to use one row each. Texts are hash-partitioned into shards. Each shard
sends its distinct hashes to their hash buckets, and each bucket replies with those that occur more
than once in the corpus. A shard sends each feature only once, however frequent it is.

Only the bucket and 32 bits of each hash are shuffled. Collisions can therefore overestimate a count
but never underestimate it, and all texts see the same count for a given feature.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import (
    HashTable,
    to_byte_matrix,
    unique_per_group,
    mix64,
    from_byte_matrix,
)
from reviewtide.llm.post import PACKET_SCHEMA, MessageBatch, ShuffleExchange
from reviewtide.llm.runtime import repartition_for_compute, text_or_empty
from reviewtide.llm.texts import TextBatch
from reviewtide.operators.ranking import top_n_per_group
from reviewtide.operators.scaling import (
    build_hot_key_condition,
    materialize,
    salted_join,
)

SHARD_BYTES = 6 << 20
# Approximate minimum amount of text whose features are sent in one packet.
TEXT_BYTES_PER_PACKET = 4096
# Approximate shuffle overhead per row, excluding its text.
ROW_BYTES = 64
# Texts are hashed into this many buckets, which bounds the skewed bucket list regardless of corpus size.
NUM_BUCKETS = 1 << 16

FeatureExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


class DeduplicatedCorpus:
    """A corpus with exact duplicates removed so that they do not cause skew.

    Duplicates hash to the same shard and are deduplicated there, so most texts are shuffled once. Hot texts,
    whose duplicates would overflow a shard, are deduplicated beforehand with map-side partial aggregation.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        bucket = F.pmod(F.xxhash64("text"), F.lit(NUM_BUCKETS))
        n_bytes = F.octet_length("text").alias("n_bytes")
        self.members = materialize(
            docs.select("doc_id", text_digest(), n_bytes, bucket.alias("lot"))
        )
        is_skewed = bucket.isin(_find_skewed_buckets(self.members, shard_bytes))
        preaggregated_docs = (
            docs.filter(is_skewed).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        )
        self._docs = docs.filter(~is_skewed).unionByName(preaggregated_docs)
        num_shards = math.ceil(
            (self.members.agg(F.sum(F.col("n_bytes") + 1)).first()[0] or 1)
            / shard_bytes
        )
        self._post = ShuffleExchange(
            num_shards, max(4, shard_bytes // TEXT_BYTES_PER_PACKET), width=8
        )

    def map_with_frequencies(
        self,
        extractor: FeatureExtractor,
        map_batch: Callable[[pa.Table, TextBatch, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_batch(rows, texts, lookup)`` to batches of texts. Rows include ``digest`` and ``first_id``.

        ``extractor`` returns a batch's feature hashes and their per-text bounds. ``lookup`` maps those hashes
        to their document frequency, or to zero for features that occur in only one text.
        """
        exchange = self._post
        num_shards = self._post.parties

        def count_local_features(shard: pa.Table) -> pa.Table:
            hashes = [
                unique_per_group(*extractor(texts))[0]
                for _, texts in TextBatch.of(shard["text"]).batches()
            ]
            keys, counts = np.unique(
                _keys(np.concatenate(hashes), num_shards), return_counts=True
            )
            return exchange.send(
                _build_count_messages(
                    shard["shard"][0].as_py(), (keys >> 32).view(np.int64), keys, counts
                )
            )

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            senders, keys, counts = _entries(requests)
            _, inverse = np.unique(keys, return_inverse=True)
            totals = np.minimum(np.bincount(inverse, counts), np.iinfo(np.uint32).max)[
                inverse
            ]
            shared = totals > 1
            return exchange.send(
                _build_count_messages(
                    requests["stop"][0].as_py(),
                    senders[shared],
                    keys[shared],
                    totals[shared],
                )
            )

        def map_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
            senders, keys, counts = _entries(replies)
            frequencies = HashTable(len(keys), np.uint32).add(
                mix64(senders.view(np.uint64) << 32 | keys), counts
            )
            return pa.concat_tables(
                map_batch(
                    shard[row_slice],
                    texts,
                    lambda hashes: frequencies.get(mix64(_keys(hashes, num_shards))),
                )
                for row_slice, texts in TextBatch.of(shard["text"]).batches()
            )

        docs = repartition_for_compute(
            self._docs.withColumn(
                "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
            ),
            "shard",
        )
        unique_docs = top_n_per_group(
            docs, ["shard", "text"], [F.asc_nulls_last("doc_id")], 1
        )
        requests = exchange.deliver(
            unique_docs.groupBy("shard").applyInArrow(
                count_local_features, PACKET_SCHEMA
            )
        )
        replies = exchange.deliver(
            requests.groupBy("stop").applyInArrow(aggregate_counts, PACKET_SCHEMA)
        )
        shards = unique_docs.select(
            "shard", "text", F.col("doc_id").alias("first_id"), text_digest()
        ).groupBy("shard")
        return shards.cogroup(replies.groupBy("stop")).applyInArrow(map_shard, schema)

    def join_back(self, df: DataFrame, results: DataFrame) -> DataFrame:
        """Left join ``results`` to ``df`` on ``digest``, salting hot keys to spread duplicates across all tasks."""
        return salted_join(
            df,
            results.hint("merge"),
            ["digest"],
            build_hot_key_condition(self.members, ["digest"]),
            "left",
        )


def _find_skewed_buckets(members: DataFrame, shard_bytes: int) -> list[int]:
    """Return the buckets containing a text whose duplicates would overflow a shard."""
    text_counts = members.groupBy("lot", "digest", "n_bytes").count()
    hot_texts = text_counts.filter(
        (F.col("count") - 1) * (F.col("n_bytes") + ROW_BYTES) > shard_bytes
    )
    return [row.lot for row in hot_texts.select("lot").distinct().collect()]


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys by replacing the upper 32 bits of each hash with its bucket id."""
    return ((hashes >> 32) * np.uint64(num_buckets)) & np.uint64(
        0xFFFFFFFF << 32
    ) | hashes & np.uint64(0xFFFFFFFF)


def _build_count_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> MessageBatch:
    return MessageBatch.to(
        receivers,
        np.hstack([to_byte_matrix(keys, "u4"), to_byte_matrix(counts, "u4")]),
        sender,
    )


def _entries(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packets into the sender, key and count of each record."""
    senders, _, sizes, records = MessageBatch.open(packets, width=8)
    return (
        np.repeat(senders, sizes),
        from_byte_matrix(records[:, :4], "u4"),
        from_byte_matrix(records[:, 4:], "u4"),
    )
