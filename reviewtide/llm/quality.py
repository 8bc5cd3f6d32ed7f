"""Document quality classifier based on random-indexing word embeddings.

See Sahlgren, "An Introduction to Random Indexing" (2005). Every term has a fixed, sparse, random
index vector, and its embedding is the sum of the index vectors in its context windows across the
corpus. Each word yields two terms: its hashed spelling and its word shape, which generalizes to
unseen words. Both embeddings are mean-pooled per document and scored by a small neural network.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import from_list_array, group_sums, mix64, to_list_array
from reviewtide.llm.network import Network, fit_network
from reviewtide.llm.runtime import distribute_package, tree_aggregate
from reviewtide.llm.texts import TextBatch

NUM_SPELLING_BUCKETS = 1 << 15
EMBEDDING_DIM = 32
NUM_FEATURES = 2 * EMBEDDING_DIM + 1
MAX_TRAINING_ROWS = 40_000

# A word shape encodes the first and last byte classes, a length bucket, and whether the word equals the previous one.
_BYTE_CLASSES = [
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
    b"!?",
    range(128, 256),
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_LENGTH_TO_BUCKET = np.searchsorted([1, 2, 3, 5, 8, 12, 20], np.arange(22))
_VOCAB_SIZE = NUM_SPELLING_BUCKETS + 8 * 8 * 8 * 2


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per term. Takes about 4 MB regardless of corpus size."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> WordVectors:
        """Fit embeddings by summing context vectors. Integer sums make the result independent of row order."""
        sums = tree_aggregate(docs.select("text"), _sum_context_vectors, np.add).astype(
            np.float64
        )
        return cls(
            (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
                np.float32
            )
        )

    def pool(self, column: pa.Array) -> np.ndarray:
        """Return the mean spelling embedding, mean shape embedding and log word count of each text."""
        features = np.zeros((len(column), NUM_FEATURES))
        for rows, texts in TextBatch.of(column).batches(1 << 16):
            terms, bounds = _extract_terms(texts)
            word_counts = np.diff(bounds)[:, None]
            means = [
                group_sums(self.table.take(term_ids, axis=0), bounds)
                / np.maximum(word_counts, 1)
                for term_ids in terms
            ]
            features[rows] = np.hstack([*means, np.log1p(word_counts)])
        return features


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityClassifier:
        """Fit embeddings on all ``docs`` and train the network on ``labels`` (``doc_id`` and a 0 or 1 ``label``).

        The network trains on at most ``max_training_rows`` labelled documents, sampled by a hash of their id.
        Labels other than 0 or 1 and null ids are ignored. An id with several labels uses the lowest, and an id
        with several texts yields one training example.
        """
        vectors = WordVectors.fit(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        @F.arrow_udf("array<double>")
        def extract_features(column: pa.Array) -> pa.Array:
            return to_list_array(
                broadcast_vectors.value.pool(column).ravel(),
                np.arange(len(column) + 1) * NUM_FEATURES,
            )

        sample_key = F.xxhash64("doc_id").alias("turn")
        valid_labels = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        sampled_labels = (
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_key)
            .limit(max_training_rows)
        )
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = labelled_docs.withColumn(
            "features", extract_features("text")
        ).groupBy(sample_key, "label")
        examples = (
            examples.agg(F.min("features").alias("features")).toArrow().sort_by("turn")
        )
        features = from_list_array(examples["features"])[0].reshape(-1, NUM_FEATURES)
        return cls(
            vectors,
            fit_network(features, examples["label"].to_numpy().astype(np.float64)),
        )

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1, computed from the full ``text`` only.

        Null text is scored as an empty string. Preserves all rows and other columns, and does not shuffle.
        """
        distribute_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            # Round off floating-point noise that depends on the other rows in the batch.
            return (
                pa.array(
                    model.network.probabilities(model.vectors.pool(texts)).round(12)
                )
                for texts in batches
            )

        return docs.withColumn(output_col, score("text"))


def _extract_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a (2, num_words) array of spelling and shape term ids, and each text's offsets into it."""
    starts, ends, bounds = texts.words()
    hashes = texts.hashes(starts, ends)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[bounds] = False
    byte_classes = (
        8 * _BYTE_TO_CLASS[texts.data[starts]] + _BYTE_TO_CLASS[texts.data[ends - 1]]
    )
    shapes = (
        2 * (8 * byte_classes + _LENGTH_TO_BUCKET.take(ends - starts, mode="clip"))
        + is_repeat[:-1]
    )
    return (
        np.stack(
            [
                hashes.view(np.int64) & NUM_SPELLING_BUCKETS - 1,
                NUM_SPELLING_BUCKETS + shapes,
            ]
        ),
        bounds,
    )


def _sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    # An index vector is +1 in one dimension and -1 in another. Each term has one per context position:
    # previous, current and next word.
    random_bytes = (
        mix64(np.arange(1, _VOCAB_SIZE + 1, dtype=np.uint64))
        .view(np.uint8)
        .reshape(_VOCAB_SIZE, 8)
        .T
    )
    positive_dims = np.ascontiguousarray(random_bytes[:3] % EMBEDDING_DIM)
    negative_dims = (
        positive_dims + 1 + random_bytes[3:6] % (EMBEDDING_DIM - 1)
    ) % EMBEDDING_DIM
    sums = np.zeros(_VOCAB_SIZE * EMBEDDING_DIM, np.int64)
    for _, texts in (
        chunk for batch in batches for chunk in TextBatch.of(batch["text"]).batches()
    ):
        terms, bounds = _extract_terms(texts)
        right_indices = np.delete(np.arange(terms.shape[1] + 1), bounds)
        left_terms = terms[:, right_indices - 1].ravel()
        right_terms = terms[:, right_indices].ravel()
        all_terms = terms.ravel()
        for position, (target, context) in enumerate(
            [
                (right_terms, left_terms),
                (all_terms, all_terms),
                (left_terms, right_terms),
            ]
        ):
            row_offsets = target * EMBEDDING_DIM
            np.add.at(sums, row_offsets + positive_dims[position][context], 1)
            np.add.at(sums, row_offsets + negative_dims[position][context], -1)
    return sums.reshape(_VOCAB_SIZE, EMBEDDING_DIM)
