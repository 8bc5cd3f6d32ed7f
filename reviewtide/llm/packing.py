"""Pack documents into training sequences, keeping similar documents together.

Each document's hashed bag of pre-tokens is randomly projected to a few dimensions, and the direction of that
vector is mapped to a Hilbert curve key. Only keys and lengths are range-sorted and prefix-summed, which gives
every token its position in a global stream. The stream is then split into fixed-length sequences.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import group_sums, concat_ranges
from reviewtide.llm.hilbert import hilbert_keys
from reviewtide.llm.runtime import distribute_package
from reviewtide.llm.texts import TextBatch
from reviewtide.llm.tokenizing import CachedEncoder, pre_tokenize, worker_encoder
from reviewtide.operators.ranking import with_running_total
from reviewtide.operators.scaling import materialize

SEQUENCE_LENGTH = 1024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
_ENCODED_SCHEMA = "doc_id BIGINT, curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
_PIECES_SCHEMA = (
    "doc_id BIGINT, place BIGINT, doc_tokens BIGINT, start BIGINT, length BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces so that every sequence but the last is full.

    Each document is encoded with the ``tokenizer`` definition and terminated by ``eos_id``, giving ``doc_tokens``
    tokens; a null or empty text yields only ``eos_id``. A piece stores ``length`` tokens from ``start`` in ``ids``,
    as little-endian 32-bit integers, and begins at ``offset`` in ``sequence_id``. Every row is packed, even with a
    null or duplicate ``doc_id``; ``place``, its rank along the curve, distinguishes such rows. Ties are broken by
    id and content, so the result is deterministic.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    distribute_package(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    storage_dtype = np.promote_types(
        CachedEncoder(tokenizer, capacity=0).id_type, np.min_scalar_type(eos_id)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(broadcast_tokenizer.value)
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).batches():
                starts, ends, text_bounds = pre_tokenize(texts)
                hashes = texts.hashes(starts, ends)
                ids, pre_token_bounds = encoder.ids(texts, starts, ends, hashes)
                ids = np.insert(
                    ids.astype(storage_dtype, copy=False),
                    pre_token_bounds[text_bounds[1:]],
                    eos_id,
                )
                bounds = pre_token_bounds[text_bounds] + np.arange(len(text_bounds))
                columns = (
                    batch["doc_id"][rows],
                    _compute_curve_keys(hashes, text_bounds),
                    np.diff(bounds),
                    _to_binary_array(ids, bounds),
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "curve_key", "doc_tokens", "ids"]
                )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids in TextBatch.of(batch["ids"]).batches():
                yield _split_into_pieces(
                    batch[rows], ids.data.view(storage_dtype), sequence_length
                )

    encoded_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    lengths_df = materialize(encoded_df.withColumn("ids", F.xxhash64("ids")))
    cumulative_df = with_running_total(
        lengths_df,
        [F.col(name) for name in ("curve_key", "doc_id", "ids", "row")],
        "doc_tokens",
    )
    positions_df = cumulative_df.select(
        "row", "place", (F.col("running_total") - F.col("doc_tokens")).alias("position")
    )
    return encoded_df.join(positions_df.hint("merge"), "row").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _compute_curve_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute Hilbert keys, using the signed bytes of each pre-token's hash as its random projection row."""
    projection = hashes.view(np.int8).reshape(-1, 8)[:, :DIMENSIONS]
    vectors = group_sums(projection, bounds, np.int64) + np.diff(bounds)[:, None] / 2
    directions = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return hilbert_keys(
        np.minimum(
            (directions + 1) * (1 << BITS_PER_DIMENSION - 1),
            (1 << BITS_PER_DIMENSION) - 1,
        ),
        BITS_PER_DIMENSION,
    )


def _split_into_pieces(
    docs: pa.RecordBatch, ids: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    starts = docs["position"].to_numpy()
    ends = starts + docs["doc_tokens"].to_numpy()
    piece_counts = (ends - 1) // sequence_length - starts // sequence_length + 1
    rows = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = concat_ranges(starts // sequence_length, piece_counts)
    positions = np.maximum(starts[rows], sequence_ids * sequence_length)
    lengths = np.minimum(ends[rows], (sequence_ids + 1) * sequence_length) - positions
    return pa.record_batch(
        {
            **{
                name: docs[name].take(rows)
                for name in ("doc_id", "place", "doc_tokens")
            },
            "start": positions - starts[rows],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": positions - sequence_ids * sequence_length,
            "ids": _to_binary_array(
                ids.astype("<u4"), np.append(0, np.cumsum(lengths))
            ),
        }
    )


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    return TextBatch(ids.view(np.uint8), bounds * ids.itemsize).to_arrow()
