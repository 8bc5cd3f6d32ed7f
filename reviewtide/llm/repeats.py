"""Exact substring deduplication across documents using a suffix array.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022). Sorting moves
dozens of bytes per suffix, so two lossless steps shrink the input first: identical texts are
deduplicated, and provably unique text is filtered out. Every window contains an *anchor*, a shorter
content-defined substring, and a window can only be a duplicate if all of its anchors are.
The suffix array then finds the byte-exact duplicates among the remaining candidate windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix64, concat_ranges
from reviewtide.llm.frequencies import (
    SHARD_BYTES,
    DeduplicatedCorpus,
    FrequencyLookup,
    text_digest,
)
from reviewtide.llm.runtime import unwrap_row_struct, row_struct, workspace
from reviewtide.llm.suffix_array import BLOCK_BYTES, find_repeated_ranges
from reviewtide.llm.texts import TextBatch
from reviewtide.operators.scaling import materialize

MIN_LENGTH = 50
_PASSAGES_SCHEMA = "digest BINARY, first_id BIGINT, start BIGINT, locality BIGINT, pivot BIGINT, passage BINARY"


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``repeated_spans``: the sorted, maximal UTF-8 byte ranges to remove, as ``start`` and exclusive ``end``.

    A byte is in a span if it is part of a ``min_length``-byte substring that also occurs in a document with
    a smaller ``doc_id``. Repeats within one document, or among rows with the same id, are ignored.
    Rows with a null id are excluded from matching, and null, empty or short texts have no spans. All rows and
    other columns are preserved. ``block_bytes`` and ``shard_bytes`` only affect task memory, not the result.
    """
    return unwrap_row_struct(
        _with_spans(docs, min_length, block_bytes, shard_bytes),
        repeated_spans=F.col("spans"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, dropping documents that become empty.

    A character is removed if any of its bytes is in a span. Texts without spans, including nulls, are unchanged.
    """
    docs_with_spans = _with_spans(
        docs, min_length, BLOCK_BYTES, SHARD_BYTES
    ).withColumn("data", F.col("row.text").cast("binary"))
    data = F.col("data")
    has_no_spans = F.size("spans") == 0
    aligned_spans = F.transform(
        "spans",
        lambda span: _make_span(
            _find_char_boundary(data, span.start, -1),
            _find_char_boundary(data, span.end, 1),
        ),
    )
    remaining_text = F.when(has_no_spans, F.col("row.text")).otherwise(
        remove_byte_spans(data, aligned_spans).cast("string")
    )
    return unwrap_row_struct(
        docs_with_spans.withColumn("left", remaining_text).filter(
            has_no_spans | (F.col("left") != "")
        ),
        text=F.col("left"),
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``data``. The spans must be sorted."""
    starts = F.array_prepend(spans.end, F.lit(0).cast("long"))
    ends = F.array_append(spans.start, F.length(data).cast("long"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _with_spans(
    docs: DataFrame, min_length: int, block_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its repeated ``spans``."""
    candidate_filter = _CandidatePassageFilter(min_length, block_bytes)
    with workspace(docs.sparkSession) as scratch:
        corpus = DeduplicatedCorpus(
            docs.filter(F.col("doc_id").isNotNull()), shard_bytes
        )
        passages = corpus.map_with_frequencies(
            candidate_filter.anchor_hashes, candidate_filter.passages, _PASSAGES_SCHEMA
        )
        repeated_ranges = find_repeated_ranges(
            passages, min_length, scratch, block_bytes
        )
        eligible_docs = corpus.members.filter(F.col("n_bytes") >= min_length)
        first_ids = eligible_docs.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        spans_by_digest = materialize(
            first_ids.join(_merge_ranges(repeated_ranges), "digest", "left")
        )
    full_text_spans = F.array(_make_span(F.lit(0), F.octet_length("row.text")))
    doc_id = F.col("row.doc_id")
    spans = F.when(doc_id > F.col("first_id"), full_text_spans).when(
        doc_id.isNotNull(), F.col("spans")
    )
    joined = corpus.join_back(docs.select(row_struct(), text_digest()), spans_by_digest)
    return joined.select("row", F.coalesce(spans, F.array()).alias("spans"))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a sorted ``spans`` array."""
    digest_window = Window.partitionBy("digest").orderBy("start")
    prev_max_end = F.max("end").over(
        digest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(digest_window))
        .groupBy("digest", "span")
        .agg(_make_span(F.min("start"), F.max("end")).alias("bounds"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _find_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Find the nearest UTF-8 character boundary, scanning from ``position`` in ``direction``."""
    candidates = [position + direction * step for step in range(4)]
    continuation_flags = [
        F.substring(data, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for offset in candidates
    ]
    return F.coalesce(
        *(
            F.when(~is_continuation, offset)
            for offset, is_continuation in zip(candidates, continuation_flags)
        ),
        position
    )


def _range_argmin(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index in ``values`` of each range's first minimum. Ranges must be non-empty."""
    indices = concat_ranges(starts, ends - starts)
    range_offsets = sizes_to_bounds(ends - starts)[:-1]
    minima = np.repeat(
        np.minimum.reduceat(values[indices], range_offsets), ends - starts
    )
    min_positions = np.flatnonzero(values[indices] == minima)
    return indices[min_positions[np.searchsorted(min_positions, range_offsets)]]


@dataclass(frozen=True)
class _CandidatePassageFilter:
    """Selects candidate passages that may contain a duplicate window of ``length`` bytes.

    Anchors are closed syncmers (Edgar, PeerJ 2021): among an anchor's first ``reach + 1`` byte 4-grams, the
    first or last has the minimum hash. This guarantees that an anchor starts in any ``reach`` consecutive positions.
    """

    length: int
    passage_windows: int

    def __post_init__(self) -> None:
        if self.length < 5:
            raise ValueError("Repeats must be at least 5 bytes long.")

    @property
    def reach(self) -> int:
        return (self.length - 2) // 3

    def anchor_hashes(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        positions, hashes = self._anchors(texts)
        return hashes, np.searchsorted(positions, texts.bounds)

    def passages(
        self, rows: pa.Table, texts: TextBatch, frequency_lookup: FrequencyLookup
    ) -> pa.Table:
        positions, hashes = self._anchors(texts)
        unique_anchors = positions[frequency_lookup(hashes) == 0]
        # Exclude start positions whose window contains a unique anchor or crosses the end of a text.
        starts = np.sort(np.concatenate([unique_anchors + 1, texts.bounds]))[:-1]
        ends = (
            np.sort(
                np.concatenate(
                    [unique_anchors - self.reach, texts.bounds - self.length]
                )
            )[1:]
            + 1
        )
        starts, ends = starts[starts < ends], ends[starts < ends]
        chunk_counts = -((starts - ends) // self.passage_windows)
        starts = (
            np.repeat(starts, chunk_counts)
            + concat_ranges(0, chunk_counts) * self.passage_windows
        )
        ends = np.minimum(np.repeat(ends, chunk_counts), starts + self.passage_windows)

        text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        # Use the minimum anchor hash as the locality key, since duplicates of a passage usually share it.
        hashes = hashes.view(np.int64)
        min_anchor_indices = _range_argmin(
            hashes,
            np.searchsorted(positions, starts),
            np.searchsorted(positions, ends + self.reach - 1),
        )
        return pa.table(
            {
                "digest": rows["digest"].take(text_indices),
                "first_id": rows["first_id"].take(text_indices),
                "start": starts - texts.bounds[text_indices],
                "locality": hashes[min_anchor_indices],
                "pivot": positions[min_anchor_indices] - starts,
                "passage": texts.cut(starts, ends + self.length - 1),
            }
        )

    def _anchors(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        rolling_min = gram_hashes = texts.grams(4) * np.uint32(0x9E3779B1)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        starts = np.flatnonzero(
            (gram_hashes[: len(rolling_min)] == rolling_min)
            | (gram_hashes[self.reach :] == rolling_min)
        )
        width = self.length - self.reach + 1
        starts = starts[
            starts + width
            <= np.repeat(
                texts.bounds[1:], np.diff(np.searchsorted(starts, texts.bounds))
            )
        ]
        # Anchors have a fixed width, so hashing a few overlapping n-grams is faster than ``TextBatch.hashes``.
        step = 8 if width >= 8 else 4
        grams = texts.grams(step)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, width - step, step), width - step):
            hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + grams[offset:][starts]
        return starts, mix64(hashes)
