"""Cached tokenization with a ``tokenizers`` file, encoding each distinct pre-token once per worker.

A pre-token here is a word with its leading whitespace; a comma or period after an ASCII
letter starts a new one. Pattern-split BPE tokenizers never merge across these boundaries, so a
text's token ids are the concatenated ids of its pre-tokens. All encoding is done by the library itself.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reviewtide.llm.arrays import (
    HashTable,
    sizes_to_bounds,
    from_list_array,
    concat_ranges,
)
from reviewtide.llm.texts import Spans, TextBatch

MAX_CACHED_PRE_TOKENS = 1 << 21
IDS_PER_PRE_TOKEN = 6

# UTF-8 prefixes of the three-byte Unicode whitespace characters. The two-byte ones begin with C2.
_UNICODE_SPACE_PREFIXES = [0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380]
_PROBE_TEXT = "One, two.Three,  four.\n\n\tit's 3.5 (x).\r\n é\xa0  e.g. ΑΣ.Β end. \n"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. A relative ``name`` resolves against ``directory``, or else ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if the tokenizer encodes a probe text differently once it is split into pre-tokens.
    """
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    definition = path.read_text("utf-8")
    encoder = CachedEncoder(definition, capacity=0)
    probe = TextBatch.of(pa.array([_PROBE_TEXT]))
    starts, ends, _ = pre_tokenize(probe)
    if not np.array_equal(
        encoder.encode(probe, starts, ends)[0],
        encoder.encode(probe, starts[:1], ends[-1:])[0],
    ):
        raise ValueError(
            f"{path} joins tokens across words, so its texts cannot be encoded word by word."
        )
    return definition


def pre_tokenize(texts: TextBatch) -> Spans:
    """Split the texts into pre-token spans that cover every byte."""
    data, is_space = texts.data, texts.is_space()
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1]
        | ((data[1:] == ord(",")) | (data[1:] == ord("."))) & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    second_last = data[after_multibyte - 2]
    third_last = data[after_multibyte - 3].astype(np.uint16)
    is_boundary[
        after_multibyte[
            (second_last == 0xC2)
            | np.isin(third_last << 8 | second_last, _UNICODE_SPACE_PREFIXES)
        ]
    ] = False
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.bounds)
    )


class CachedEncoder:
    """A tokenizer with a bounded cache that is cleared when full."""

    def __init__(self, definition: str, capacity: int = MAX_CACHED_PRE_TOKENS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_type = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._capacity = capacity
        self._clear(0, 0)

    def lengths(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token."""
        return self._look_up(texts, starts, ends, hashes)[1]

    def ids(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens, and each pre-token's bounds within them."""
        offsets, lengths = self._look_up(texts, starts, ends, hashes)
        return self._ids[concat_ranges(offsets, lengths)], sizes_to_bounds(lengths)

    def encode(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as :meth:`ids`, bypassing the cache."""
        strings = texts.cut(starts, ends).cast(pa.string()).to_pylist()
        encodings = (
            encoding.ids
            for offset in range(0, len(strings), 512)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[offset : offset + 512], add_special_tokens=False
            )
        )
        return from_list_array(pa.array(encodings, pa.list_(pa.uint32())))

    def _look_up(self, texts, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each pre-token's ids in the cache, encoding and caching any misses."""
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries == 0)
        keys, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, bounds = self.encode(
            texts, starts[misses[first_indices]], ends[misses[first_indices]]
        )
        if len(keys) > self._table.room or self._used + len(ids) > len(self._ids):
            self._clear(len(hashes), len(ids) + int((entries & 0xFFFFFFFF).sum()))
            return self._look_up(texts, starts, ends, hashes)
        self._ids[self._used : self._used + len(ids)] = ids
        new_entries = (self._used + bounds[:-1]) << 32 | np.diff(bounds)
        self._used += len(ids)
        self._table.add(keys, new_entries)
        entries[misses] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF

    def _clear(self, pre_tokens_needed: int, ids_needed: int) -> None:
        self._table = HashTable(max(self._capacity, pre_tokens_needed), np.int64)
        # Offset 0 is reserved so that no entry is zero, which marks a cache miss.
        self._ids, self._used = (
            np.zeros(
                1 + max(IDS_PER_PRE_TOKEN * self._capacity, ids_needed), self.id_type
            ),
            1,
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachedEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(definition)
