"""A distributed difference-cover suffix sort, truncated to the length of the repeats being searched for.

Passages are grouped into blocks of bounded size. Each level sorts the sampled triples and assigns them
lexicographic names, recursively sorts the string of names, and merges in the remaining suffixes. Adjacent
prefixes are then compared, so that equal ones get the same name or, at the top level, their minimum document id.
For 50 bytes the levels sort by 50, 16 and 4 symbols.

Every sort is a sample sort in two Spark jobs. Blocks sort their suffixes locally and deduplicate them by
prefix, so that a hot prefix costs one record per block. Splitters range-partition these sorted runs,
each range is merged by one task, and the results are shuffled back to the blocks. The blocks themselves
are shuffled once, to co-locate them with their first results, and stay in those partitions from then on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import (
    to_byte_matrix,
    pack_rows,
    concat_ranges,
    from_byte_matrix,
    unpack_rows,
)
from reviewtide.llm.post import PACKET_SCHEMA, MessageBatch, ShuffleExchange
from reviewtide.llm.runtime import (
    Workspace,
    rebatch_by_size,
    serialize,
    repartition_for_compute,
    deserialize,
)
from reviewtide.llm.suffix_order import (
    DifferenceCoverOrder,
    DirectOrder,
    SuffixOrder,
    required_sample_suffixes,
    sampled_triples,
)
from reviewtide.llm.texts import TextBatch
from reviewtide.operators.scaling import shuffle_partitions

BLOCK_BYTES = 1 << 20
SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 1 << 22
# Approximate minimum number of text bytes whose suffixes go into one packet.
TEXT_BYTES_PER_PACKET = 1024
_ID_BYTES = 8
# Period, in bytes, of the sampling pattern of the first two recursion levels.
_PERIOD = 9


def find_repeated_ranges(
    passages: DataFrame,
    length: int,
    workspace: Workspace,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the byte ranges covered by substrings of ``length`` bytes that also occur under a smaller ``first_id``.

    Each ``passage`` holds at least ``length`` bytes, from offset ``start`` of the text identified by ``digest``. Passages
    with the same ``locality`` are co-located and aligned on their ``pivot`` offset; neither column affects the
    result. Returns ``digest``, ``start`` and ``end``; ranges may overlap.
    """
    passages = workspace.save(passages)
    sort_keys = ("locality", "digest", "start")
    sorted_passages = passages.repartitionByRange(
        shuffle_partitions(workspace.spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def padded_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return np.diff(TextBatch.of(batch["passage"]).bounds) + (_PERIOD - 1)

    def map_blocks(func: Callable[[_Block], pa.Table], schema: str) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            groups = rebatch_by_size(batches, padded_sizes, block_bytes)
            for block_id, rows in enumerate(
                groups, TaskContext.get().partitionId() << 32
            ):
                yield from func(_Block.of(block_id, rows, length)).to_batches()

        return sorted_passages.mapInArrow(process_partition, schema)

    blocks = _SuffixSorter(workspace, block_bytes).sort(
        _DistributedBlocks(map_blocks, width=1, tables=(passages,)),
        length,
        by_document=True,
    )
    return blocks.visit(
        lambda block: block.repeats(length), "digest BINARY, start BIGINT, end BIGINT"
    )


@dataclass
class _Block:
    """A group of passages, with a stack holding each pending recursion level's string and mask of positions to rank."""

    number: int
    passages: pa.Table
    window_counts: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    asked: np.ndarray | None = None
    local_ranks: bytes | None = None
    answers: np.ndarray | None = None

    @classmethod
    def of(cls, block_id: int, rows: pa.Table, length: int) -> _Block:
        """Build a block, padding the passages so that every pivot falls on a multiple of the sampling period.

        Copies of a passage then have the same suffixes in the sample, and the block sends one record for all of them.
        """
        texts = TextBatch.of(rows["passage"])
        starts = texts.bounds[:-1]
        sizes = np.diff(texts.bounds)
        padding = -np.diff(starts + rows["pivot"].to_numpy(), prepend=0) % _PERIOD
        data = np.insert(texts.data, np.repeat(starts, padding), 0)
        window_counts = sizes - (length - 1)
        required_mask = np.zeros(len(data), bool)
        required_mask[concat_ranges(starts + np.cumsum(padding), window_counts)] = True
        # take() copies the rows; a slice would be serialized with its whole parent batch.
        passages = rows.select(["digest", "first_id", "start"]).take(
            np.arange(len(rows))
        )
        return cls(block_id, passages, window_counts, [(data[:, None], required_mask)])

    def push_triples(self) -> None:
        triples = sampled_triples(self.levels[-1][0])
        self.levels.append((triples, np.ones(len(triples), bool)))

    def push_reduced(self) -> None:
        """Push the next recursion level, using the triples' newly assigned names if available, else the raw triples."""
        symbols, required_mask = self.levels[-1]
        reduced = sampled_triples(symbols) if self.answers is None else self.answers
        self.levels.append((reduced, required_sample_suffixes(required_mask)))
        self.answers = None

    def ask(self, order: SuffixOrder, by_document: bool) -> np.ndarray:
        """Pop the deepest level and return its records, sorted and deduplicated."""
        sample_names = None
        if self.answers is not None:
            sample_names = self.answers.take(np.cumsum(self.asked) - 1, axis=0)
        symbols, self.asked = self.levels.pop()
        records = order.records(symbols, sample_names, np.flatnonzero(self.asked))
        ranks, distinct_indices = order.group(records)
        self.local_ranks, self.answers = pack_rows(to_byte_matrix(ranks, "u4")), None
        run = records.take(distinct_indices, axis=0)
        return (
            np.hstack([run, _min_id_per_rank(self._first_ids(), ranks)])
            if by_document
            else run
        )

    def receive(self, replies: MessageBatch) -> None:
        ranks = from_byte_matrix(unpack_rows([self.local_ranks], 4), "u4")
        self.answers = replies.sorted_by(replies.senders).records.take(ranks, axis=0)

    def repeats(self, length: int) -> pa.Table:
        """Return one byte range per run of consecutive windows that also occur in an earlier document."""
        duplicate_windows = np.flatnonzero(
            from_byte_matrix(self.answers, "i8") < self._first_ids()
        )
        positions = np.flatnonzero(self.asked)[duplicate_windows]
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        passage_ends = np.cumsum(self.window_counts)
        row_indices = np.searchsorted(
            passage_ends, duplicate_windows[run_starts], "right"
        )
        starts = (
            self.passages["start"].to_numpy() - (passage_ends - self.window_counts)
        )[row_indices] + duplicate_windows[run_starts]
        sizes = np.diff(run_starts, append=len(duplicate_windows)) + (length - 1)
        return pa.table(
            {
                "digest": self.passages["digest"].take(row_indices),
                "start": starts,
                "end": starts + sizes,
            }
        )

    def _first_ids(self) -> np.ndarray:
        return np.repeat(self.passages["first_id"].to_numpy(), self.window_counts)


@dataclass(frozen=True)
class _DistributedBlocks:
    """A distributed collection of blocks. ``visit(func, schema)`` applies a function to each, reading from ``tables``.

    ``width`` is the byte width of the latest sort results, or of the deepest level's symbols. ``spread_by`` names the
    block id column, once the data is partitioned by it.
    """

    visit: Callable[[Callable[[_Block], pa.Table], str], DataFrame]
    width: int
    tables: tuple[DataFrame, ...] = ()
    spread_by: str | None = None

    def then(self, step: Callable[[_Block], None], width: int) -> _DistributedBlocks:
        """Lazily apply ``step`` to each block. It runs within whichever task visits the block."""

        def map_blocks(func: Callable[[_Block], pa.Table], schema: str) -> DataFrame:
            def process_block(block: _Block) -> pa.Table:
                step(block)
                return func(block)

            return self.visit(process_block, schema)

        return replace(self, visit=map_blocks, width=width)


@dataclass(frozen=True)
class _SuffixSorter:
    space: Workspace
    block_bytes: int

    def sort(
        self, blocks: _DistributedBlocks, depth: int, by_document: bool = False
    ) -> _DistributedBlocks:
        """Assign each ``depth``-symbol prefix of the deepest level its lexicographic name, or its minimum document id."""
        sample_depth = DifferenceCoverOrder.sample_depth(depth)
        width = blocks.width
        if sample_depth < 1:
            return self._exchange(blocks, DirectOrder(depth, width), by_document)
        if width == 1:
            # Byte triples need no naming: they already compare correctly and are shorter than any name.
            reduced = blocks.then(_Block.push_reduced, 3)
        else:
            named = self.sort(blocks.then(_Block.push_triples, 3 * width), depth=1)
            reduced = named.then(_Block.push_reduced, named.width)
        ranked = self.sort(reduced, sample_depth)
        return self._exchange(
            ranked, DifferenceCoverOrder(depth, width, ranked.width), by_document
        )

    def _exchange(
        self, blocks: _DistributedBlocks, order: SuffixOrder, by_document: bool
    ) -> _DistributedBlocks:
        """Run one distributed sample sort over the deepest level's records."""
        map_output = self._ask(blocks, order, by_document)
        counts = dict(map_output.groupBy("kind").count().collect())
        states, runs, samples = (
            map_output.filter(F.col("kind") == kind)
            for kind in ("state", "run", "sample")
        )

        splitters = self.space.spark.sparkContext.broadcast(
            _choose_splitters(samples, counts.get("sample", 0), order)
        )
        max_range_id, record_width = splitters.value.shape
        request_exchange = ShuffleExchange(
            counts.get("run", 0),
            max(4, self.block_bytes // TEXT_BYTES_PER_PACKET),
            record_width,
        )
        reply_exchange = replace(
            request_exchange,
            width=(
                _ID_BYTES
                if by_document
                else 4 + math.ceil(max_range_id.bit_length() / 8)
            ),
        )

        def partition_runs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, packed in (
                row for batch in batches for row in zip(batch["stop"], batch["content"])
            ):
                run = unpack_rows([packed.as_py()], request_exchange.width)
                yield from request_exchange.send(
                    MessageBatch.to(
                        order.ranges_of(run, splitters.value), run, block_id.as_py()
                    )
                ).to_batches()

        def merge_range(packets: pa.Table) -> pa.Table:
            requests = MessageBatch.open(packets, request_exchange.width)
            ranks, _ = order.group(requests.records)
            if by_document:
                results = _min_id_per_rank(
                    from_byte_matrix(requests.records[:, -_ID_BYTES:], "i8"), ranks
                ).take(ranks, axis=0)
            else:
                # Range id followed by local rank gives a global order without a prefix sum over all ranges.
                results = to_byte_matrix(ranks + (requests.receivers[0] << 32), ">u8")[
                    :, -reply_exchange.width :
                ]
            return reply_exchange.send(requests.reply(results))

        by_range = repartition_for_compute(
            request_exchange.deliver(runs.mapInArrow(partition_runs, PACKET_SCHEMA)),
            "stop",
        ).groupBy("stop")
        replies = self.space.save(
            reply_exchange.deliver(by_range.applyInArrow(merge_range, PACKET_SCHEMA))
        )
        self.space.drop(map_output, "kind=run")

        def map_blocks(func: Callable[[_Block], pa.Table], schema: str) -> DataFrame:
            def resume_block(rows: pa.Table) -> pa.Table:
                block = deserialize(
                    rows["content"].filter(rows["kind"].is_valid())[0].as_py()
                )
                block.receive(
                    MessageBatch.open(
                        rows.filter(rows["kind"].is_null()), reply_exchange.width
                    )
                )
                return func(block)

            if blocks.spread_by:
                # A union preserves partitioning when both inputs are partitioned the same way.
                copartitioned = states.unionByName(
                    repartition_for_compute(replies, "stop"), allowMissingColumns=True
                )
            else:
                copartitioned = repartition_for_compute(
                    states.unionByName(replies, allowMissingColumns=True), "stop"
                )
            return copartitioned.groupBy("stop").applyInArrow(resume_block, schema)

        return _DistributedBlocks(
            map_blocks, reply_exchange.width, (map_output, replies), spread_by="stop"
        )

    def _ask(
        self, blocks: _DistributedBlocks, order: SuffixOrder, by_document: bool
    ) -> DataFrame:
        """Save each block's ``state``, its sorted ``run`` and ``sample`` records from the run, partitioned by ``kind``."""
        # Target block_bytes / 2 records per range.
        sample_step = math.ceil(self.block_bytes / 2 / SAMPLES_PER_RANGE)

        def sort_and_sample(block: _Block) -> pa.Table:
            run = block.ask(order, by_document)
            sample_indices = np.random.default_rng(block.number).integers(
                len(run), size=math.ceil(len(run) / sample_step)
            )
            content = [
                serialize(block),
                pack_rows(run),
                *map(bytes, run[sample_indices]),
            ]
            kinds = ["state", "run", *["sample"] * len(sample_indices)]
            return pa.table(
                {"stop": [block.number] * len(kinds), "content": content, "kind": kinds}
            )

        rows = blocks.visit(sort_and_sample, "stop BIGINT, content BINARY, kind STRING")
        map_output = self.space.save(rows, "kind", spread_by=blocks.spread_by)
        for table in blocks.tables:
            self.space.drop(table)
        return map_output


def _choose_splitters(
    samples: DataFrame, num_samples: int, order: SuffixOrder
) -> np.ndarray:
    """Choose boundary records for evenly sized ranges, collecting at most about ``MAX_SAMPLES`` of the samples."""
    if not num_samples:
        return np.empty((0, 0), np.uint8)
    subsample = (
        samples.select("content")
        .sample(min(1.0, MAX_SAMPLES / num_samples), seed=0)
        .toArrow()
    )
    records = TextBatch.of(subsample["content"]).data.reshape(len(subsample), -1)
    ranks, distinct_indices = order.group(records)
    num_ranges = min(math.ceil(num_samples / SAMPLES_PER_RANGE), len(records))
    return records[
        distinct_indices[
            np.unique(
                np.sort(ranks)[np.arange(1, num_ranges) * len(records) // num_ranges]
            )
        ]
    ]


def _min_id_per_rank(ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum id for each rank, as a byte matrix."""
    min_ids = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, ids)
    return to_byte_matrix(min_ids, "i8")
