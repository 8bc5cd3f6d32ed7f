"""Shuffle billions of small records between numbered endpoints, packing many records into each Spark row.

In a direct all-to-all exchange between n endpoints, packets shrink as n grows. Each endpoint therefore sends to
at most ``fan_out`` destinations; beyond that, records are routed through relays that batch them by next hop.
Packets stay large at any scale, at the cost of one extra shuffle per factor of ``fan_out``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewtide.llm.arrays import (
    sizes_to_bounds,
    mix64,
    pack_rows,
    concat_ranges,
    find_run_bounds,
    unpack_rows,
)

PACKET_SCHEMA = "stop BIGINT, letters BINARY, content BINARY"


class MessageBatch(NamedTuple):
    """A batch of messages, each with a sender, a receiver and records stored as rows of a shared byte matrix."""

    senders: np.ndarray
    receivers: np.ndarray
    sizes: np.ndarray
    records: np.ndarray

    @classmethod
    def to(
        cls, receivers: np.ndarray, records: np.ndarray, sender: int
    ) -> MessageBatch:
        """Create one message for each run of consecutive records with the same receiver."""
        bounds = find_run_bounds(receivers)
        return cls(
            np.full(len(bounds) - 1, sender),
            receivers[bounds[:-1]],
            np.diff(bounds),
            records,
        )

    @classmethod
    def open(cls, packets: pa.Table, width: int) -> MessageBatch:
        headers = np.frombuffer(
            b"".join(packets["letters"].to_pylist()), np.int64
        ).reshape(-1, 3)
        return cls(*headers.T, unpack_rows(packets["content"].to_pylist(), width))

    def reply(self, records: np.ndarray) -> MessageBatch:
        """Build replies to the senders, with one record for each record received."""
        return MessageBatch(self.receivers, self.senders, self.sizes, records)

    def sorted_by(self, keys: np.ndarray) -> MessageBatch:
        """Return the messages sorted by ``keys``, preserving record order within each message."""
        if (keys[:-1] <= keys[1:]).all():
            return self
        order = np.argsort(keys, kind="stable")
        records = self.records.take(
            concat_ranges(sizes_to_bounds(self.sizes)[order], self.sizes[order]), axis=0
        )
        return MessageBatch(
            self.senders[order], self.receivers[order], self.sizes[order], records
        )


@dataclass(frozen=True)
class ShuffleExchange:
    """Routes records of ``width`` bytes between about ``parties`` senders and as many receivers."""

    parties: int
    fan_out: int
    width: int

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.parties)

    def send(self, messages: MessageBatch, hop: int = 1) -> pa.Table:
        """Serialize messages into ``PACKET_SCHEMA`` rows, one per next-hop destination."""
        next_hops = self._stops(messages, hop)
        messages, next_hops = messages.sorted_by(next_hops), np.sort(next_hops)
        packet_bounds = find_run_bounds(next_hops)
        message_bounds = sizes_to_bounds(messages.sizes)
        headers = np.column_stack(messages[:3])
        payloads = (
            messages.records[start:end]
            for start, end in pairwise(message_bounds[packet_bounds])
        )
        return pa.table(
            {
                "stop": next_hops[packet_bounds[:-1]],
                "letters": pa.array(
                    (
                        headers[start:end].tobytes()
                        for start, end in pairwise(packet_bounds)
                    ),
                    pa.binary(),
                ),
                "content": pa.array(map(pack_rows, payloads), pa.binary()),
            }
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Route sent packets through the relays until each packet's ``stop`` is its final receiver."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda incoming: self.send(
                MessageBatch.open(incoming, self.width), hop
            )

        for hop in range(2, self.hops + 1):
            packets = packets.groupBy("stop").applyInArrow(
                make_forwarder(hop), PACKET_SCHEMA
            )
        return packets

    def _stops(self, messages: MessageBatch, hop: int) -> np.ndarray:
        """Return each message's destination for the given hop.

        With each hop, a relay serves fewer receivers and more senders, which keeps the load roughly balanced.
        """
        if hop == self.hops:
            return messages.receivers
        base = math.ceil(self.parties ** (1 / self.hops))
        receiver_buckets = base**hop
        sender_buckets = base ** (self.hops - hop)
        receiver_hashes, sender_hashes = (
            mix64(ids.astype(np.uint64))
            for ids in (messages.receivers, messages.senders)
        )
        return (
            receiver_hashes % receiver_buckets * sender_buckets
            + sender_hashes % sender_buckets
        ).view(np.int64)
