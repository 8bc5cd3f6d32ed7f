import numpy as np
import pyarrow as pa
import pytest

from reviewtide.llm.post import MessageBatch, ShuffleExchange
from reviewtide.llm.runtime import distribute_package

PARTIES = 27


@pytest.mark.parametrize("fan_out, hops", [(27, 1), (6, 2), (3, 3)])
def test_delivers_all_records_in_order_within_fan_out_limit(spark, fan_out, hops):
    distribute_package(spark)
    exchange = ShuffleExchange(PARTIES, fan_out, width=3)
    receivers = np.arange(PARTIES).repeat(2)
    records = [
        [(sender, receiver, i % 2) for i, receiver in enumerate(receivers)]
        for sender in range(PARTIES)
    ]
    sent = [
        exchange.send(MessageBatch.to(receivers, np.array(payload, np.uint8), sender))
        for sender, payload in enumerate(records)
    ]
    assert exchange.hops == hops and max(map(len, sent)) <= fan_out

    received = exchange.deliver(spark.createDataFrame(pa.concat_tables(sent))).toArrow()
    assert len(received) <= PARTIES * fan_out
    for receiver in range(PARTIES):
        batch = MessageBatch.open(
            received.filter(received["stop"].to_numpy() == receiver), exchange.width
        )
        expected = [[sender, receiver, i] for sender in range(PARTIES) for i in (0, 1)]
        assert batch.sorted_by(batch.senders).records.tolist() == expected
