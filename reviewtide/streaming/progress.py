"""Progress monitoring for the streaming queries of a job run."""

import json
import logging
import threading
import time

from pyspark.sql.streaming import StreamingQuery

_LOG = logging.getLogger(__name__)


class StreamRun:
    """The streaming queries of one job run, ordered from upstream to downstream."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        # A job resumed from a checkpoint may already have open windows.
        self.state_changed_at = time.time()
        self._reviewed: dict[str, int] = {}
        self._reviewing = threading.Lock()

    def wait_until_idle(self) -> bool:
        """Block until every query has processed all available data. Return False if the run was stopped instead."""
        for query in self.queries:
            query.processAllAvailable()
        self.review()
        return all(query.isActive for query in self.queries)

    def review(self) -> None:
        """Check the batches completed since the last call for state updates, and warn about dropped late rows."""
        with self._reviewing:
            for query in self.queries:
                for batch in self._new_batches(query):
                    state_operators = batch["stateOperators"]
                    if any(operator["numRowsUpdated"] for operator in state_operators):
                        self.state_changed_at = time.time()
                    if dropped_groups := sum(
                        operator["numRowsDroppedByWatermark"]
                        for operator in state_operators
                    ):
                        message = "Batch %d of %s dropped rows of %d groups whose window had closed."
                        _LOG.warning(
                            message, batch["batchId"], query.name, dropped_groups
                        )

    def _new_batches(self, query: StreamingQuery) -> list[dict]:
        # The public recentProgress property would make a hundred JVM calls per batch, even for those already seen.
        batches = []
        last_batch_id = self._reviewed.get(query.name, -1)
        for progress in reversed(query._jsq.recentProgress()):
            if progress.batchId() <= last_batch_id:
                break
            if "addBatch" in (batch := json.loads(progress.json()))["durationMs"]:
                batches.insert(0, batch)
        self._reviewed[query.name] = (
            batches[-1]["batchId"] if batches else last_batch_id
        )
        return batches
