"""Streaming job options and the Spark settings derived from them."""

from dataclasses import dataclass

from reviewtide.sources.locations import Location

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_STREAMING = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge reviews into sessions before the shuffle to reduce skew from hot URLs.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. The defaults suit a live topic.

    Attributes:
        lateness_seconds: Allowed lateness (watermark delay) relative to the latest message. If
            None, messages never close a window; only heartbeats do.
        clock: The column to use as processing time, or None for the wall clock.
        batch_bytes_per_core: Approximate input size of a micro-batch per core, or None for no limit.
        state_partitions: Number of state store partitions; defaults to the session's shuffle
            partitions. It cannot be changed after the job's first run.
    """

    lateness_seconds: int | None = 60
    clock: str | None = None
    batch_bytes_per_core: int | None = BATCH_BYTES_PER_CORE
    state_partitions: int | None = None


def query_settings(options: StreamOptions, checkpoint_dir: Location) -> dict[str, str]:
    """Return the Spark settings for a job's queries. State store settings in the session take precedence."""
    defaults = dict(_DEFAULTS)
    if checkpoint_dir.uri.startswith("file:"):
        # On a mounted filesystem, the default checkpoint file manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    settings = {
        key: value
        for key, value in defaults.items()
        if checkpoint_dir.spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings
