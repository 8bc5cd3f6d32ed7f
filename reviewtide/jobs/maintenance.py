"""Table maintenance jobs. Each job commits its result atomically; readers see the old rows until then."""

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.times import DAY, MICROS_PER_SECOND
from reviewtide.jobs.loading import STATS_FIELDS
from reviewtide.operators.declarations import conform_rows
from reviewtide.operators.history import downsample, filter_unusable_rows
from reviewtide.operators.scaling import (
    build_hot_key_condition,
    materialize,
    salted_join,
)
from reviewtide.operators.subscriptions import with_waiting_consumers
from reviewtide.schemas import STATS_SCHEMA, STATS_COLUMNS
from reviewtide.sources.tables import Table, parse_load_id, partition_of

MERGED_STATS_SCHEMA = f"{STATS_SCHEMA}, merge_action STRING"
STATS_WITH_GRAIN_SCHEMA = f"{STATS_SCHEMA}, grain STRING"

_RESTATEMENT_KEY = ["url", "first_date"]
_RESTATEMENT_FIELDS = [
    replace(field, mode="REQUIRED") if field.name in _RESTATEMENT_KEY else field
    for field in STATS_FIELDS
]
_COMPACTED_PREFIX = "compacted-"


class VerificationError(RuntimeError):
    """Raised when rewritten files do not contain the expected rows."""


def apply_restatements(
    staged_df: DataFrame, table: Table, rejects_table: Table, load_id: str | None = None
) -> None:
    """Upsert untyped rows by ``url`` and ``first_date``, keeping the row with the highest ``row_id`` per key.

    A restatement replaces all matching rows. If the table has a ``merge_action`` column, it is set to
    ``updated`` or ``inserted``. Only the affected daily partitions are rewritten.
    """
    validated_df = conform_rows(staged_df, _RESTATEMENT_FIELDS)
    rejects_table.append(validated_df.filter(F.col("reason").isNotNull()), load_id)
    latest_row = F.max_by(F.struct(*STATS_COLUMNS), "source.row_id").alias("latest")
    latest_df = (
        validated_df.filter(F.col("reason").isNull())
        .groupBy(*_RESTATEMENT_KEY)
        .agg(latest_row)
        .select("latest.*")
    )
    table.merge(materialize(latest_df), _upsert, load_id)


def compact(table: Table) -> None:
    """Compact the partitions that have received appends since their last compaction.

    The new files replace the old ones only after they are verified to contain the same rows.
    """
    partition_by_folder = {
        folder: partition_of(folder) for folder in table.live_folders()
    }
    dirty_partitions = {
        part
        for folder, part in partition_by_folder.items()
        if not parse_load_id(folder).startswith(_COMPACTED_PREFIX)
    }
    if dirty_partitions:
        folders = [
            folder
            for folder, part in partition_by_folder.items()
            if part in dirty_partitions
        ]
        table.rewrite(
            lambda df: df,
            _COMPACTED_PREFIX + uuid.uuid4().hex,
            folders,
            verify=require_same_rows,
        )


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise ``VerificationError`` if the row counts or sums of row hashes differ. No input rows are shuffled."""
    row_hash = F.xxhash64(*old.columns, *(F.isnull(name) for name in old.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes_df = old.select(
        F.lit(1).alias("rows"), row_hash.alias("hashes")
    ).union(new.select(F.lit(-1), -row_hash))
    if any(signed_hashes_df.agg(F.sum("rows"), F.sum("hashes")).first()):
        raise VerificationError(
            "The rewritten files differ from the rows that they were to replace."
        )


def summarize_daily_partitions(table: Table) -> DataFrame:
    """Summarize the contents and file count of each daily partition of a statistics table."""
    return (
        table.scan()
        .withColumn("file", F.input_file_name())
        .groupBy(F.col("day").alias("review_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("distinct_urls"),
            F.sum("num_reviews").alias("num_reviews"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def deduplicate_table(table: Table) -> None:
    """Remove exact duplicate rows from the table."""
    table.rewrite(lambda df: df.distinct())


def apply_retention(table: Table, quarantine_table: Table) -> None:
    """Downsample rows older than the latest week to one per URL and day. Move invalid rows to ``quarantine_table``."""
    folders = table.live_folders()
    # Derive the load ID from the input folders so a retry after a failure does not quarantine rows twice.
    load_id = "retention-" + hashlib.sha256("\n".join(folders).encode()).hexdigest()
    quarantine_table.append(filter_unusable_rows(table.read(folders)), load_id)
    table.rewrite(downsample, load_id, folders)


def purge_messages(
    archive: Table,
    subscriptions_df: DataFrame,
    acks_df: DataFrame,
    retention_seconds: int = DAY,
) -> None:
    """Delete messages with no pending consumers that are more than ``retention_seconds`` older than the latest one.

    Only partitions containing expired messages are rewritten. Replaced files are deleted if this run wrote them;
    the rest are left to a retention policy, which can list them with ``archive.replaced_folders()``.
    """
    publish_micros = F.unix_micros("publish_time")
    max_publish_micros = archive.read().agg(F.max(publish_micros)).first()[0]
    if max_publish_micros is None:
        return
    is_expired = (
        publish_micros < max_publish_micros - retention_seconds * MICROS_PER_SECOND
    )

    def filter_retained_messages(messages_df: DataFrame) -> DataFrame:
        return with_waiting_consumers(messages_df, subscriptions_df, acks_df).filter(
            ~is_expired | (F.col("waiting_consumers") > 0)
        )

    archive.rewrite(
        filter_retained_messages,
        folders=archive.folders_touched_by(archive.read().filter(is_expired)),
    )
    archive.erase_own_replaced()


def _upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    keys_df = updates_df.select(*_RESTATEMENT_KEY)
    is_hot_key = build_hot_key_condition(existing_df, _RESTATEMENT_KEY)
    unchanged_df = salted_join(
        existing_df, keys_df, _RESTATEMENT_KEY, is_hot_key, "left_anti"
    )
    matched_keys_df = salted_join(
        existing_df.select(*_RESTATEMENT_KEY),
        keys_df,
        _RESTATEMENT_KEY,
        is_hot_key,
        "left_semi",
    )
    merge_actions_df = matched_keys_df.distinct().withColumn(
        "merge_action", F.lit("updated")
    )
    upserted_df = updates_df.join(merge_actions_df, _RESTATEMENT_KEY, "left").fillna(
        {"merge_action": "inserted"}
    )
    return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)
