"""Merge-on-read tables, whose update cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from reviewtide.sources.tables import Table, partition_of

LOADS_PER_COMPACTION = 100


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends batches to ``changes``. Reads merge them with ``fold``, then apply ``present``.

    ``fold`` must preserve the schema and be associative: merging incrementally must equal merging all at once.
    """

    changes: Table
    fold: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        return self.present(
            self.fold(self.changes.read()).to(self.changes.schema.toNullable())
        )

    def add(self, df: DataFrame, load_id: str) -> None:
        """Append a batch idempotently, then compact affected partitions that have reached ``LOADS_PER_COMPACTION``."""
        self.changes.append(df, load_id)
        partitions = (
            list(folders)
            for _, folders in groupby(self.changes.folders_touched_by(df), partition_of)
        )
        to_compact = [
            folder
            for folders in partitions
            if len(folders) >= LOADS_PER_COMPACTION
            for folder in folders
        ]
        if to_compact:
            self.changes.rewrite(self.fold, folders=to_compact)
