"""The main streaming job, which aggregates review messages into one statistics row per URL and window."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.deployment import Deployment
from reviewtide.functions.times import MINUTE, window_width
from reviewtide.operators.reviews import parse_reviews, with_processing_time, with_score
from reviewtide.schemas import (
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_STATS_SCHEMA,
    STATS_SCHEMA,
    STATS_COLUMNS,
)
from reviewtide.sources.broker import Topic
from reviewtide.sources.tables import Table, route_to_tables, by_day
from reviewtide.sources.warehouse import TableName, Warehouse
from reviewtide.streaming.job import StreamJob
from reviewtide.streaming.options import StreamOptions

OnInvalid = Literal["quarantine", "fail", "skip"]

QUARANTINE_DATASET = "quarantine"
_SCORED_SCHEMA = (
    "url STRING, score DOUBLE, processing_time BIGINT, publish_time TIMESTAMP"
)


def get_rejected_statistics_table(warehouse: Warehouse) -> Table:
    """Return the table of statistics rows missing a required value, with their ``table_folder`` and ``violation``."""
    return warehouse.table(
        "rejects.statistics", REJECTED_STATS_SCHEMA, by_day("window_start")
    )


class StatisticsJob(StreamJob):
    """Appends each URL's count, mean score and first and last processing time when a window closes.

    The topic, subscription, dataset and table are created if missing. A new table uses the given ``schema``,
    which may add ``window_start``, ``window_end``, ``positives`` and ``job_id`` to the five standard columns.
    An existing table, even one created externally, keeps its rows and layout and must have those five columns.
    Rows missing a required value go to :func:`get_rejected_statistics_table`. ``further_tables`` get the same rows.

    Invalid messages are routed to the table ``quarantine.<name>``, and each payload is read and parsed once.
    With ``on_error="fail"`` they fail the job instead. With ``"skip"`` they are dropped, which is
    useful when another job already quarantines the topic's invalid messages.
    """

    def __init__(
        self,
        deployment: Deployment,
        name: str,
        topic: Topic | str,
        output_table: TableName | str,
        window_seconds: float = MINUTE,
        *,
        subscription: str | None = None,
        options: StreamOptions | None = None,
        schema: str = STATS_SCHEMA,
        on_error: OnInvalid = "quarantine",
        further_tables: Sequence[TableName | str] = (),
    ) -> None:
        if on_error not in get_args(OnInvalid):
            raise ValueError(
                f"on_error must be one of {get_args(OnInvalid)}, not {on_error!r}."
            )
        width = window_width(window_seconds)
        super().__init__(deployment, name, topic, subscription, options)
        saved_width = self.progress.write_json_once("window_seconds.json", width)
        if saved_width != width:
            raise ValueError(
                f"Job {name!r} has open windows of {saved_width} seconds; use a new name for {width}."
            )
        table_names = (output_table, *further_tables)
        self.tables = [
            self.warehouse.output(table_name, schema, by_day("first_date"))
            for table_name in table_names
        ]
        self.table = self.tables[0]
        quarantine_name = TableName(
            self.warehouse.default_project, QUARANTINE_DATASET, name
        )
        self.quarantine = self.warehouse.table(
            quarantine_name, REJECTED_MESSAGE_SCHEMA, by_day("publish_time")
        )

        reviews = (
            self._sorted_reviews()
            if on_error == "quarantine"
            else self.reviews(on_error)
        )
        self._append(self.statistics(reviews, width).withColumn("job_id", F.lit(name)))

    def _sorted_reviews(self) -> DataFrame:
        """Return valid reviews. Invalid ones are quarantined before windowing, so they are never delayed or late."""

        def route_batch(batch_df: DataFrame, valid_table: Table, load_id: str) -> None:
            route_to_tables(
                batch_df,
                F.col("reason").isNotNull(),
                [valid_table, self.quarantine],
                load_id,
            )

        parsed_df = with_processing_time(
            with_score(parse_reviews(self.messages())), self.options.clock
        )
        return self.relay(
            parsed_df.drop("review", "review_type"), _SCORED_SCHEMA, route_batch
        )

    def _append(self, stats_df: DataFrame) -> None:
        conformed_dfs = [table.fit(stats_df, STATS_COLUMNS) for table in self.tables]
        if len(self.tables) == 1 and not self.table.required_columns:
            self.append_to(self.table, "statistics", conformed_dfs[0])
            return
        rejected_table = get_rejected_statistics_table(self.warehouse)

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            for i, table in enumerate(self.tables):
                output_df = table.fit(batch_df, STATS_COLUMNS).withColumn(
                    "table_folder", F.lit(table.location.path)
                )
                route_to_tables(
                    output_df,
                    F.col("violation").isNotNull(),
                    [table, rejected_table],
                    f"{load_id}-{i}",
                )

        self.for_each_batch("statistics", stats_df, write_batch)
