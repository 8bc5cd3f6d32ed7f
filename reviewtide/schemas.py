"""Schemas shared across jobs, as Spark DDL strings."""

# One row per message delivery.
MESSAGE_SCHEMA = "message_id STRING, topic STRING, payload BINARY, publish_time TIMESTAMP, arrival_time TIMESTAMP"
MESSAGE_COLUMNS = ("message_id", "topic", "payload", "publish_time", "arrival_time")
REJECTED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"

# The columns of the statistics table.
STATS_SCHEMA = "url STRING, num_reviews BIGINT, score DOUBLE, first_date TIMESTAMP, last_date TIMESTAMP"
STATS_COLUMNS = ("url", "num_reviews", "score", "first_date", "last_date")
WINDOW_STATS_SCHEMA = f"window_start TIMESTAMP, {STATS_SCHEMA}"
BOUNDED_STATS_SCHEMA = f"window_start TIMESTAMP, window_end TIMESTAMP, {STATS_SCHEMA}"
REJECTED_STATS_SCHEMA = f"table_folder STRING, violation STRING, {WINDOW_STATS_SCHEMA}"
JOB_STATS_SCHEMA = f"job_id STRING, {WINDOW_STATS_SCHEMA}"

# Store the integer count of positive reviews so rows can be re-aggregated without rounding error.
WINDOW_TOTALS_SCHEMA = f"{WINDOW_STATS_SCHEMA}, positives BIGINT"
