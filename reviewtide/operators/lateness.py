"""Identify the deliveries a watermark would drop, based on stored messages.

A delivery's watermark is the latest publish time that arrived strictly before it. That is a running
maximum over a whole topic, so it is computed in two stages: across time slots of a few seconds, then across
the distinct arrival times within each slot. Both are bounded by elapsed time, regardless of message volume.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    window_end,
    window_index,
)
from reviewtide.operators.scaling import (
    broadcast_if_small,
    build_hot_key_condition,
    salted_join,
)

CANDIDATE_DELAYS = (0, 10, MINUTE, 5 * MINUTE, HOUR, DAY)

_SLOT_SECONDS = 10


def find_late_deliveries(
    messages: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Return the deliveries that arrived after their topic's watermark reached the end of their window."""
    arrivals = messages.withColumn("slot", window_index("arrival_time", _SLOT_SECONDS))
    preceding_slots = (
        Window.partitionBy("topic")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_watermarks = (
        arrivals.groupBy("topic", "slot")
        .agg(F.max("publish_time").alias("newest"))
        .select("topic", "slot", F.max("newest").over(preceding_slots).alias("carried"))
    )
    preceding_arrivals = (
        Window.partitionBy("topic", "slot")
        .orderBy("arrival_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_arrivals = (
        arrivals.groupBy("topic", "slot", "arrival_time")
        .agg(
            F.min("publish_time").alias("oldest"), F.max("publish_time").alias("newest")
        )
        .join(slot_watermarks, ["topic", "slot"])
        .withColumn(
            "watermark_time",
            F.greatest("carried", F.max("newest").over(preceding_arrivals)),
        )
        .filter(window_end("oldest", window_seconds) <= F.col("watermark_time"))
        .select("topic", "arrival_time", "watermark_time")
    )
    join_keys = ["topic", "arrival_time"]
    return (
        salted_join(
            messages.drop("payload"),
            late_arrivals,
            join_keys,
            build_hot_key_condition(messages, join_keys),
            "inner",
        )
        .withColumn("window_end", window_end("publish_time", window_seconds))
        .select(
            "topic",
            "message_id",
            "publish_time",
            "arrival_time",
            "window_end",
            "watermark_time",
        )
        .withColumn("late_micros", micros_between("window_end", "watermark_time"))
        .filter(F.col("late_micros") >= 0)
    )


def count_late_by_delay(
    messages: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Count the late deliveries and affected windows for each watermark delay.

    A delivery is late if and only if it arrives after its window has closed. Close times are computed
    first, one row per window, so the deliveries themselves are never sorted or shuffled.
    """
    late_per_window = (
        messages.withColumn("window", window_index("publish_time", window_seconds))
        .join(
            broadcast_if_small(
                _compute_window_close_times(messages, delays, window_seconds)
            ),
            "window",
        )
        .groupBy("window")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(F.col("arrival_time") > F.col(f"closes_{delay}")).alias(
                    f"late_{delay}"
                )
                for delay in delays
            ),
        )
    )
    delay_metrics = (
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum(f"late_{delay}")).alias("late_rows"),
            F.zeroifnull(F.sum(f"late_{delay}") / F.sum("rows")).alias("late_share"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("windows_hit"),
        )
        for delay in delays
    )
    return late_per_window.agg(F.array(*delay_metrics).alias("losses")).select(
        F.inline("losses")
    )


def _compute_window_close_times(
    messages: DataFrame, delays: Sequence[int], window_seconds: int
) -> DataFrame:
    """For each window and delay, find the first arrival of a message published at or after window end + delay."""
    step_seconds = math.gcd(window_seconds, *delays)
    first_arrivals = (
        messages.groupBy(
            (window_index("publish_time", step_seconds) * step_seconds).alias(
                "published"
            )
        )
        .agg(F.min("arrival_time").alias("arrival_time"))
        .withColumn("delay", F.explode(F.lit(list(delays))))
    )
    # Emit two rows per publish time: the latest window it closes, and a placeholder so its own window has a row.
    last_closed = F.floor((F.col("published") - F.col("delay")) / window_seconds) - 1
    current = F.floor(F.col("published") / window_seconds)
    close_events = F.stack(
        F.lit(2), last_closed, F.col("arrival_time"), current, F.lit(None)
    ).alias("window", "closes")
    current_and_later = Window.partitionBy("delay").orderBy(F.desc("window"))
    return (
        first_arrivals.select("delay", close_events)
        .groupBy("delay", "window")
        .agg(F.min("closes").alias("closes"))
        .withColumn("closes", F.min("closes").over(current_and_later))
        .groupBy("window")
        .agg(
            *(
                F.min(F.when(F.col("delay") == delay, F.col("closes"))).alias(
                    f"closes_{delay}"
                )
                for delay in delays
            )
        )
    )
