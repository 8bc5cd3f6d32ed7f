"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, expected copies are accumulated in order of document size, starting from a random offset.
A document is sampled once for each integer that its interval crosses. Its copy count is therefore the
expected count rounded up or down, and a source misses its target by less than its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.runtime import (
    WHITESPACE_CHARS,
    to_lossless_json,
    join_lookup,
    text_or_empty,
    unwrap_row_struct,
    row_struct,
)
from reviewtide.operators.ranking import with_running_total
from reviewtide.operators.scaling import COPIES_PER_CHUNK, materialize, repeat_rows

MAX_COPIES = 3

# Maps a source's name and 1-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""
    map_items = [
        item for name, weight in weights.items() for item in (name, float(weight))
    ]
    return lambda source, rank: F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, map_items)), source), F.lit(default)
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    values = [float(weight) for weight in weights]
    return lambda source, rank: F.get(
        F.lit(values), ((rank - 1) % len(values)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``share`` times the total word count, without shuffling text.

    The total is allocated to sources by weight. Each ``target`` is capped at ``max_copies`` times ``source_size``,
    and the excess goes to the other sources. Every input row, including duplicates and null ids, yields one row with
    ``doc_id``, ``source``, its ``size`` in words and a ``digest`` of all its columns. Null is treated as a separate
    source, and rows without words are never sampled. The result does not depend on partitioning.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size")
    )
    # Non-null join key that preserves the source sort order, with nulls last.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("key")
    sizes_df = materialize(
        docs.select(
            "doc_id", "source", source_key, word_count, _row_digest()
        ).withColumn("one", F.lit(1))
    )

    totals_df = sizes_df.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources_df = with_running_total(totals_df, [F.col("key")], "rows").select(
        "key",
        "source_size",
        (F.col("running_total") - F.col("rows")).alias("rows_before"),
        weight_fn(F.col("source"), F.col("place")).cast("double").alias("weight"),
        (F.col("source_size") * max_copies).alias("most"),
    )
    sources_df = materialize(sources_df)
    words_per_weight = _solve_words_per_weight(sources_df, share)
    target = F.when(
        F.col("weight") > 0, F.least(F.col("weight") * words_per_weight, "most")
    ).otherwise(0.0)
    targets_df = sources_df.select(
        "key", "source_size", "rows_before", target.alias("target")
    )

    ranked_df = with_running_total(
        sizes_df, [F.col("key"), F.col("size"), F.col("digest")], "one"
    )
    # Expected copies are constant within a source, so the prefix sum is that value times the rank.
    # Decimal arithmetic keeps it exact.
    expected_copies = F.try_divide("target", "source_size").cast("decimal(18, 12)")
    offset = (F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(10**12)) / 10**12).cast(
        "decimal(13, 12)"
    )
    prefix_sum = (F.col("place") - F.col("rows_before")).cast(
        "decimal(15, 0)"
    ) * expected_copies + offset
    copies = (
        F.when(
            F.col("size") > 0,
            F.floor(prefix_sum) - F.floor(prefix_sum - expected_copies),
        )
        .otherwise(0)
        .cast("long")
    )
    plan_df = join_lookup(ranked_df, targets_df, ["key"])
    return plan_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "digest",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, copies_per_task: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row of ``docs`` as specified by :func:`plan_mix`, keeping all columns.

    Identical rows are deduplicated for the shuffle. Those with more than ``copies_per_task`` copies in total
    are replicated across multiple tasks.
    """
    distinct_df = docs.select(row_struct(), _row_digest()).dropDuplicates(["digest"])
    copies_df = materialize(
        plan.filter(F.col("copies") > 0)
        .groupBy("digest")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_df = distinct_df.join(copies_df.hint("merge"), "digest")
    is_hot_key = F.col("copies") > copies_per_task
    mixed_df = (
        sampled_df.filter(~is_hot_key)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row")
    )
    if copies_df.filter(is_hot_key).isEmpty():
        return unwrap_row_struct(mixed_df)
    return unwrap_row_struct(
        mixed_df.union(
            repeat_rows(
                sampled_df.filter(is_hot_key), "copies", copies_per_task
            ).select("row")
        )
    )


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight at which the targets, each capped at ``most``, sum to the total.

    Sources reach their caps in order of ``most / weight``. Assuming the first k are capped never overestimates
    the solution, and the correct k gives it exactly, so the solution is the maximum over all k.
    """
    weighted_df = sources_df.filter(F.col("weight") > 0)
    order = [F.col("most") / F.col("weight"), F.col("key")]
    running_caps_df = with_running_total(weighted_df, order, "most").withColumn(
        "full", F.col("running_total") - F.col("most")
    )
    running_weights_df = with_running_total(
        running_caps_df.select("key", "most", "weight", "full"), order, "weight"
    )
    target_words = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    uncapped_weight = F.col("grand_total") - F.col("running_total") + F.col("weight")
    return (
        running_weights_df.agg(
            F.max((target_words - F.col("full")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )


def _row_digest() -> Column:
    return F.unhex(F.sha2(to_lossless_json(F.struct("*")), 256)).alias("digest")
