"""Tests for the helpers that handle large or skewed inputs, and for the physical plans of key queries."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reviewtide.functions.json_text import parse_object
from reviewtide.operators import scaling
from reviewtide.operators.ranking import top_n_per_group, with_running_total
from reviewtide.plans import deliveries, history, reviews, tables
from reviewtide.plans.expected import expected_sql
from reviewtide.session import run_concurrently, session_settings, shared_folder
from tests.comparison import assert_matches_sql
from tests.rows import make_df, collect_sorted


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_mean_score_uses_one_scan_one_parse_and_one_shuffle(spark, data_dir, plan_of):
    plan = plan_of(reviews.mean_score(spark, data_dir))
    assert [
        operator
        for operator in extract_plan_operators(plan)
        if operator not in ("Project", "Filter", "Generate")
    ] == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "AdaptiveSparkPlan",
    ]
    # A single parse expression contains extra from_json calls in its branch for oversized payloads.
    assert plan.count("from_json") == parse_object("text").count("from_json")
    assert plan.count("regexp_extract(") == 1
    assert "ReadSchema: struct<payload:binary,publish_time:timestamp>" in plan


def test_group_by_url_uses_partial_aggregation_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(reviews.group_by_url(spark, data_dir))
    assert extract_plan_operators(plan).count("Exchange") == 1
    pre_shuffle_plan = plan[: plan.index("hashpartitioning")]
    assert (
        "partial_count" in pre_shuffle_plan and "collect_list" not in pre_shuffle_plan
    )


def test_historical_stats_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(history.daily_url_scores(spark, data_dir))
    )[0]
    assert (
        "GreaterThan(num_reviews,0)" in pushed_filters
        and "IsNotNull(url)" in pushed_filters
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    operators = extract_plan_operators(
        plan_of(top_n_per_group(df, ["group"], [F.col("id")], 3))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, plan_of, monkeypatch, max_bytes, join
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", max_bytes)
    joined_df = spark.range(1000).join(
        scaling.broadcast_if_small(spark.range(50)), "id"
    )
    assert join in extract_plan_operators(plan_of(joined_df))
    assert joined_df.count() == 50


@pytest.mark.parametrize(
    "query",
    [
        deliveries.repeated_payload_bursts,
        deliveries.watermark_delay_tradeoff,
        tables.route_rows_to_tables,
    ],
)
def test_results_are_unchanged_with_zero_broadcast_threshold(
    spark, data_dir, monkeypatch, query
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir)


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumn(
        "amount", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_running_total(df, [F.desc("amount"), F.asc("id")], "amount")
    sorted_rows = sorted(collect_sorted(df), key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in sorted_rows))
    expected = [
        (*row, index + 1, totals[index], totals[-1])
        for index, row in enumerate(sorted_rows)
    ]
    assert collect_sorted(ranked_df) == sorted(expected)


def test_group_totals_include_all_rows_of_skewed_group(spark):
    df = spark.range(3000).withColumn("is_hot", F.col("id") >= 2)
    totals_df = scaling.with_group_totals(
        df, ["is_hot"], "id", least=(F.min, "id"), total=(F.sum, "id")
    )
    assert collect_sorted(totals_df.groupBy("least", "total").count()) == [
        (0, 1, 2),
        (2, sum(range(2, 3000)), 2998),
    ]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_keys_across_partitions(
    spark, how
):
    join_key = F.when(F.col("id") % 3 < 2, F.col("id") % 3).otherwise(F.col("id"))
    skewed_df = spark.range(3000, numPartitions=8).select(join_key.alias("key"))
    lookup_df = spark.range(0, 3000, 2).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = scaling.salted_join(
            skewed_df,
            lookup_df,
            ["key"],
            scaling.build_hot_key_condition(skewed_df, ["key"]),
            how,
        )
        key_partitions = collect_sorted(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    assert [(key,) for key, _ in key_partitions] == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert len({partition_id for key, partition_id in key_partitions if key < 2}) > 2


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = [("a", 1), ("b", 4), ("c", 9)]
    repeated_df = scaling.repeat_rows(
        make_df(spark, counts, "name STRING, copies BIGINT"), "copies", chunk_size=4
    )
    assert collect_sorted(repeated_df.groupBy("name").count()) == counts


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = scaling.repeat_rows(
        make_df(spark, [("a", 400)], "name STRING, copies BIGINT"),
        "copies",
        chunk_size=4,
    )
    assert (
        max(
            row_count
            for _, row_count in collect_sorted(
                repeated_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 100
    )


def test_oversized_settings_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_SETTINGS_ROWS", 3)
    assert len(scaling.collect_settings(spark.range(3))) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        scaling.collect_settings(spark.range(4))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_run_concurrently_completes_remaining_actions_after_failure(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(True)], at_once=1
        )
    assert finished
