"""Tests for tables, warehouse name resolution and Spark catalog registration."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewtide.deployment import Deployment
from reviewtide.schemas import STATS_SCHEMA, WINDOW_STATS_SCHEMA
from reviewtide.sources.locations import Location, folder_name, folder_name_column
from reviewtide.sources.tables import SchemaMismatchError, by_day, by_hash
from reviewtide.sources.warehouse import TableName
from tests.odd_rows import NAMES
from tests.rows import DAY, make_df, make_stats_row, collect_sorted, make_stats_df

NULL_DATE_PARTS = (None, None, None, None, None)


@pytest.fixture(params=["flat", "by day"])
def table(request, deployment):
    partitioning = by_day("first_date") if request.param == "by day" else None
    return deployment.warehouse.table("reviews.stats", STATS_SCHEMA, partitioning)


def test_new_table_is_empty_with_declared_schema(spark, table):
    assert table.read().dtypes == make_stats_df(spark, []).dtypes
    assert table.read().count() == 0


def test_append_adds_rows_unless_load_id_is_duplicate(spark, table):
    stats_df = make_stats_df(spark, [NULL_DATE_PARTS, make_stats_row("a", 1, 1.0)])
    for load_id in (None, None, "batch/1", "batch/1"):
        table.append(stats_df, load_id)
    assert (
        collect_sorted(table.read())
        == [NULL_DATE_PARTS] * 3 + [make_stats_row("a", 1, 1.0)] * 3
    )
    assert collect_sorted(table.read_load("batch/1")) == collect_sorted(stats_df)


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    table.append(make_stats_df(spark, [make_stats_row("a", 1, 1.0)]))
    with pytest.raises(PySparkException, match="out of luck"):
        table.rewrite(lambda df: df.withColumn("url", F.raise_error("out of luck")))
    assert collect_sorted(table.read()) == [make_stats_row("a", 1, 1.0)]
    assert table.location.find("_staging*") == []


def test_rewrite_preserves_concurrent_appends_and_deletes_no_files(spark, table):
    table.append(make_stats_df(spark, [make_stats_row("old", 1, 1.0)]))
    original_files = set(Path(table.location.path).rglob("*.parquet"))

    def transform_with_concurrent_append(df):
        table.append(make_stats_df(spark, [make_stats_row("meanwhile", 1, 1.0)]))
        return df.withColumn("url", F.lit("rewritten"))

    table.rewrite(transform_with_concurrent_append)
    assert collect_sorted(table.read(), "url") == [("meanwhile",), ("rewritten",)]
    assert all(file.exists() for file in original_files)
    assert len(table.replaced_folders()) == 1


def test_rewrite_fails_when_concurrent_rewrite_commits_first(spark, table):
    table.append(make_stats_df(spark, [make_stats_row("a", 1, 1.0)]))

    def transform_with_concurrent_rewrite(df):
        table.rewrite(lambda current_df: current_df)
        return df

    with pytest.raises(RuntimeError, match="Another job"):
        table.rewrite(transform_with_concurrent_rewrite)
    assert table.read().count() == 1


def test_multi_partition_load_is_atomic_and_listing_prunes_partitions(
    spark, deployment, monkeypatch
):
    table = deployment.warehouse.table(
        "reviews.stats", STATS_SCHEMA, by_day("first_date")
    )
    rows = [make_stats_row("a", 1, 1.0), make_stats_row("b", 1, 1.0, DAY)]
    original_move_to = Location.move_to
    original_find = Location.find
    glob_patterns = []

    def fail_on_second_day(source, target):
        if "2024-03-02" in target.path:
            raise OSError("lost midway")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost midway"):
        patch.setattr(Location, "move_to", fail_on_second_day)
        table.append(make_stats_df(spark, rows), "load")
    assert table.live_folders() == []
    table.append(make_stats_df(spark, rows), "load")
    assert collect_sorted(table.read()) == rows

    monkeypatch.setattr(
        Location,
        "find",
        lambda location, pattern: glob_patterns.append(pattern)
        or original_find(location, pattern),
    )
    assert collect_sorted(table.read(table.live_folders(["2024-03-01"]))) == rows[:1]
    assert not any("day=*" in pattern for pattern in glob_patterns)


def test_externally_written_files_are_never_hidden(spark, deployment):
    make_stats_df(spark, [make_stats_row("a", 1, 1.0)]).write.parquet(
        deployment.warehouse.location("reviews.plain").path
    )
    with pytest.raises(SchemaMismatchError, match="another tool"):
        deployment.warehouse.table("reviews.plain", STATS_SCHEMA)
    assert collect_sorted(
        deployment.warehouse.output("reviews.plain", STATS_SCHEMA).read()
    ) == [make_stats_row("a", 1, 1.0)]


def test_existing_table_must_match_declared_schema_and_partitioning(deployment):
    deployment.warehouse.table("reviews.stats", STATS_SCHEMA, by_hash("url", 4))
    for schema, num_buckets in ((WINDOW_STATS_SCHEMA, 4), (STATS_SCHEMA, 8)):
        with pytest.raises(SchemaMismatchError):
            deployment.warehouse.table(
                "demo-main:reviews.stats", schema, by_hash("url", num_buckets)
            )


def test_append_enforces_not_null_constraint(spark, deployment):
    table = deployment.warehouse.table("reviews.urls", "url STRING NOT NULL")
    with pytest.raises(PySparkException, match="no url"):
        table.append(
            make_stats_df(spark, [make_stats_row("a", 1, 1.0), NULL_DATE_PARTS])
        )
    assert table.read().count() == 0


def test_parses_and_validates_table_names(deployment):
    assert deployment.warehouse.parse_name("a.b") == TableName("demo-main", "a", "b")
    assert deployment.warehouse.parse_name("my-lab:a.b") == TableName(
        "my-lab", "a", "b"
    )
    for name in ("b", "p:b", "p.a.b", "a.b\n", "a-x.b", " a.b"):
        with pytest.raises(ValueError, match="neither"):
            deployment.warehouse.parse_name(name)


def test_folder_names_are_path_safe_unique_and_match_in_python_and_spark(spark):
    names = [*NAMES, "", ".", "line\n"]
    folder_names_df = make_df(spark, zip(names), "name STRING").select(
        "name", folder_name_column(F.col("name"))
    )
    assert dict(folder_names_df.collect()) == {
        name: folder_name(name) for name in names
    }
    assert len({folder_name(name) for name in names}) == len(names)
    assert not any(
        "/" in folder_name(name) or folder_name(name)[0] in "._" for name in names
    )


def test_sql_reads_current_snapshot_of_catalog_table(spark, tmp_path, monkeypatch):
    def open_table(root):
        warehouse = Deployment(
            spark, str(tmp_path / root), catalog_prefix="listed"
        ).warehouse
        return warehouse.table("reviews.stats", STATS_SCHEMA, by_day("first_date"))

    def query_urls():
        return collect_sorted(spark.sql("SELECT url FROM listed_reviews.stats"))

    table = open_table("one")
    table.append(
        make_stats_df(
            spark,
            [
                NULL_DATE_PARTS,
                make_stats_row("old", 1, 1.0),
                make_stats_row("kept", 1, 1.0, DAY),
            ],
        )
    )
    assert query_urls() == [(None,), ("kept",), ("old",)]
    original_sql, snapshots = spark.sql, set()

    def run_sql_and_record_snapshot(statement):
        result_df = original_sql(statement)
        snapshots.add(tuple(collect_sorted(spark.table("listed_reviews.stats"), "url")))
        return result_df

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_record_snapshot)
        table.replace_partitions(
            make_stats_df(
                spark,
                [("undated", *NULL_DATE_PARTS[1:]), make_stats_row("new", 1, 1.0)],
            )
        )
    assert snapshots == {
        ((None,), ("kept",), ("old",)),
        (("kept",), ("new",), ("undated",)),
    }
    assert query_urls() == [("kept",), ("new",), ("undated",)]

    spark.sql("DROP VIEW listed_reviews.stats")
    open_table("one")
    assert query_urls() == [("kept",), ("new",), ("undated",)]
    with pytest.raises(ValueError, match="another table"):
        open_table("two")
