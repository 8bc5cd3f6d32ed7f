"""End-to-end CLI tests, from publishing input files to compacting the output table."""

from reviewtide.cli import main
from reviewtide.jobs.loading import STATS_FIELDS
from reviewtide.operators.declarations import declared_schema
from reviewtide.schemas import JOB_STATS_SCHEMA, STATS_SCHEMA
from reviewtide.sources.tables import by_day
from reviewtide.streaming.statistics import get_rejected_statistics_table
from tests.rows import timestamp_at, make_messages_df, review, collect_sorted


def test_publish_run_and_compact(spark, deployment, tmp_path):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    (input_dir / "one.txt").write_text('{\n  "url": "a", "review": "positive"\n}')
    (input_dir / "two.txt").write_text('{"url": "a", "review": "negative"}')
    root_args = ["--root", deployment.root.path]
    topic_args = ["--topic", "reviews"]

    main(["subscribe", "reader", *root_args, *topic_args], spark)
    main(["publish", str(input_dir), *root_args, *topic_args], spark)
    main(
        [
            "run",
            "reader",
            "--table",
            "a.streamed",
            "--until",
            "drained",
            *root_args,
            *topic_args,
        ],
        spark,
    )
    main(["fill", "--table", "a.filled", *root_args, *topic_args], spark)
    main(["compact", "--table", "a.streamed", *root_args], spark)

    for name in ("a.streamed", "a.filled"):
        table = deployment.warehouse.table(name, STATS_SCHEMA, by_day("first_date"))
        assert collect_sorted(table.read(), "url", "num_reviews", "score") == [
            ("a", 2, 0.5)
        ]


def test_commands_support_provisioned_tables(spark, deployment, data_dir, tmp_path):
    settings_path = tmp_path / "jobs.csv"
    subscriptions_path = tmp_path / "subscriptions.csv"
    settings_path.write_text(
        "job_id,topic,input_subscription,output_table,window_interval\nj,reviews,s,a.url_stats,60\n"
    )
    subscriptions_path.write_text("subscription_name,topic,created_at\n")
    (tmp_path / "drop").mkdir()
    for name, url in {"named": '"a"', "nameless": "null"}.items():
        (tmp_path / "drop" / name).write_text(f'{{"url": {url}, "review": "positive"}}')
    root_args = ["--root", deployment.root.path]
    topic_args = ["--topic", "reviews"]
    table_args = ["--table", "a.url_stats"]

    main(
        [
            "provision",
            f"{data_dir}/schema_fields.parquet",
            "--dataset",
            "a",
            *root_args,
        ],
        spark,
    )
    main(["publish", str(tmp_path / "drop"), *root_args, *topic_args], spark)
    main(
        ["run", "job", "--until", "drained", *root_args, *topic_args, *table_args],
        spark,
    )
    main(
        [
            "run-configured",
            str(settings_path),
            str(subscriptions_path),
            "--until",
            "drained",
            *root_args,
        ],
        spark,
    )
    main(["fill", *root_args, *topic_args, *table_args], spark)
    main(["compact", *root_args, *table_args], spark)

    stats_table = deployment.warehouse.table(
        "a.url_stats", declared_schema(STATS_FIELDS)
    )
    assert collect_sorted(stats_table.read(), "url", "num_reviews") == [("a", 1)] * 3
    assert len(stats_table.live_folders()) == 1
    assert (
        collect_sorted(
            get_rejected_statistics_table(deployment.warehouse).read(), "violation"
        )
        == [("missing:url",)] * 3
    )


def test_publish_only_new_skips_already_published_files(spark, deployment, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("first", "second"):
        (tmp_path / "drop" / name).write_text(name)
        main(
            [
                "publish",
                str(tmp_path / "drop"),
                "--only-new",
                "--root",
                deployment.root.path,
                "--topic",
                "t",
            ],
            spark,
        )
    assert collect_sorted(deployment.broker.topic("t").read(), "payload") == [
        (b"first",),
        (b"second",),
    ]


def test_jobs_can_be_configured_in_csv_files(spark, deployment, tmp_path):
    settings_path = tmp_path / "jobs.csv"
    subscriptions_path = tmp_path / "subscriptions.csv"
    settings_path.write_text(
        "job_id,topic,input_subscription,output_table,window_interval\nhours,reviews,s,a.b,3600\n"
    )
    subscriptions_path.write_text(
        "subscription_name,topic,created_at\ns,reviews,2024-03-01T00:01:00Z\n"
    )
    deployment.broker.publish(
        make_messages_df(spark, [review("too early"), review("a", published=60)])
    )
    root_path = deployment.root.path
    main(
        [
            "run-configured",
            str(settings_path),
            str(subscriptions_path),
            "--root",
            root_path,
            "--until",
            "caught-up",
        ],
        spark,
    )
    table = deployment.warehouse.table("a.b", JOB_STATS_SCHEMA, by_day("first_date"))
    assert collect_sorted(table.read(), "job_id", "window_start", "url") == [
        ("hours", timestamp_at(0), "a")
    ]


def test_provision_reports_ready_tables_and_schema_errors(
    spark, deployment, data_dir, capsys
):
    main(
        [
            "provision",
            f"{data_dir}/schema_fields.parquet",
            "--dataset",
            "a",
            "--root",
            deployment.root.path,
        ],
        spark,
    )
    report = capsys.readouterr().out
    assert "Url_Stats: ready" in report
    assert "b: field 1 has the problem bad_name" in report


def test_query_writes_all_result_rows(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "watermark_delay_tradeoff",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6
