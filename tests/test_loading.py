"""Tests for declared schemas, row loading and table routing."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reviewtide.jobs.loading import (
    STATS_FIELDS,
    load_rows,
    provision_tables,
    route_rows,
    find_non_stats_sheets,
)
from reviewtide.operators import scaling
from reviewtide.operators.declarations import (
    Field,
    conform_rows,
    conform_rows_or_fail,
    declared_schema,
)
from reviewtide.sources.inputs import INPUT_SCHEMAS
from tests.rows import make_df, collect_sorted


def sheets(spark, *rows):
    return make_df(spark, rows, INPUT_SCHEMAS["schema_fields"])


def test_field_mode_determines_nullability_and_array_type():
    fields = [
        Field("a", "INTEGER", "REQUIRED"),
        Field("b", "FLOAT64", ""),
        Field("c", "BYTES", "REPEATED"),
    ]
    schema = declared_schema(fields)
    assert schema.simpleString() == "struct<a:bigint,b:double,c:array<binary>>"
    assert [field.nullable for field in schema] == [False, True, True]


@pytest.mark.parametrize(
    "declaration", [("GEOGRAPHY", ""), ("string", ""), ("STRING", "OPTIONAL")]
)
def test_unknown_field_type_or_mode_raises(declaration):
    with pytest.raises(ValueError, match="Unknown"):
        Field("a", *declaration)


@pytest.mark.parametrize(
    ("field_type", "good", "bad"),
    [
        (
            "INT64",
            {"-007": -7, "9" * 18: 10**18 - 1},
            ["", " 7", "+7", "12.0", "7\n", "9" * 19],
        ),
        (
            "FLOAT",
            {"5e-1": 0.5, "-1": -1.0},
            ["NaN", "0.5f", ".5", "01", "1e999", "0,75"],
        ),
        ("BOOL", {"TRUE": True, "false": False}, ["yes", "1"]),
        ("NUMERIC", {"-1.25": Decimal("-1.25")}, ["1e3", "0.1234567891"]),
        ("DATE", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024-2-9"]),
        (
            "DATETIME",
            {"2024-02-29 01:02:03": datetime(2024, 2, 29, 1, 2, 3)},
            ["2024-02-29"],
        ),
        (
            "TIMESTAMP",
            {
                "60": datetime(1970, 1, 1, 0, 1),
                "2024-02-29 01:00:00": datetime(2024, 2, 29, 1),
            },
            ["1" * 13],
        ),
        ("BYTES", {"é": b"\xc3\xa9"}, []),
    ],
)
def test_strings_are_cast_strictly(spark, field_type, good, bad):
    conformed_df = conform_rows(
        make_df(spark, zip([*good, *bad]), "value STRING"), [Field("value", field_type)]
    )
    outcomes = {
        row.source.value: row.reason or row.value for row in conformed_df.collect()
    }
    assert outcomes == good | dict.fromkeys(bad, "bad_value:value")


def test_conforms_typed_repeated_and_missing_columns(spark):
    df = make_df(
        spark,
        [(1, ["2", "3"], "x"), (4, ["five"], None)],
        "size INT, stars ARRAY<STRING>, tag STRING",
    )
    fields = [
        Field("size", "FLOAT"),
        Field("stars", "INT64", "REPEATED"),
        Field("tag", "STRING", "REPEATED"),
    ]
    assert collect_sorted(
        conform_rows(df, [*fields, Field("day", "DATE")]).drop("source")
    ) == [
        (1.0, [2, 3], ["x"], None, None),
        (4.0, None, None, None, "bad_value:stars"),
    ]


def test_conform_rows_or_fail_raises_on_null_required_field(spark):
    with pytest.raises(PySparkException, match="missing:url"):
        conform_rows_or_fail(
            make_df(spark, [("a",), (None,)], "url STRING"), STATS_FIELDS
        ).count()


def test_repeated_load_appends_valid_and_rejected_rows(spark, deployment):
    df = make_df(
        spark,
        [(1, "a", "2"), (2, None, "2"), (3, "c", "")],
        "row_id BIGINT, url STRING, num_reviews STRING",
    )
    for _ in range(2):
        table, rejects_table = load_rows(
            df, STATS_FIELDS, deployment.warehouse, "reviews.stats"
        )
    assert collect_sorted(table.read()) == [("a", 2, None, None, None)] * 2
    reasons = collect_sorted(rejects_table.read(), "source.row_id", "reason")
    assert reasons == [(2, "missing:url")] * 2 + [(3, "bad_value:num_reviews")] * 2
    for file in Path(table.location.path).rglob("*.parquet"):
        undeclared = pq.ParquetFile(file).read().drop_columns(table.schema.names)
        assert all(column.null_count == len(column) for column in undeclared.columns)


def test_reprovisioning_preserves_rows_and_reports_schema_mismatch(spark, deployment):
    unchanged_fields = [
        ("steady", 2, "b", "INT64", None),
        ("steady", 1, "a", "STRING", "REQUIRED"),
        ("steady", 0, "", "", ""),
    ]
    initial_fields_df = sheets(
        spark,
        *unchanged_fields,
        ("changed", 1, "a", "STRING", ""),
        ("unsound", 1, "a b", "STRING", "")
    )
    tables = provision_tables(initial_fields_df, deployment.warehouse, "reviews").tables
    assert sorted(tables) == ["changed", "steady"]
    assert tables["steady"].read().dtypes == [("a", "string"), ("b", "bigint")]
    tables["steady"].append(make_df(spark, [("x", 1)], "a STRING, b BIGINT"))

    reprovisioned = provision_tables(
        sheets(spark, *unchanged_fields, ("changed", 1, "a", "DATE", "")),
        deployment.warehouse,
        "reviews",
    )
    assert collect_sorted(reprovisioned.tables["steady"].read()) == [("x", 1)]
    assert list(reprovisioned.mismatched) == ["changed"]


def test_sheets_incompatible_with_stats_schema_are_reported_with_reason(spark):
    def make_sheet_rows(name, fields):
        return [
            (name, row_number, field.name, field.type, field.mode)
            for row_number, field in enumerate(fields, 1)
        ]

    rows = [
        *make_sheet_rows("fits", STATS_FIELDS[::-1]),
        *make_sheet_rows("short", STATS_FIELDS[1:]),
        ("bare", 0, "name", "type", "mode"),
    ]
    rows += [
        *make_sheet_rows("wide", [*STATS_FIELDS, Field("day", "DATE")]),
        *make_sheet_rows("twice", STATS_FIELDS * 2),
    ]
    reasons = dict(collect_sorted(find_non_stats_sheets(sheets(spark, *rows))))
    assert reasons.pop("short") == reasons.pop("bare") == "lacks url string"
    assert reasons == {"wide": "adds day date", "twice": "repeated_name"}


def test_routing_appends_to_any_number_of_destination_tables(
    spark, deployment, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_SETTINGS_ROWS", 1)
    warehouse = deployment.warehouse
    destinations = ["a.b", "demo-main:a.b", "lab:a.b", "a.", None]
    df = make_df(spark, enumerate(destinations), "row_id BIGINT, output_table STRING")
    quarantine_table = warehouse.table("quarantine.rows", df.schema)
    for load_id in ("first", "second", "second"):
        assert route_rows(df, warehouse, quarantine_table, load_id).count() == len(
            destinations
        )
    assert (
        collect_sorted(warehouse.table("a.b", df.schema).read())
        == [(0, "a.b")] * 2 + [(1, "demo-main:a.b")] * 2
    )
    assert (
        collect_sorted(warehouse.table("lab:a.b", df.schema).read(), "row_id")
        == [(2,)] * 2
    )
    assert collect_sorted(quarantine_table.read(), "row_id") == [(3,), (3,), (4,), (4,)]
