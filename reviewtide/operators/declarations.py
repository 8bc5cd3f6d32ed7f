"""Manually declared table schemas (rows of name, type and mode) and validation of data against them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from reviewtide.functions import conversions
from reviewtide.schemas import STATS_COLUMNS


class FieldType(NamedTuple):
    data_type: DataType
    from_text: Callable[[Column], Column]


# Type names supported in schema declarations.
FIELD_TYPES = {
    "STRING": FieldType(StringType(), lambda text: text),
    "INTEGER": FieldType(LongType(), conversions.to_integer),
    "INT64": FieldType(LongType(), conversions.to_integer),
    "FLOAT": FieldType(DoubleType(), conversions.to_float),
    "FLOAT64": FieldType(DoubleType(), conversions.to_float),
    "BOOL": FieldType(BooleanType(), conversions.to_boolean),
    "BOOLEAN": FieldType(BooleanType(), conversions.to_boolean),
    "BYTES": FieldType(BinaryType(), lambda text: text.cast("binary")),
    "DATE": FieldType(DateType(), conversions.to_date),
    "DATETIME": FieldType(TimestampNTZType(), conversions.to_local_time),
    "TIMESTAMP": FieldType(TimestampType(), conversions.to_timestamp),
    "NUMERIC": FieldType(DecimalType(38, 9), conversions.to_decimal),
}
# Modes supported in schema declarations. An empty mode means NULLABLE.
FIELD_MODES = ("", "NULLABLE", "REQUIRED", "REPEATED")
FIELD_NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
HEADER_ROW = 0

_STATISTICS_TYPES = ("INTEGER", "INT64", "FLOAT", "FLOAT64", "TIMESTAMP")


@dataclass(frozen=True)
class Field:
    """A column definition in a declared schema."""

    name: str
    type: str
    mode: str | None = None

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES or (self.mode or "") not in FIELD_MODES:
            raise ValueError(f"Unknown type or mode in {self}.")

    @property
    def data_type(self) -> DataType:
        base_type = FIELD_TYPES[self.type].data_type
        return ArrayType(base_type) if self.mode == "REPEATED" else base_type

    @property
    def is_required(self) -> bool:
        return self.mode == "REQUIRED"


def declared_schema(fields: Sequence[Field]) -> StructType:
    """Build the Spark schema for ``fields``. Fields are nullable unless required."""
    return StructType(
        [
            StructField(field.name, field.data_type, not field.is_required)
            for field in fields
        ]
    )


def validate_schema_declarations(declarations: DataFrame) -> DataFrame:
    """Return one row per declared field with its position, Spark type and first ``problem``, if any.

    ``table_created`` is true when all of the table's fields are valid, meaning it can be created.
    """
    name = F.col("field_name")
    mode = F.coalesce("field_mode", F.lit(""))
    spark_type = _switch_on_field_type(
        {
            key: F.lit(field_type.data_type.simpleString())
            for key, field_type in FIELD_TYPES.items()
        }
    )
    column_type = F.when(
        mode == "REPEATED", F.concat(F.lit("array<"), spark_type, F.lit(">"))
    ).otherwise(spark_type)
    table_window = Window.partitionBy("table_name")
    name_window = Window.partitionBy("table_name", F.lower(name)).orderBy("sheet_row")
    validation_error = (
        F.when(
            name.isNull() | ~conversions.is_full_match(name, FIELD_NAME_PATTERN),
            "bad_name",
        )
        .when(F.row_number().over(name_window) > 1, "repeated_name")
        .when(spark_type.isNull(), "bad_type")
        .when(~mode.isin(*FIELD_MODES), "bad_mode")
    )
    return (
        declarations.filter(F.col("sheet_row") != HEADER_ROW)
        .select(
            "table_name",
            F.row_number()
            .over(table_window.orderBy("sheet_row"))
            .alias("field_position"),
            "field_name",
            "field_type",
            "field_mode",
            column_type.alias("column_type"),
            (mode == "REQUIRED").alias("is_required"),
            validation_error.alias("problem"),
        )
        .withColumn("table_created", F.count("problem").over(table_window) == 0)
    )


def conform_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Convert rows to the declared schema, matching columns by name, and add ``reason`` and ``source``.

    ``reason`` is null for valid rows, and otherwise names the first field that is ``missing`` or
    has a ``bad_value``. ``source`` holds the original row. Strings are parsed strictly, other
    types are cast, and absent columns are treated as null.
    """
    errors = []
    for field in fields:
        has_value = (
            F.col("source")[field.name].isNotNull()
            if field.name in df.columns
            else F.lit(False)
        )
        error = F.when(has_value, f"bad_value:{field.name}").when(
            F.lit(field.is_required), f"missing:{field.name}"
        )
        errors.append(F.when(F.col(field.name).isNull(), error))
    typed_row = F.struct(
        *(_cast_field(df, field).alias(field.name) for field in fields)
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the conversions.
    converted = df.select(
        F.inline(F.array(typed_row)), F.struct(*df.columns).alias("source")
    )
    return converted.withColumn("reason", F.coalesce(*errors))


def conform_rows_or_fail(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the declared columns from :func:`conform_rows`, failing the job on any invalid row."""
    error_message = F.concat(
        F.lit("A row does not fit the declared schema: "), "reason"
    )
    assert_valid = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    return conform_rows(df, fields).filter(assert_valid).drop("reason", "source")


def find_schema_violations(
    staged_stats: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Report every ``missing`` or ``bad_value`` field in staged statistics, using each row's destination schema.

    A row whose destination table has no declared fields is reported once, as ``unknown_table``.
    """
    fields = declarations.filter(F.col("sheet_row") != HEADER_ROW)
    value = F.coalesce(
        *(F.when(F.col("field_name") == name, F.col(name)) for name in STATS_COLUMNS)
    )
    is_invalid = _switch_on_field_type(
        {
            key: FIELD_TYPES[key].from_text(F.col("value")).isNull()
            for key in _STATISTICS_TYPES
        }
    )
    violation = (
        F.when(F.col("sheet_row").isNull(), "unknown_table")
        .when(
            F.col("value").isNull(),
            F.when(F.col("field_mode") == "REQUIRED", "missing"),
        )
        .when(is_invalid, "bad_value")
    )
    return (
        staged_stats.withColumn(
            "table_name", F.substring_index("output_table", ".", -1)
        )
        .join(fields, "table_name", "left")
        .withColumn("value", value)
        .select(
            "row_id",
            "sheet_row",
            "field_name",
            F.explode(F.array(violation)).alias("violation"),
        )
        .filter(F.col("violation").isNotNull())
    )


def _switch_on_field_type(cases: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("field_type") == key, expr) for key, expr in cases.items())
    )


def _cast_field(df: DataFrame, field: Field) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.data_type)
    source_col = F.col(field.name)
    source_type = df.schema[field.name].dataType
    field_type = FIELD_TYPES[field.type]
    is_array = isinstance(source_type, ArrayType)
    is_string = isinstance(
        source_type.elementType if is_array else source_type, StringType
    )

    def convert(value: Column) -> Column:
        return (
            field_type.from_text(value)
            if is_string
            else value.try_cast(field_type.data_type)
        )

    if field.mode != "REPEATED":
        return convert(source_col)
    elements = F.transform(source_col if is_array else F.array(source_col), convert)
    return F.when(F.forall(elements, lambda element: element.isNotNull()), elements)
