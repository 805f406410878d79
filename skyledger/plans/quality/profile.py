"""Column profiling for the weather table and schema drift detection for topic payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from skyledger.functions.columns import quoted
from skyledger.functions.documents import flatten_json
from skyledger.functions.numbers import finite
from skyledger.functions.text import decode_utf8
from skyledger.jobs import job
from skyledger.operators.joins import union_all
from skyledger.operators.json_keys import json_shapes, shape_members
from skyledger.schema import WEATHER_COLUMNS
from skyledger.sources.datasets import read_messages, read_responses, read_weather


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, and value range or maximum length.

    Columns of the same type share one value-count aggregation. Each column is read once, and only each
    task's distinct values are shuffled.
    """
    names_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        names_by_type.setdefault(field.dataType, []).append(field.name)
    return union_all(
        _profile_columns_of_type(df, names, data_type)
        for data_type, names in names_by_type.items()
    )


def _profile_columns_of_type(
    df: DataFrame, names: Sequence[str], data_type: DataType
) -> DataFrame:
    unpivoted = df.select(
        F.posexplode(F.array(*map(quoted, names))).alias("position", "value"),
        F.lit(1).alias("rows"),
    )
    # A zero-count placeholder row per column keeps every column in the result when the input is empty.
    placeholders = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS position", "0 AS rows"
    )
    value_counts = (
        union_all([unpivoted, placeholders])
        .groupBy("position", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    value, null_value = F.col("value"), F.lit(None)
    numeric_value = (
        finite(value.cast("double"))
        if isinstance(data_type, NumericType)
        else null_value.cast("double")
    )
    length = (
        F.length(value) if isinstance(data_type, StringType) else null_value.cast("int")
    )
    profile = value_counts.groupBy("position").agg(
        F.sum(F.when(value.isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.sum(F.when(value.isNotNull(), F.col("rows")).otherwise(0)).alias(
            "filled_count"
        ),
        F.count(value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length).alias("max_length"),
    )
    return profile.select(
        F.lit(list(names))[F.col("position")].alias("column_name"), *profile.columns[1:]
    )


def report_schema_drift(
    messages: DataFrame, declared_fields: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Report each top-level JSON field and type: message count, first and last seen, and whether it is declared."""
    shapes = (
        json_shapes(messages, decode_utf8("msg_value"))
        .groupBy("shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("record_time").alias("first"),
            F.max("record_time").alias("last"),
        )
    )
    return (
        shapes.select(
            "messages", "first", "last", F.inline(shape_members(F.col("shape")))
        )
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(*declared_fields).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the table: null counts, exact distinct counts and ranges."""
    return profile_columns(read_weather(spark, data_dir))


@job
def response_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flattened fields and value types in API responses before they are published."""
    flattened_body = flatten_json("body")["text"].cast("binary").alias("msg_value")
    responses = read_responses(spark, data_dir)
    return report_schema_drift(
        responses.select(flattened_body, F.col("fetched_at").alias("record_time"))
    )


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and value type seen on the topic to detect new, misspelled and mistyped fields."""
    return report_schema_drift(read_messages(spark, data_dir))
