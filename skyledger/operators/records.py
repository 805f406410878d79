"""Row-level transformations that prepare records for a topic or table. All support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import format_utc_timestamp
from skyledger.functions.columns import quoted


def stamp(
    df: DataFrame, timestamp: Column | None = None, column: str = "timestamp"
) -> DataFrame:
    """Set ``column`` to ``timestamp`` (the current time by default), formatted as a UTC string."""
    return df.withColumn(
        column,
        format_utc_timestamp(F.current_timestamp() if timestamp is None else timestamp),
    )


def encode_json(
    df: DataFrame, keep: Sequence[str] = (), into: str = "msg_value"
) -> DataFrame:
    """Serialize all columns except ``keep`` into one UTF-8 JSON object per row, including null fields."""
    record = F.struct(*[quoted(name) for name in df.columns if name not in keep])
    return df.select(
        *keep,
        F.to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias(into),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing ones with null and dropping extras.

    As in Spark's own inserts, name matching is case-insensitive.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs = []
    for target_field in schema:
        source_field = source_fields.get(target_field.name.lower())
        expr = quoted(source_field.name) if source_field else "NULL"
        if (
            not source_field
            or source_field.dataType.simpleString()
            != target_field.dataType.simpleString()
        ):
            expr = f"CAST({expr} AS {target_field.dataType.simpleString()})"
        select_exprs.append(f"{expr} AS {quoted(target_field.name)}")
    return (
        df
        if df.schema.simpleString() == schema.simpleString()
        else df.selectExpr(*select_exprs)
    )
