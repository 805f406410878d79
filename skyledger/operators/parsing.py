"""JSON parsing with Spark's built-in parser. Invalid input never drops a row or fails the job.

``from_json`` stops at the end of the first value and ignores trailing content. To accept only text that is
exactly one object, the text is parsed as the first element of an array whose second element is an end marker.
"""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.columns import ColumnOrName, as_column, quoted
from skyledger.functions.text import strip_to_null

# Randomised so that input text cannot spoof the end marker.
_END_MARKER = f"_end_{secrets.token_hex(12)}"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_JSON_SPACE = " \t\r\n"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# NaN and Infinity are not standard JSON, but Python's encoder emits them, so they must not invalidate a whole reading.
_BARE_NON_FINITE = r"([:,\[])\s*(?:NaN|-?Infinity)"


def parse_json(
    rows: DataFrame,
    text: ColumnOrName,
    schema: StructType,
    status: str | None = None,
    incidental: Collection[str] = (),
) -> DataFrame:
    """Parse the JSON object in ``text`` and add one column per field of ``schema``.

    Keys must match exactly and unknown keys are ignored. A value that is invalid for its field nulls only that field.
    Text that is not a single JSON object nulls every field. Two limits of Spark's parser affect the status: a key
    longer than 50,000 characters is ``malformed``, and a string field rejects a value nested over 1,000 levels deep.

    ``status`` names an extra column that is set to the first status that applies:

    * ``empty``: the text is missing, only whitespace, or JSON null.
    * ``malformed``: the text is not a single JSON object.
    * ``unmatched``: all fields are null, ignoring those in ``incidental``.
    * ``partial``: a value is invalid for its field.
    * ``ok``.
    """
    marked_schema = StructType([*schema, StructField(_END_MARKER, StringType())])
    parsed = with_json_object(rows, as_column(text), marked_schema).withColumn(
        "_judged", F.get("_frame.items", 0)
    )
    overflow_checks = [
        f"abs(_judged{path}) <=> double('inf')" for path in _double_paths(schema)
    ]
    checked = parsed.withColumn(
        "_refused", F.expr(" OR ".join(["_frame.flawed IS NOT NULL", *overflow_checks]))
    )
    cleaned = checked.withColumn(
        "_object",
        F.expr(f"if(_refused, {_null_invalid_doubles_sql(marked_schema)}, _object)"),
    )
    return _expand_object(cleaned, rows.columns, schema, status, incidental)


def parse_json_leniently(
    rows: DataFrame,
    text: ColumnOrName,
    schema: StructType,
    status: str | None = None,
    incidental: Collection[str] = (),
) -> DataFrame:
    """Parse JSON with a flat schema like ``parse_json``, applying two coercions.

    Numeric fields also accept a string containing exactly one JSON number, and an array whose only element is an
    object is unwrapped to that object.
    """
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    is_wrapped = trimmed.rlike(rf"^\[[{_JSON_SPACE}]*\{{") & trimmed.endswith("]")
    unwrapped = F.when(
        is_wrapped, F.substr(trimmed, F.lit(2), F.length(trimmed) - 2)
    ).otherwise(as_column(text))
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    raw_schema = StructType(
        [StructField(field.name, StringType()) for field in numeric_fields]
    )
    parsed = parse_json(
        rows.withColumn("_payload", unwrapped), "_payload", schema, "_strict_status"
    )
    parsed = parsed.withColumns(
        {
            "_text": F.col("_payload"),
            "_written": F.from_json("_payload", raw_schema, _OPTIONS),
        }
    )

    field_exprs = {name: quoted(name) for name in schema.names}
    for field in numeric_fields:
        name = quoted(field.name)
        cast_expr = f"try_cast(_written.{name} AS {field.dataType.simpleString()})"
        is_valid = f"_written.{name} RLIKE r'{_JSON_NUMBER}' AND abs(double({cast_expr})) < double('inf')"
        field_exprs[field.name] = (
            f"coalesce({name}, if({is_valid}, {cast_expr}, NULL)) AS {name}"
        )
    coerced = F.expr(
        f"if(_strict_status IN ('empty', 'malformed'), NULL, struct({', '.join(field_exprs.values())}))"
    )
    failures = [
        f"_written.{name} IS NOT NULL AND _object.{name} IS NULL"
        for name in map(quoted, raw_schema.names)
    ]
    checked = parsed.withColumn("_object", coerced).withColumn(
        "_refused", F.expr(" OR ".join(["false", *failures]))
    )
    return _expand_object(checked, rows.columns, schema, status, incidental)


def with_json_object(rows: DataFrame, text: Column, object_type: DataType) -> DataFrame:
    """Add ``_text``, its strict parse ``_frame``, and ``_object``, which is null unless the text is one object."""

    def parse(
        source: Column | str, item_type: DataType, allow_non_finite: bool = False
    ) -> Column:
        framed = F.concat(
            F.lit('{"items":['), source, F.lit(f',{{"{_END_MARKER}":0}}]}}')
        )
        frame_schema = (
            StructType().add("items", ArrayType(item_type)).add("flawed", StringType())
        )
        return F.from_json(
            framed,
            frame_schema,
            _OPTIONS | {"allowNonNumericNumbers": str(allow_non_finite).lower()},
        )

    # allowNonNumericNumbers accepts quoted NaN as well as unquoted NaN. Validate strictly, with unquoted non-finite
    # numbers replaced by zeros, and enable the option only to extract values from the few rows that contain them.
    is_corrupt = F.col("_frame.flawed").isNotNull()
    items = F.col("_frame.items")
    zeroed = F.when(
        is_corrupt,
        F.nullif(F.regexp_replace("_text", _BARE_NON_FINITE, "$1 0.0 "), "_text"),
    )
    values = F.nvl2(
        "_zeroed", parse("_text", object_type, allow_non_finite=True)["items"], items
    )
    reached_end = (F.size(items) == 2) & F.get(items, 1)[_END_MARKER].isNotNull()
    # Spark keeps parsing after an invalid value, and may do so after a syntax error too. Reparsing those few
    # rows with no data fields distinguishes the two cases.
    syntax_only = parse(
        F.coalesce("_zeroed", "_text"), StructType().add(_END_MARKER, StringType())
    )
    return (
        rows.withColumn("_text", text)
        .withColumn("_frame", parse("_text", object_type))
        .withColumn("_zeroed", zeroed)
        .withColumn(
            "_frame", F.nvl2("_zeroed", parse("_zeroed", object_type), "_frame")
        )
        .withColumn(
            "_object",
            F.when(
                reached_end & (~is_corrupt | syntax_only["flawed"].isNull()),
                F.get(values, 0),
            ),
        )
    )


def _double_paths(data_type: DataType, path: str = "") -> list[str]:
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _double_paths(field.dataType, f"{path}.{quoted(field.name)}")
        ]
    return [path] if isinstance(data_type, DoubleType) else []


def _null_invalid_doubles_sql(data_type: DataType, path: str = "") -> str:
    """Build SQL for ``_object`` at ``path``, nulling doubles that failed the strict parse or overflowed."""
    if isinstance(data_type, StructType):
        names = [quoted(field.name) for field in data_type]
        fields = [
            f"{_null_invalid_doubles_sql(field.dataType, f'{path}.{name}')} AS {name}"
            for field, name in zip(data_type, names)
        ]
        return f"if(_object{path} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, DoubleType):
        return f"if(abs(_judged{path}) < double('inf'), _object{path}, NULL)"
    return f"_object{path}"


def _expand_object(
    parsed: DataFrame,
    passthrough_cols: list[str],
    schema: StructType,
    status: str | None,
    incidental: Collection[str],
) -> DataFrame:
    result_cols = [F.col("_object")]
    if status:
        result_cols.append(
            _parse_status(
                [name for name in schema.names if name not in incidental]
            ).alias(status)
        )
    # The generator blocks predicate pushdown, so downstream filters do not make Spark parse the text again.
    generated = parsed.select(
        *map(quoted, passthrough_cols), F.inline(F.array(F.struct(*result_cols)))
    )
    return generated.select("*", "_object.*").drop("_object", _END_MARKER)


def _parse_status(match_fields: Collection[str]) -> Column:
    is_unmatched = F.expr(
        " AND ".join(f"_object.{quoted(name)} IS NULL" for name in match_fields)
        or "false"
    )
    is_empty = F.coalesce(strip_to_null("_text"), F.lit("null")) == "null"
    return (
        F.when(
            F.col("_object").isNull(), F.when(is_empty, "empty").otherwise("malformed")
        )
        .when(is_unmatched, "unmatched")
        .when(F.col("_refused"), "partial")
        .otherwise("ok")
    )
