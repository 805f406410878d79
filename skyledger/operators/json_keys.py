"""Profile the top-level keys and value types of JSON objects, and normalize key names."""

import re
from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from skyledger.functions.columns import ColumnOrName, as_column, quoted
from skyledger.operators.parsing import with_json_object

# Parsing with this type preserves key order and duplicate keys, and returns every value as a string.
_MEMBERS = MapType(StringType(), StringType())

_INVALID_KEY_CHARS = "[^a-z0-9_]"

# JSON type by a value's first character, after strings are marked with a leading space. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def json_shapes(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Filter to rows where ``json_col`` is a single JSON object and add a ``shape`` column.

    A shape encodes the object's top-level keys and value types. Messages from one producer share only a few
    shapes, so it is cheaper to group by shape first and then expand it with ``shape_members``.
    """
    parsed = with_json_object(
        df.withColumn("_source", as_column(json_col)),
        _with_strings_marked("_source"),
        _MEMBERS,
    )
    type_codes = F.transform(
        F.map_values("_object"), lambda value: F.substring(value, 1, 1)
    )
    shape = F.struct(
        _keys("_source").alias("keys"), F.array_join(type_codes, "", "n").alias("types")
    )
    object_shape = F.explode(F.when(F.col("_object").isNotNull(), F.array(shape)))
    return parsed.select(*map(quoted, df.columns), object_shape.alias("shape"))


def shape_members(shape: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each key in a shape, keeping the last of any duplicates."""
    type_names = F.create_map(
        *[F.lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair]
    )

    def build_member(key: Column, index: Column) -> Column:
        type_code = F.substr(shape["types"], index + 1, F.lit(1))
        json_type = F.coalesce(F.try_element_at(type_names, type_code), F.lit("number"))
        return F.struct(key.alias("field_name"), json_type.alias("json_type"))

    return _last_per_key(shape["keys"], F.transform(shape["keys"], build_member))


def normalize_keys(
    df: DataFrame, json_col: ColumnOrName, into: str, usual_keys: Collection[str] = ()
) -> DataFrame:
    """Normalize the top-level keys in ``json_col`` to ``a-z``, ``0-9`` and ``_``, and add the result as ``into``.

    If normalized keys collide, the last one is kept. Values are unchanged. ``renamed_keys`` counts the distinct
    keys that changed. Input that is not an object, or has no keys to rename, is passed through without being
    rebuilt. ``usual_keys`` is only an optimization: it avoids validating those keys in every row.
    """
    valid_keys = [key for key in usual_keys if not re.search(_INVALID_KEY_CHARS, key)]
    source = F.col("_source")
    keys = F.col("_keys")
    new_keys = F.col("_names")

    def normalize_key(key: Column) -> Column:
        normalized = F.regexp_replace(
            F.translate(key, ascii_uppercase, ascii_lowercase), _INVALID_KEY_CHARS, "_"
        )
        return F.when(key.isin(valid_keys), key).otherwise(normalized)

    def format_member(key: Column, value: Column) -> Column:
        return F.concat(F.lit('"'), key, F.lit('":'), value)

    with_keys = df.withColumn("_source", as_column(json_col)).withColumn(
        "_keys", _keys("_source")
    )
    has_invalid_key = F.exists(
        F.array_except(keys, F.lit(valid_keys)),
        lambda key: key.rlike(_INVALID_KEY_CHARS),
    )
    parsed = with_json_object(with_keys, F.when(has_invalid_key, source), _MEMBERS)
    with_new_keys = parsed.withColumn(
        "_names", F.when(F.col("_object").isNotNull(), F.transform(keys, normalize_key))
    )
    members = _last_per_key(
        new_keys,
        F.zip_with(new_keys, _json_values("_source", "_object"), format_member),
    )
    normalized_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return with_new_keys.select(
        *map(quoted, df.columns),
        F.when(new_keys.isNull(), source).otherwise(normalized_json).alias(into),
        F.when(new_keys.isNull(), 0)
        .otherwise(F.size(F.array_except(keys, new_keys)))
        .alias("renamed_keys"),
    )


def _with_strings_marked(json_col: str) -> Column:
    """Insert a space after each double quote to distinguish "1" from 1 when both are parsed as strings.

    Whitespace outside strings is ignored, and every string gains a leading space.
    """
    return F.replace(F.col(json_col), F.lit('"'), F.lit('" '))


def _keys(json_col: str) -> Column:
    """Return an object's top-level keys in order.

    Falls back to ``from_json`` because the faster ``json_object_keys`` returns null on an unquoted NaN.
    """
    return F.coalesce(
        F.json_object_keys(json_col), F.map_keys(F.from_json(json_col, _MEMBERS))
    )


def _json_values(json_col: str, map_col: str) -> Column:
    """Return an object's values as JSON text, reversing Spark's unquoting of strings and quoting of NaN."""

    def encode(value: Column, marked_value: Column) -> Column:
        requoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        unquoted = F.coalesce(F.btrim(value, F.lit('"')), F.lit("null"))
        return F.when(marked_value.startswith(" "), requoted).otherwise(unquoted)

    return F.zip_with(
        F.map_values(map_col),
        F.map_values(F.from_json(_with_strings_marked(json_col), _MEMBERS)),
        encode,
    )


def _last_per_key(keys: Column, items: Column) -> Column:
    """Deduplicate ``items`` by key, keeping the last occurrence."""

    def is_last(_: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), keys[index])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), items).otherwise(
        F.filter(items, is_last)
    )
