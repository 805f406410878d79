import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.documents import flatten_json
from skyledger.operators.flatten import flat_schema, flatten_structs
from skyledger.schema import WEATHER_SCHEMA
from skyledger.sources.datasets import stored_schema

DEEP_ARRAY = '[{"m":' * 15_000 + "1" + "}]" * 15_000

CASES = {
    '{"a":{"b":{"c":1}},"d":2.0}': '{"a_b_c":1,"d":2.0}',
    '{"a":[{"b":{"c":1}}]}': '{"a":[{"b":{"c":1}}]}',
    '{"a":{},"b":{"c":{}},"d":null}': '{"d":null}',
    '{"a":"{}"}': '{"a":"{}"}',
    '{"a_b":1,"a":{"b":2}}': '{"a_b":2}',
    '{"a":{"b":2},"a_b":1}': '{"a_b":1}',
    '{"a_b":1,"a":{"b":2},"a_b":3}': '{"a_b":3}',
    '{"a":{"x-y":1,"p.q":2,"":3}}': '{"a_x-y":1,"a_p.q":2,"a_":3}',
    '{"":{"":{"b":1}}}': '{"b":1}',
    '{"big":123456789012345678901234567890}': '{"big":123456789012345678901234567890}',
    '{"far":-1e999,"a":{"b":NaN}}': '{"far":-1e999,"a_b":NaN}',
    '{"a":{"long":' + "7" * 5000 + "}}": '{"a_long":' + "7" * 5000 + "}",
    '{"k":' * 30_000 + "1" + "}" * 30_000: '{"' + "_".join("k" * 30_000) + '":1}',
    '{"k":{"l":' + DEEP_ARRAY + "}}": '{"k_l":' + DEEP_ARRAY + "}",
    '{"k":' * 30_000: "null",
    '{"k":' * 300 + "1" + "}" * 300: '{"' + "_".join("k" * 300) + '":1}',
    "{}": "{}",
    **dict.fromkeys(["[1]", "null", "7", "", '{"a":', '{"a":1}x', None], "null"),
}


def flatten_texts(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [row[0].text for row in df.select(flatten_json("text", **options)).collect()]


def test_flatten_json_handles_arbitrary_documents(spark):
    assert dict(zip(CASES, flatten_texts(spark, CASES))) == CASES


def test_flatten_json_applies_separator_prefix_and_overrides(spark):
    options = {"separator": ".", "prefix": "p", "overrides": {"p.a.b": F.lit("new")}}
    assert flatten_texts(spark, ['{"a":{"b":1,"c":2}}', "[]"], **options) == [
        '{"p.a.b":"new","p.a.c":2}',
        "null",
    ]


paths = st.lists(st.text("abé-.", min_size=1, max_size=2), min_size=3, max_size=3).map(
    tuple
)
leaves = st.none() | st.integers() | st.text() | st.lists(st.booleans(), max_size=2)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(paths, leaves, min_size=10, max_size=30))
def test_flatten_json_maps_nested_paths_to_flat_keys(spark, values_by_path):
    document = {}
    for (outer, inner, key), value in values_by_path.items():
        document.setdefault(outer, {}).setdefault(inner, {})[key] = value
    (flat_json,) = flatten_texts(spark, [json.dumps(document)])
    assert json.loads(flat_json) == {
        "_".join(path): value for path, value in values_by_path.items()
    }


def test_flatten_structs_is_depth_first_and_preserves_arrays(spark):
    schema = (
        "id int, a struct<`x.y`: int, b: struct<c: array<struct<d: int>>>, z: string>"
    )
    nested_df = spark.createDataFrame([(1, (2, ([(3,)],), "z")), (2, None)], schema)
    flat_df = flatten_structs(nested_df, separator="/", prefix="p", keep=["id"])
    assert flat_df.columns == ["id", "p/a/x.y", "p/a/b/c", "p/a/z"]
    assert flat_df.collect() == [(1, 2, [(3,)], "z"), (2, None, None, None)]
    assert flatten_structs(nested_df).schema == flat_schema(nested_df.schema)


def test_name_collision_keeps_last_column_or_raises_in_strict_mode(spark):
    colliding_df = spark.createDataFrame(
        [(1, 5, (2,))], "a_b int, other int, a struct<b: int>"
    )
    assert flatten_structs(colliding_df).first().asDict() == {"a_b": 2, "other": 5}
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(colliding_df, strict=True)


def test_flattened_weather_schema_matches_stored_schema(spark, recorded_dir):
    assert (
        WEATHER_SCHEMA.simpleString()
        == stored_schema(spark, recorded_dir, "weather").simpleString()
    )
