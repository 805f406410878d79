"""Test JSON parsing. The malformed payloads in this module are synthetic."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.text import decode_utf8
from skyledger.operators.json_keys import json_shapes, normalize_keys, shape_members
from skyledger.operators.parsing import parse_json, parse_json_leniently
from skyledger.operators.records import encode_json
from skyledger.schema import DOUBLE, INT, STRING, struct_of

SCHEMA = struct_of(a=INT, d=DOUBLE, s=STRING)
ALL_NULLS = (None, None, None)

CASES = {
    '{"a": 1, "d": 2, "s": "x"}': ("ok", 1, 2.0, "x"),
    ' \n{"a": 1, "other": {"a": 2}}\t': ("ok", 1, None, None),
    '{"A": 1, "s": [1, 2]}': ("ok", None, None, "[1,2]"),
    '{"a": 1, "a": 2}': ("ok", 2, None, None),
    '{"a": 1, "d": -Infinity, "other": [NaN]}': ("ok", 1, -math.inf, None),
    '{"a": NaN, "d": Infinity}': ("partial", None, math.inf, None),
    '{"a": 1.5, "d": 2.5, "s": "x"}': ("partial", None, 2.5, "x"),
    '{"a": "7", "d": "2.5", "s": 5}': ("partial", None, None, "5"),
    '{"a": 3000000000, "d": 1}': ("partial", None, 1.0, None),
    '{"a": 1, "d": "NaN"}': ("partial", 1, None, None),
    '{"a": [1], "d": {"x": 1}, "s": true}': ("partial", None, None, "true"),
    '{"d": "NaN", "s": "x, NaN"}': ("partial", None, None, "x, NaN"),
    '{"a": 1, "d": "Infinity", "other": NaN}': ("partial", 1, None, None),
    '{"a": 1, "d": "\\u004eaN", "other": NaN}': ("partial", 1, None, None),
    '{"a": 1, "d": 1e999}': ("partial", 1, None, None),
    '{"a": 1, "d": -1e999, "other": Infinity}': ("partial", 1, None, None),
    '{"a": 1, "d": ' + "7" * 1200 + "}": ("partial", 1, None, None),
    '{"a": 1, "other": ' + "[" * 1100 + "]" * 1100 + "}": ("ok", 1, None, None),
    '{"a": 1, "d": "2", "other": '
    + "[" * 30_000
    + "]" * 30_000
    + "}": ("partial", 1, None, None),
    '{"a": 1, "s": ' + "[" * 1100 + "]" * 1100 + ', "d": 2}': ("partial", 1, 2.0, None),
    '{"a": 1, "' + "k" * 60_000 + '": 2}': ("malformed", *ALL_NULLS),
    '{"s": "d"},{"_end_of_json_text": 1}]} junk': ("malformed", *ALL_NULLS),
    '{"a": 1, "d": NaN.5}': ("malformed", *ALL_NULLS),
    '{"error_code": 1006}': ("unmatched", *ALL_NULLS),
    '{"a": "7"}': ("unmatched", *ALL_NULLS),
    "{}": ("unmatched", *ALL_NULLS),
    '{"a": 1, "s": "x"': ("malformed", *ALL_NULLS),
    '{"a": 1} trailing': ("malformed", *ALL_NULLS),
    '{"a": 1}{"a": 2}': ("malformed", *ALL_NULLS),
    '{"a": 1},{"a": 2}': ("malformed", *ALL_NULLS),
    '{"a": 1}]}': ("malformed", *ALL_NULLS),
    '{"s": [1, tru], "a": 1}': ("malformed", *ALL_NULLS),
    '{"a": 1, "d": NaN} x': ("malformed", *ALL_NULLS),
    "{'a': 1}": ("malformed", *ALL_NULLS),
    '[{"a": 1}]': ("malformed", *ALL_NULLS),
    "42": ("malformed", *ALL_NULLS),
    " null\n": ("empty", *ALL_NULLS),
    "": ("empty", *ALL_NULLS),
    None: ("empty", *ALL_NULLS),
}


def make_texts_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_parse_json_returns_expected_fields_and_status(spark):
    parsed = parse_json(make_texts_df(spark, CASES), "text", SCHEMA, "status").collect()
    assert {row.text: tuple(row[1:]) for row in parsed} == CASES


def test_lenient_parsing_repairs_only_quoted_numbers_and_single_element_arrays(spark):
    unrecoverable = [
        '[{"a": 1}, {"a": 2}]',
        '[[{"a": 1}]]',
        "[null]",
        "[]",
        '{"a": "1"} x',
    ]
    cases = {
        '{"a": "7", "d": "-2.5e1", "s": "8"}': ("ok", 7, -25.0, "8"),
        ' [ {"a": 1} ]\n': ("ok", 1, None, None),
        '{"a": "1.5", "d": 2}': ("partial", None, 2.0, None),
        '{"a": "3000000000", "d": "1e999", "s": ""}': ("partial", None, None, ""),
        **{
            f'{{"a": 1, "d": "{text}"}}': ("partial", 1, None, None)
            for text in (" 1", "1\\n", "01", "+1", "NaN", "")
        },
        **dict.fromkeys(unrecoverable, ("malformed", *ALL_NULLS)),
        "[{}]": ("unmatched", *ALL_NULLS),
        "null": ("empty", *ALL_NULLS),
    }
    parsed = parse_json_leniently(
        make_texts_df(spark, cases), "text", SCHEMA, "status"
    ).collect()
    assert {row.text: tuple(row[1:]) for row in parsed} == cases


def test_record_with_only_incidental_fields_is_unmatched(spark):
    row = parse_json(
        make_texts_df(spark, ['{"s": "stamp"}']),
        "text",
        SCHEMA,
        "status",
        incidental=["s"],
    ).first()
    assert (row.status, row.s) == ("unmatched", "stamp")


def test_truncated_json_parses_to_all_nulls(spark):
    document = json.dumps(
        {"first": 1, "inner": {"a": "wrong", "d": 1.25, "s": 'q"}'}, "last": [{}]}
    )
    df = make_texts_df(
        spark, [document[:length] for length in range(len(document) + 1)]
    )
    parsed_df = parse_json(df, "text", struct_of(first=INT, inner=SCHEMA)).dropna(
        "all", subset=["first", "inner"]
    )
    assert parsed_df.collect() == [(document, 1, (None, 1.25, 'q"}'))]


def is_one_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_object_detection_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(1)
    original = '{"a": 12, "S": "x\\"é", "s": [1, {"k": null}], "inner": {"d": -2.5e1, "s": "y", "a": true}, "z": {}}'

    def mutate(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", *"{}[]\",:\\ \t0.-ex'"])
            + text[pos + rng.choice([0, 1, 1, 3]) :]
        )

    fuzzed = {
        mutate(mutate(original) if rng.random() < 0.5 else original)
        for _ in range(8000)
    }
    df = make_texts_df(spark, fuzzed)
    valid_objects = set(filter(is_one_object, fuzzed))
    parsed_df = parse_json(
        df, "text", struct_of(a=INT, s=STRING, inner=SCHEMA), "status"
    )
    assert {
        row.text for row in parsed_df.filter("status <> 'malformed'").collect()
    } == valid_objects
    assert {row.text for row in json_shapes(df, "text").collect()} == valid_objects
    normalized = normalize_keys(df, "text", into="respelled").collect()
    assert {
        row.text for row in normalized if is_one_object(row.respelled)
    } == valid_objects


records = st.tuples(
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.text(),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(records, min_size=20, max_size=40))
def test_encode_and_parse_json_round_trip(spark, rows):
    encoded_df = encode_json(spark.createDataFrame(rows, SCHEMA))
    assert (
        parse_json(encoded_df, decode_utf8("msg_value"), SCHEMA)
        .drop("msg_value")
        .collect()
        == rows
    )


def test_json_shapes_classifies_quoted_values_as_strings(spark):
    document = '{"a": "1", "b": 1, "c": "{}", "d": {}, "e": [], "f": "", "g": null, "h\\"": false, "b": "x", "i": NaN}'
    shapes_df = json_shapes(
        make_texts_df(spark, [document, "{}", "[1]", '{"a": 1} x', None]), "text"
    )
    assert shapes_df.count() == 2
    assert sorted(
        shapes_df.select(F.inline(shape_members(F.col("shape")))).collect()
    ) == [
        ("a", "string"),
        ("b", "string"),
        ("c", "string"),
        ("d", "object"),
        ("e", "array"),
        ("f", "string"),
        ("g", "null"),
        ('h"', "boolean"),
        ("i", "number"),
    ]


@pytest.mark.parametrize(
    ("text", "expected", "renamed"),
    [
        ('{"a": 1, "A": "x"}', {"a": "x"}, 1),
        ('{"A": 1, "A": 2, "a": null}', {"a": None}, 1),
        ('{"É-😀.K": 1.0, "s": "[\\"\\\\]"}', {"____k": 1.0, "s": '["\\]'}, 1),
        (
            '{"N": {"Kept-As": ["Is"]}, "n-2": "7"}',
            {"n": {"Kept-As": ["Is"]}, "n_2": "7"},
            2,
        ),
        ('{"A": NaN}', {"a": math.nan}, 1),
        ('{"clean": {"Inner": 1}}', {"clean": {"Inner": 1}}, 0),
    ],
)
def test_normalize_keys_renames_top_level_keys_and_preserves_values(
    spark, text, expected, renamed
):
    row = normalize_keys(make_texts_df(spark, [text]), "text", into="respelled").first()
    assert (repr(json.loads(row.respelled)), row.renamed_keys) == (
        repr(expected),
        renamed,
    )


def test_normalize_keys_leaves_malformed_input_unchanged(spark):
    malformed = ['{"A": 1} x', "{'A': 1}", '[{"A": 1}]', None]
    rows = normalize_keys(
        make_texts_df(spark, malformed), "text", into="respelled"
    ).collect()
    assert rows == [(text, text, 0) for text in malformed]
