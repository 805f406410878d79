import math
from datetime import UTC, date, datetime
from urllib.parse import unquote, unquote_plus
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    epoch_date,
    epoch_hour,
    format_epoch,
    iana_zone_or_null,
    local_epoch,
)
from skyledger.functions.geo import distance_km
from skyledger.functions.numbers import (
    finite,
    floor_div,
    floor_to,
    saturating_add,
    saturating_subtract,
)
from skyledger.functions.text import (
    decode_utf8,
    fill_template,
    percent_encode,
    strip_to_null,
)
from skyledger.operators.records import conform_to_schema, encode_json, stamp
from skyledger.schema import BIGINT, DOUBLE, STRING, struct_of


def evaluate(spark, expression, values, sql_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite("value"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_floor_div_matches_python_floor_division(spark):
    values = [-3601, -3600, -1, 0, 3599, 2**62 + 1]
    assert evaluate(spark, floor_div("value", 3600), values, "bigint") == [
        value // 3600 for value in values
    ]


def test_epoch_date_returns_null_when_out_of_range(spark):
    dates = evaluate(spark, epoch_date("value"), [-1, 0, 2**63 - 1, -(2**63)], "bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), None, None]


def test_local_epoch_handles_dst_and_unknown_time_zones(spark):
    known = ["America/Los_Angeles", "America/St_Johns", "Asia/Kathmandu", "UTC", "EST"]
    unknown = ["PST", "+02:00", "utc", "Local/Unknown", "SystemV/EST5", "", None]
    rows = [
        (epoch, zone)
        for epoch in range(1710028800, 1710072000, 1800)
        for zone in known + unknown
    ]
    local_ts = local_epoch("epoch", iana_zone_or_null("zone"))
    df = spark.createDataFrame(rows, "epoch long, zone string").select(
        format_epoch(local_ts), epoch_hour(local_ts)
    )
    local_times = [
        datetime.fromtimestamp(epoch, ZoneInfo(zone)) if zone in known else None
        for epoch, zone in rows
    ]
    assert df.collect() == [
        (f"{dt:%F %T}", dt.hour) if dt else (None, None) for dt in local_times
    ]


def test_strip_to_null_trims_unicode_whitespace(spark):
    values = ["\n\t a  b\u00a0\r\n", "\u3000", "", None]
    assert evaluate(spark, strip_to_null("value"), values, "string") == [
        "a  b",
        None,
        None,
        None,
    ]


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    # Deliberately invalid UTF-8: illegal byte, truncated sequence, overlong encoding, surrogate, and above U+10FFFF.
    invalid = [
        b"a\xff",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        None,
    ]
    valid = ["", "null", "100%s \x00 é😀\ufffd"]
    values = [*invalid, *map(str.encode, valid)]
    assert (
        evaluate(spark, decode_utf8("value"), values, "binary")
        == [None] * len(invalid) + valid
    )


def test_percent_encode_round_trips_with_unquote_and_unquote_plus(spark):
    values = [" a+b &c=d?#/%41*", "São 😀", ""]
    encoded = evaluate(spark, percent_encode("value"), values, "string")
    assert list(map(unquote, encoded)) == list(map(unquote_plus, encoded)) == values


def test_fill_template_inserts_values_literally(spark):
    rendered = fill_template("{fixed}: {{{free}}}", fixed="%s", free=F.col("value"))
    assert evaluate(spark, rendered, ["{fixed} %d \\1"], "string") == [
        "%s: {{fixed} %d \\1}"
    ]


def test_distance_km_uses_shortest_arc_across_antimeridian(spark):
    distance = distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), "value")
    assert evaluate(spark, distance, [-179.5, -0.5], "double") == pytest.approx(
        [6371 * math.pi / 180, 6371 * math.pi]
    )


def test_stamp_overwrites_timestamp_with_utc_truncated_to_seconds(spark):
    # This wall-clock time falls in a DST gap in the session time zone.
    instant = datetime(2024, 3, 10, 2, 30, 59, 999999, UTC)
    df = spark.createDataFrame([("old", instant)], "timestamp string, at timestamp")
    assert stamp(df, F.col("at")).first().timestamp == "2024-03-10 02:30:59"
    default_timestamp = datetime.fromisoformat(stamp(df).first().timestamp).replace(
        tzinfo=UTC
    )
    assert abs((datetime.now(UTC) - default_timestamp).total_seconds()) < 300


def test_encode_json_includes_null_fields(spark):
    encoded_df = encode_json(
        spark.createDataFrame([(7, "é", None)], "id int, s string, d double"),
        keep=["id"],
    )
    assert encoded_df.collect() == [(7, '{"s":"é","d":null}'.encode())]


def test_conform_to_schema_matches_columns_by_name(spark):
    df = spark.createDataFrame(
        [(1, "x", "dropped")], "COUNT int, `a.b` string, extra string"
    )
    schema = struct_of(**{"a.b": STRING}, absent=DOUBLE, count=BIGINT)
    assert (
        conform_to_schema(df, schema).schema,
        conform_to_schema(df, schema).collect(),
    ) == (schema, [("x", None, 1)])


def test_integer_arithmetic_handles_bigint_bounds(spark):
    low, high = -(2**63), 2**63 - 1
    bounds_df = spark.createDataFrame([(low, 1), (high, -1)], "n bigint, other bigint")
    saturating_exprs = (
        saturating_add("n", 5),
        saturating_add("n", -5),
        saturating_subtract("n", "other"),
    )
    assert bounds_df.select(
        floor_div("n", 10), floor_to("n", 10), *saturating_exprs
    ).collect() == [
        (low // 10, None, low + 5, low, low),
        (high // 10, high - 7, high, high - 5, high),
    ]
