"""Tests that the repeat poll report compares all columns to detect duplicates without shuffling full rows."""

import math
import re

from pyspark.sql import functions as F

from skyledger.observations import is_identified
from skyledger.plans.quality.coverage import measure_repeats, repeat_poll_report
from skyledger.schema import (
    DOUBLE,
    EPOCH,
    NAME,
    OBSERVATION_KEY,
    PLACE_KEY,
    CONDITION_TEXT,
    STRING,
    TEMP,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
)
from skyledger.sources.datasets import read_weather
from tests.awkward import write_archive
from tests.comparison import assert_same_rows


def test_observation_key_and_temperature_are_the_only_raw_columns_shuffled(
    spark, awkward_dir, capsys
):
    repeat_poll_report(spark, awkward_dir).explain("formatted")
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert set(re.findall(r"(\w+)#", exchange_inputs)) & set(WEATHER_COLUMNS) == {
        *OBSERVATION_KEY,
        TEMP,
    }


def test_exact_duplicates_must_match_on_all_columns(spark, tmp_path):
    edge_cases_by_type = {
        DOUBLE: [
            None,
            0.0,
            -0.0,
            math.nan,
            -math.nan,
            math.inf,
            -math.inf,
            0.1,
            math.nextafter(0.1, 1),
        ],
        STRING: [None, "", " ", "null", "a", "A", '","', "a"],
    }
    rows = [
        {NAME: "A", EPOCH: 0, field.name: value}
        for field in WEATHER_SCHEMA
        for value in edge_cases_by_type.get(field.dataType, [None, 0, 1, -1, 1])
    ]
    weather = read_weather(spark, write_archive(tmp_path, weather=[*rows, {}]))
    row_counts = weather.filter(is_identified()).groupBy(*WEATHER_COLUMNS).count()
    expected = row_counts.groupBy(*PLACE_KEY).agg(
        F.sum("count"), F.sum("count") - F.count("*")
    )
    assert_same_rows(
        measure_repeats(weather).select(*PLACE_KEY, "row_count", "identical_rows"),
        expected,
    )
    assert measure_repeats(weather.limit(0)).isEmpty()


def test_strings_differing_only_in_invalid_utf8_are_not_duplicates(spark, tmp_path):
    # Synthetic data: two invalid UTF-8 bytes (one duplicated) and the Unicode replacement character.
    rows = [
        {NAME: "A", EPOCH: 0, CONDITION_TEXT: hex_text}
        for hex_text in ("FF", "FE", "FE", "EFBFBD")
    ]
    weather = read_weather(spark, write_archive(tmp_path, weather=rows)).withColumn(
        CONDITION_TEXT, F.unhex(CONDITION_TEXT).cast("string")
    )
    assert_same_rows(measure_repeats(weather), [("A", None, None, 4, 1, 0.75, 1, 0)])
