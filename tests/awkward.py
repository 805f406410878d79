"""A small edge-case dataset for tests. All data, including the corrupted payloads, is synthetic.

It covers NaN and infinities, nulls in every key, values exactly on thresholds, locations at the poles and on
the antimeridian, a DST transition, epochs before 1970, and a skewed location with a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.observations import ARCHIVE_END, DEFAULT_AS_OF
from skyledger.schema import (
    DOCUMENT_SCHEMA,
    DOUBLE,
    EPOCH,
    LAT,
    LON,
    PLACE_KEY,
    PM25,
    POLL_EPOCH,
    PRECIP,
    PRESSURE,
    STRING,
    WEATHER_SCHEMA,
    TIME_ZONE,
)
from skyledger.sources.datasets import SCHEMAS

PLACES = [
    dict(zip((*PLACE_KEY, LAT, LON, TIME_ZONE), values))
    for values in [
        ("Busy", "California", "Westland", 37.0, -120.0, "America/Los_Angeles"),
        ("Busy ", "California", "Westland", 37.03, -120.01, "America/Phoenix"),
        ("Busy", "california", "Westland", 37.1, -120.05, "PST"),
        ("Twin", None, "Westland", 37.17, -120.03, "+02:00"),
        ("Twin", "Westland", None, 37.0, -120.0, "Local/Unknown"),
        ("Twin", "", None, 36.96, -119.93, ""),
        ('Ünï "quoted" 😀', None, None, 27.7, 85.3, "Asia/Kathmandu"),
        ("East", "Line", "Isles", -16.5, 179.98, "Pacific/Fiji"),
        ("West", "Line", "Isles", -16.52, -179.97, "Pacific/Fiji"),
        ("Edge", "Line", "Isles", -16.45, 180.0, "UTC"),
        ("Pole", "Ice", "North", 90.0, 15.0, "EST"),
        ("Camp", "Ice", "North", 89.93, -140.0, "Australia/Lord_Howe"),
        (None, "California", "Westland", 91.0, 200.0, "America/Los_Angeles"),
    ]
]

_BIGINT_BOUNDARY_VALUES = (-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1)
_EXTREME_EPOCHS = (
    DEFAULT_AS_OF * 10**3,
    DEFAULT_AS_OF * 10**6,
    10**14,
    -(10**14),
    -(10**11),
)

_INTERVALS_SECONDS = (
    1,
    899,
    900,
    900,
    1800,
    3600,
    3600,
    3601,
    7200,
    7201,
    10800,
    10801,
    14400,
)
_CONDITION_TEXTS = (
    "Clear",
    "clear ",
    " CLEAR",
    "Freezing FOG",
    "Thundery snow",
    "Éclaircies",
    "",
    "  ",
    "Rain\t",
)
_BAD_PAYLOADS = (
    None,
    b"",
    b" \n",
    b"null",
    b" null ",
    b"{}",
    b"[]",
    b"7",
    b"word",
    b'{"location_name": "\xff"}',
)
_BAD_VALUES = ("12.5", "", "NaN", 1.5, 2**40, 2**70, True, [1], {"deep": 1})


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file with the given rows to each named table under ``folder``."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet" / f"{uuid4().hex}.parquet")
    return str(folder)


def instant(epoch: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=epoch)


def make_message(
    offset: int,
    payload: dict | bytes | None,
    epoch: float = DEFAULT_AS_OF,
    partition: int = 0,
) -> dict:
    return {
        "topic": "weather",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "record_time": instant(epoch),
        "record_time_type": 0,
    }


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    weather = _make_weather(rng)
    messages = _make_messages(rng, weather)
    locations = _make_locations()
    return {
        "weather": [row for row in weather if (row.get(EPOCH) or 0) < ARCHIVE_END],
        "weather_messages": messages,
        "delivery_receipts": _receipts(rng, messages),
        "poll_locations": locations,
        "api_responses": _make_responses(rng, weather),
        **_make_questions_and_replies(),
    }


def with_extreme_epochs() -> dict[str, list[dict]]:
    """Return the edge-case tables plus epochs at the bigint limits, in wrong units and in the far past or future."""
    rng, tables = random.Random(8), awkward_tables()
    readings = [
        _make_reading(rng, place, 0, 5.0)
        | {EPOCH: epoch, POLL_EPOCH: epoch, PRECIP: 14.0, PM25: 5.0, PRESSURE: 1000.0}
        for place in PLACES[:6]
        for epoch in (*_BIGINT_BOUNDARY_VALUES, *_EXTREME_EPOCHS)
    ]
    readings += [
        row | {PLACE_KEY[0]: "Only extreme"}
        for row in readings[: len(_BIGINT_BOUNDARY_VALUES)]
    ]
    messages = [
        make_message(offset, _make_payload(rng, row), partition=77)
        for offset, row in enumerate(readings)
    ]
    return tables | {
        "weather": tables["weather"] + readings,
        "weather_messages": tables["weather_messages"] + messages,
    }


def _make_weather(rng: random.Random) -> list[dict]:
    rows = []
    for place in PLACES:
        epoch, temp = DEFAULT_AS_OF - 4 * 86400, 5.0
        while epoch < DEFAULT_AS_OF + 10 * 3600:
            if rng.random() < 0.25:
                temp = rng.choice([-2.5, 0.0, 4.5, 5.0, 6.25, 8.0])
            for _ in range(7 if place is PLACES[0] else rng.choice([1, 1, 2])):
                rows.append(_make_reading(rng, place, epoch, temp))
            epoch += 100_000 if rng.random() < 0.004 else rng.choice(_INTERVALS_SECONDS)
            epoch += -epoch % 3600 if rng.random() < 0.3 else 0
        for boundary_epoch in (
            -5,
            -86400,
            DEFAULT_AS_OF,
            DEFAULT_AS_OF - 1,
            DEFAULT_AS_OF - 3600,
            DEFAULT_AS_OF - 86400,
        ):
            rows.append(_make_reading(rng, place, boundary_epoch, temp))
    rows += [{}, {}, {"timestamp": "2024-03-11 23:00:00"}, *rng.sample(rows, 60)]
    rng.shuffle(rows)
    return rows


def _make_reading(rng: random.Random, place: dict, epoch: int, temp: float) -> dict:
    row = {
        field.name: (
            "x"
            if field.dataType == STRING
            else rng.randrange(80) / 4 if field.dataType == DOUBLE else 1
        )
        for field in WEATHER_SCHEMA
    }
    row |= place | {
        EPOCH: epoch,
        LAT: place[LAT] - (0.001 if rng.random() < 0.1 else 0),
        "location_localtime_epoch": epoch + rng.choice([0, 60]),
        "current_last_updated": f"{instant(epoch + rng.choice([0, -7 * 3600, -8 * 3600])):%Y-%m-%d %H:%M}",
        "current_temp_c": temp
        + (rng.choice([-60, 10, 70]) if rng.random() < 0.02 else 0),
        "current_condition_text": rng.choice(_CONDITION_TEXTS),
        "current_wind_kph": rng.choice([-1.0, 0.0, 10.0, 29.9, 30.0, 1e12]),
        "current_wind_degree": rng.choice([-1, 0, 11, 12, 348, 349, 360, 361]),
        "current_gust_kph": rng.choice([5.0, 59.9, 60.0, 72.0]),
        "current_pressure_mb": rng.choice([0.0, 850.0, 1000.0, 1006.0, 1011.5, 1100.5]),
        "current_precip_mm": rng.choice([-1.0, 0.0, 0.0, 0.5, 1.0, 10.0, 10.5, 14.0]),
        "current_humidity": rng.choice([-1, 0, 55, 100, 104]),
        "current_air_quality_pm2_5": rng.choice([-999.0, 0.0, 7.5, 12.25, 80.0]),
        "current_air_quality_so2": 3.3,
        "current_air_quality_us_epa_index": rng.randrange(8),
        "timestamp": f"{instant(epoch):%Y-%m-%d %H:%M:%S}",
    }
    for field in WEATHER_SCHEMA:
        if rng.random() < 0.03:
            row[field.name] = (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if field.dataType == DOUBLE
                else None
            )
    return row


def _make_payload(rng: random.Random, row: dict) -> dict:
    payload = {
        name: value
        for name, value in row.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    if rng.random() < 0.15:
        payload[rng.choice(["current_temp_c", "current_humidity", "current_cloud"])] = (
            rng.choice(_BAD_VALUES)
        )
    return payload


def _make_messages(rng: random.Random, weather: list[dict]) -> list[dict]:
    extra_fields = (
        {"current_UV": 9.5},
        {"Current-uv": "high", "current_air_quality_us-epa-index": 4.0},
        {
            "LOCATION.NAME": 'Re\\spelled ["here"]',
            "current_air_quality_gb-defra-index": 9,
            "ключ😀": None,
        },
        {"current_solar_watts": 12, "current_solar_estimated": True},
        {
            "current_solar_watts": "12",
            "current_solar_estimated": "true",
            "notices": [{"Text": '"{'}],
            "": "7",
        },
    )
    rows = []
    for index, row in enumerate(
        row for row in weather if (row.get(EPOCH) or 0) >= DEFAULT_AS_OF - 30 * 3600
    ):
        payload = _make_payload(rng, row) | (
            rng.choice(extra_fields) if rng.random() < 0.3 else {}
        )
        encoded = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.12:
            encoded = rng.choice(
                [
                    *_BAD_PAYLOADS,
                    encoded[: rng.randrange(len(encoded))],
                    encoded + b" x",
                    encoded + encoded,
                ]
            )
        sent_epoch = row[EPOCH] + rng.choice(
            [0, 0, 0, 0.000001, -30.5, 3600, 3601, 9000]
        )
        rows.append(
            make_message(index // 3 * 80_000, encoded, sent_epoch, partition=index % 3)
        )
    return [
        *rows,
        make_message(5, b"null", DEFAULT_AS_OF + 13 * 3600, partition=9)
        | {"topic": "other"},
    ]


def _receipts(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = []
    for index, message in enumerate(rng.choices(messages, k=len(messages))):
        overrides = rng.choice(
            [{}] * 6
            + [{"msg_offset": index}, {"msg_offset": None}, {"failure": "timed out"}]
        )
        reported_at = message["record_time"] + timedelta(
            seconds=rng.choice([-1, 60, 60, 60.000001, 90_000])
        )
        rows.append(
            message | {"receipt_id": index, "reported_at": reported_at} | overrides
        )
    return [
        *rows,
        *rows[:20],
        {"receipt_id": -1, "reported_at": instant(0), "failure": "no broker"},
    ]


def _make_locations() -> list[dict]:
    neighbor_chain = [
        {LAT: 37.2 + step * 0.05 + step**2 / 1000, LON: -120.0} for step in range(7)
    ]
    edge_cases = [
        {LAT: math.nan, LON: 1.0},
        {},
        {LAT: 90.0, LON: -75.0},
        {LAT: 0.0, LON: 0.0},
        {LAT: -0.0, LON: -0.0},
    ]
    locations = [
        *PLACES,
        *[PLACES[0]] * 6,
        PLACES[0] | {LAT: 37.02},
        PLACES[1] | {LAT: None},
        *neighbor_chain,
        *edge_cases,
    ]
    texts = ["a b&c=d?", " Ünï+*/%41 ", "{query}", "", "***"]
    return [
        place | {"location_id": 100 - n, "search_text": texts[n % len(texts)]}
        for n, place in enumerate(locations)
    ]


def _unflatten(
    flat_row: dict, schema: StructType = DOCUMENT_SCHEMA, prefix: str = ""
) -> dict:
    return {
        field.name: (
            _unflatten(flat_row, field.dataType, f"{prefix}{field.name}_")
            if isinstance(field.dataType, StructType)
            else flat_row.get(prefix + field.name)
        )
        for field in schema
    }


def _make_responses(rng: random.Random, weather: list[dict]) -> list[dict]:
    overrides = (
        {"current": None},
        {"location": [1]},
        {"current_temp_c": 99.0},
        {"": {"timestamp": 1, "e": {}}},
    )
    rows = []
    for request_id in rng.sample(range(10_000), 240):
        document = _unflatten(_make_payload(rng, rng.choice(weather))) | rng.choice(
            [{}] * 8 + list(overrides)
        )
        body = json.dumps(document, indent=rng.choice([None, 1]))
        status = rng.choice([200, 200, 200, 429, 500, None])
        rows.append(
            {
                "request_id": request_id,
                "location_id": rng.choice([100, 100, 99, 98, 97, 5000]),
                "poll_round": rng.choice([0, 1, 2, 5, 40]),
                "fetched_at": instant(
                    DEFAULT_AS_OF
                    + rng.choice([-1, 0, 0.25, 1, 86400]) * rng.randrange(4)
                ),
                "elapsed_ms": rng.randrange(50),
                "http_status": status,
                "body": rng.choice(
                    [body] * 12
                    + [None, "", "null", "<html>", f"[{body}]", body[:-1], body + "}"]
                ),
                "failure": (
                    None
                    if status
                    else rng.choice([None, "DEMO-TOKEN refused, key=DEMO-TOKEN"])
                ),
            }
        )
    return rows


def _make_questions_and_replies() -> dict[str, list[dict]]:
    blank_questions = [None, "", " \t\n\u00a0"]
    questions = ["How many?"] * 5 + [
        "how many?",
        "100% of {it} \\ %s",
        "Wipe it",
        "Unheard",
        "Mute",
        *blank_questions,
    ]
    calls = [
        ("How many?", 429, None, None),
        (
            "How many?",
            200,
            "finished",
            ["\n SELECT count(*) AS n FROM weather;\t", "ignored"],
        ),
        ("How many?", 200, "finished", ["SELECT 1"]),
        ("how many?", 200, "length", ["SELECT missing FROM weather"]),
        ("100% of {it} \\ %s", 200, None, [" \n"]),
        ("Wipe it", 200, "finished", ["DROP VIEW weather"]),
        ("Mute", 200, "finished", []),
        ("", 200, "finished", ["SELECT 2"]),
    ]
    return {
        "questions": [
            {"question_id": n, "asked_at": instant(n), "question": text}
            for n, text in enumerate(questions)
        ],
        "model_replies": [
            {
                "call_id": n,
                "replied_at": instant(n),
                "question": question,
                "http_status": status,
                "stop_reason": stop_reason,
                "blocks": texts
                and [{"block_type": "text", "text": text} for text in texts],
            }
            for n, (question, status, stop_reason, texts) in enumerate(calls)
        ],
    }
