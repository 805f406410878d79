"""Tests that streaming results are independent of input order, batching, restarts and batch replays."""

import random
import re
from contextlib import suppress
from pathlib import Path

import pytest

from skyledger.crosscheck import crosscheck_sql
from skyledger.errors import SPARK_ERRORS
from skyledger.jobs import all_jobs
from skyledger.plans.maintenance.layout import compact_loads
from skyledger.schema import EPOCH, NAME, PRECIP
from skyledger.sources.datasets import read_weather, stream_messages
from skyledger.sources.tables import VersionedTable, seed_table
from skyledger.streaming.aggregates import (
    HEALTH_KEYS,
    start_feed_health,
    stream_daily_max_gust,
)
from skyledger.streaming.alerts import stream_heavy_rain_alerts
from skyledger.streaming.latest import stream_dedupe_observations
from skyledger.streaming.runner import StreamRun, get_latest_revisions
from skyledger.streaming.silences import stream_silent_places
from tests.awkward import awkward_tables, instant, make_message, write_archive
from tests.comparison import (
    assert_same_rows,
    to_tuples,
    run_duckdb,
    run_reference_query,
)

STREAMED_TABLES = {
    "upsert_current_conditions": ["weather_messages"],
    "stream_avg_temp_by_country_24h": ["weather_messages"],
    "stream_daily_max_gust": ["weather"],
    "stream_feed_health": ["weather_messages"],
    "stream_heavy_rain_alerts": ["weather_messages"],
    "stream_match_receipts": ["weather_messages", "delivery_receipts"],
    "stream_silent_places": ["weather_messages"],
    "stream_temperature_anomalies": ["weather_messages"],
    "stream_ingest": ["weather_messages"],
}


def simulate_crash_before_commit(checkpoint: Path):
    """Delete batch 0's commit files to simulate a crash after the sink write but before the checkpoint commit."""
    for name in ("0", ".0.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def run_in_shuffled_halves(spark, job, streamed_tables, base_dir: Path):
    tables = awkward_tables()
    data_dir = write_archive(
        base_dir,
        **{name: rows for name, rows in tables.items() if name not in streamed_tables},
    )
    shuffled = {
        name: random.Random(2).sample(tables[name], len(tables[name]))
        for name in streamed_tables
    }
    write_archive(base_dir, **{name: rows[::2] for name, rows in shuffled.items()})
    job(spark, data_dir, base_dir / "out")
    simulate_crash_before_commit(base_dir / "out/checkpoint")
    write_archive(base_dir, **{name: rows[1::2] for name, rows in shuffled.items()})
    return job(spark, data_dir, base_dir / "out")


@pytest.mark.parametrize(
    "name",
    [
        "upsert_current_conditions",
        "stream_match_receipts",
        "stream_dedupe_observations",
        "stream_heavy_rain_alerts",
        "stream_silent_places",
    ],
)
def test_new_and_late_messages_touch_only_affected_rows_and_partitions(
    spark, tmp_path, name
):
    def make_reading(offset, place, day, second=40_000):
        epoch = day * 86_400 + second
        return make_message(
            offset, {NAME: f"place {place}", EPOCH: epoch, PRECIP: 11}, epoch
        )

    job, out_dir = all_jobs()[name], tmp_path / "out"
    write_archive(
        tmp_path,
        weather_messages=[make_reading(n, n % 200, n // 200) for n in range(4000)],
        delivery_receipts=[],
    )
    job(spark, tmp_path, out_dir)
    # Corrupt the day partitions between the late message and the new one, so a batch that reads them fails.
    affected_re = re.compile(r"/(day=(0|20)|obs_date=1970-01-(01|21))/")
    backups = {
        path: path.read_bytes()
        for path in out_dir.rglob("*.parquet")
        if not affected_re.search(str(path))
    }
    write_archive(
        tmp_path,
        weather_messages=[
            make_reading(4000, 0, 20),
            make_reading(4001, 1, 0, second=41_000),
        ],
    )
    for path in backups:
        path.write_bytes(b"unreadable")
    with suppress(*SPARK_ERRORS):
        job(spark, tmp_path, out_dir)
    for path, content in backups.items():
        path.write_bytes(content)
    assert (
        backups
        and VersionedTable(spark, out_dir / "table").read(2, after=1).count() == 2
    )
    result = job(spark, tmp_path, out_dir)
    sql = crosscheck_sql(job) or crosscheck_sql(job, "identified_messages")
    assert_same_rows(result, run_duckdb(tmp_path, sql))


def test_dedupe_keeps_one_source_message_per_observation(spark, tmp_path):
    deduplicated = to_tuples(
        run_in_shuffled_halves(
            spark, stream_dedupe_observations, ["weather_messages"], tmp_path
        )
    )
    source_rows = run_reference_query(
        tmp_path, stream_dedupe_observations, "identified_messages"
    )
    assert set(deduplicated) <= set(source_rows)
    assert_same_rows(
        [row[:4] for row in deduplicated], {row[:4] for row in source_rows}
    )


def test_versioned_table_stream_resumes_after_compaction(spark, tmp_path, awkward_dir):
    weather = read_weather(spark, awkward_dir)
    table = seed_table(weather.filter("hash(timestamp) < 0"), tmp_path / "weather")
    stream_daily_max_gust(spark, tmp_path, tmp_path / "out")
    compact_loads(table)
    table.stage(weather)
    table.append(weather.filter("hash(timestamp) >= 0"))
    expected = run_duckdb(awkward_dir, crosscheck_sql(stream_daily_max_gust))
    assert_same_rows(stream_daily_max_gust(spark, tmp_path, tmp_path / "out"), expected)


def test_feed_health_drops_late_messages_when_watermark_is_set(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "health")
    run = StreamRun(f"{tmp_path}/checkpoint")
    for batch_epochs in ([600, 90_000], [90_001], [601]):
        write_archive(
            tmp_path,
            weather_messages=[
                make_message(epoch, b"null", epoch) for epoch in batch_epochs
            ],
        )
        start_feed_health(
            stream_messages(spark, tmp_path), table, run, max_lateness="1 hour"
        ).awaitTermination()
    health = get_latest_revisions(table.read(), HEALTH_KEYS)
    assert_same_rows(
        health.select("window_start", "message_count"), [(600, 1), (90_000, 2)]
    )


def test_ongoing_gap_is_reported_and_revised_by_late_messages(spark, tmp_path):
    def ingest_and_get_gaps(epoch, payload):
        write_archive(tmp_path, weather_messages=[make_message(epoch, payload, epoch)])
        return stream_silent_places(spark, tmp_path, tmp_path / "out").select(
            "last_heard_at", "resumed_at"
        )

    assert_same_rows(ingest_and_get_gaps(80_000, {NAME: "A"}), [])
    assert_same_rows(ingest_and_get_gaps(87_201, b"null"), [(instant(80_000), None)])
    assert_same_rows(
        ingest_and_get_gaps(94_400, {NAME: "A"}), [(instant(80_000), instant(94_400))]
    )
    assert_same_rows(ingest_and_get_gaps(87_200, {NAME: "A"}), [])


def test_alert_is_extended_across_day_partitions(spark, tmp_path):
    def ingest_and_get_alerts(*epochs, precip_mm=11):
        readings = [
            make_message(epoch, {NAME: "A", EPOCH: epoch, PRECIP: precip_mm})
            for epoch in epochs
        ]
        write_archive(tmp_path, weather_messages=readings)
        return [
            row[3:]
            for row in stream_heavy_rain_alerts(
                spark, tmp_path, tmp_path / "out"
            ).collect()
        ]

    first_alert = (0, 0, 1, 11.0)
    assert_same_rows(
        ingest_and_get_alerts(0, *range(72_000, 180_001, 3600)),
        [first_alert, (72_000, 180_000, 31, 11.0)],
    )
    assert_same_rows(
        ingest_and_get_alerts(181_000, precip_mm=10),
        [first_alert, (72_000, 180_000, 31, 11.0)],
    )
    assert_same_rows(
        ingest_and_get_alerts(183_600, precip_mm=12),
        [first_alert, (72_000, 183_600, 32, 12.0)],
    )
