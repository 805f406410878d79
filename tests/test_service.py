"""Tests for calling and polling the weather API. Tokens, URLs and responses are synthetic."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from skyledger.crosscheck import crosscheck_sql
from skyledger.plans.feed.producer import produce_observations
from skyledger.schema import POSITION_KEY
from skyledger.sources import service
from skyledger.sources.datasets import read_table
from skyledger.sources.service import LiveService, RecordedService
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.polling import (
    stream_unbounded_polls,
    poll_and_publish,
    poll_locations_stream,
    get_receipts_table,
    stream_scheduled_polls,
    start_polling,
)
from skyledger.streaming.runner import StreamRun
from tests.comparison import assert_same_rows, run_duckdb

TOKEN = "made up/token"
URL_TEMPLATE = "https://service.invalid/now?key={token}&q={query}"


def pretend_transport(url):
    params = {name: values[0] for name, values in parse_qs(urlsplit(url).query).items()}
    if params["q"] == "Atlantis":
        raise TimeoutError(f"no reply from {url} for key {params['key']}")
    if params["key"] != TOKEN or params["q"] == "Nowhere":
        return 400, json.dumps({"error": {"request": url}})
    return 200, json.dumps({"location": {"name": params["q"]}})


LIVE_SERVICE = LiveService(
    url_template=URL_TEMPLATE, token=TOKEN, transport=pretend_transport, tasks=2
)


@pytest.fixture
def locations(spark):
    search_texts = [" A&B *** é", "Nowhere", "Atlantis"]
    return spark.createDataFrame(
        enumerate(search_texts), "location_id long, search_text string"
    )


def test_fetch_returns_one_row_per_request_and_redacts_token(locations):
    responses = LIVE_SERVICE.fetch(locations).sort("location_id").collect()
    assert [response.http_status for response in responses] == [200, 400, None]
    assert json.loads(responses[0].body) == {"location": {"name": " A&B *** é"}}
    assert (
        responses[2].failure
        == f"TimeoutError: no reply from {responses[2].url} for key ***"
    )
    assert "made" not in repr(responses) + repr(LIVE_SERVICE)


def test_default_transport_returns_http_error_responses(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get("https://service.invalid/") == (429, "später")


def test_live_polling_resumes_at_next_round_and_publishes(spark, tmp_path, locations):
    table = VersionedTable(spark, tmp_path / "replies")
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        run = StreamRun(f"{tmp_path}/checkpoint")
        start_polling(
            stream_unbounded_polls(spark), locations, LIVE_SERVICE, table, run, topic
        ).awaitTermination()
    assert_same_rows(
        table.read().select("poll_round", "location_id"),
        [(n, i) for n in range(2) for i in range(3)],
    )
    assert topic.read(spark).count() == 6
    assert_same_rows(
        get_receipts_table(table).read().select(*POSITION_KEY),
        topic.read(spark).select(*POSITION_KEY),
    )


def test_restart_between_polls_does_not_change_results(spark, tmp_path, awkward_dir):
    recorded = RecordedService(read_table(spark, awkward_dir, "api_responses"))
    locations = read_table(spark, awkward_dir, "poll_locations")
    table = VersionedTable(spark, tmp_path / "replies")
    for poll_rounds in ([0, 1], [0, 1, 2, 5, 40]):
        polls = stream_scheduled_polls(spark, poll_rounds, f"{tmp_path}/schedule")
        start_polling(
            polls, locations, recorded, table, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    expected = run_duckdb(awkward_dir, crosscheck_sql(poll_locations_stream))
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert [
        table.read(version + 1, after=version).first().poll_round
        for version in range(5)
    ] == poll_rounds


def test_receipts_match_send_results_and_resume_is_idempotent(
    spark, tmp_path, recorded_dir
):
    produced = {
        row.request_id: row
        for row in produce_observations(spark, recorded_dir).collect()
    }
    expected = []
    for response in run_duckdb(
        recorded_dir, crosscheck_sql(poll_locations_stream)
    ).to_pylist():
        payload, *metadata = (
            produced[response["request_id"]][2:]
            if response["fetched_at"]
            else ("null", 0, None)
        )
        during_outage = (
            response["fetched_at"]
            and "10:25" <= f"{response['fetched_at']:%H:%M}" < "10:35"
        )
        result = (
            (None, None, "broker unavailable")
            if during_outage
            else ("weather", payload, None)
        )
        expected.append(
            (
                response["poll_round"],
                response["location_id"],
                response["request_id"],
                *metadata,
                *result,
            )
        )
    poll_and_publish(spark, recorded_dir, tmp_path)
    receipts = poll_and_publish(spark, recorded_dir, tmp_path)
    assert_same_rows(receipts.drop("msg_partition", "msg_offset"), expected)
    topic_offsets = FolderTopic(f"{tmp_path}/topic").read(spark).select(*POSITION_KEY)
    assert_same_rows(
        receipts.select(*POSITION_KEY).dropna("all").distinct(), topic_offsets
    )
    assert 0 < topic_offsets.count() < len(expected)
