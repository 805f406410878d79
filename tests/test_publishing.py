import json
import pickle
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from skyledger.errors import SPARK_ERRORS
from skyledger.observations import parse_messages
from skyledger.plans.feed.monitoring import summarize_deliveries
from skyledger.plans.feed.producer import produce_observations, publish_responses
from skyledger.plans.feed.transfers import republish_observations
from skyledger.schema import ENVELOPE_SCHEMA, NAME, POSITION_KEY, WEATHER_COLUMNS
from skyledger.sources.datasets import read_table, read_weather
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import FolderTopic, KafkaTopic, open_topic
from skyledger.streaming.ingest import ingest_broker_to_catalog
from tests.comparison import assert_same_rows, run_reference_query


@pytest.mark.parametrize("archive", ["recorded_dir", "awkward_dir"])
def test_published_responses_are_flattened_and_timestamped(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    timestamps = run_reference_query(data_dir, produce_observations, "response_stamps")
    leaf_fields = {request_id: {} for request_id, _ in timestamps}
    for request_id, name, value in run_reference_query(
        data_dir, produce_observations, "response_leaves"
    ):
        leaf_fields[request_id][name] = json.loads(value)
    payloads = [
        (key, ts and leaf_fields[key] | {"timestamp": ts}, ts) for key, ts in timestamps
    ]
    published = produce_observations(spark, data_dir).collect()
    assert_same_rows(
        [
            (*row[:2], json.dumps(json.loads(row.payload), sort_keys=True), *row[3:])
            for row in published
        ],
        [
            (key, "weather", json.dumps(fields, sort_keys=True), len(fields or ()), ts)
            for key, fields, ts in payloads
        ],
    )


def test_offsets_are_contiguous_and_match_receipts(spark, tmp_path, awkward_dir):
    responses = read_table(spark, awkward_dir, "api_responses")
    topic = FolderTopic(f"{tmp_path}/topic", partitions=2)
    receipts = VersionedTable(spark, tmp_path / "receipts")
    for _ in range(2):
        publish_responses(responses.repartition(2), topic, receipts)
    report = summarize_deliveries(receipts.read()).select(
        "msg_partition", "first_offset", "unreported_offsets"
    )
    assert_same_rows(report, [(0, 0, 0), (1, 0, 0)])
    publish_responses(responses.repartition(5), topic, receipts)
    messages = topic.read(spark)
    assert_same_rows(
        receipts.read().select(*POSITION_KEY), messages.select(*POSITION_KEY).distinct()
    )
    assert messages.filter("msg_key IS NULL").count() == 3 * responses.count()


def test_failed_publish_writes_failure_receipts_and_raises(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "topic").write_text("not a folder")
    responses = read_table(spark, awkward_dir, "api_responses")
    receipts = VersionedTable(spark, tmp_path / "receipts")
    with pytest.raises(SPARK_ERRORS):
        publish_responses(responses, FolderTopic(f"{tmp_path}/topic"), receipts)
    assert (
        receipts.read().filter("failure IS NOT NULL AND msg_offset IS NULL").count()
        == responses.count()
    )


def test_republished_observations_round_trip(spark, tmp_path, recorded_dir):
    weather = read_weather(spark, recorded_dir)
    report = republish_observations(spark, recorded_dir, tmp_path).collect()
    assert sum(row.message_count for row in report) == weather.count()
    parsed = parse_messages(FolderTopic(f"{tmp_path}/topic").read(spark)).select(
        *WEATHER_COLUMNS
    )
    assert weather.exceptAll(parsed).isEmpty()


def test_kafka_options():
    topic = open_topic("kafka://one.invalid:9092,two.invalid:9092", "readings")
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
    }
    assert json.loads(topic.source_options({0: 5})["startingOffsets"]) == {
        "readings": {"0": 5}
    }
    assert (
        topic.sink_options().items()
        >= {"topic": "readings", "kafka.acks": "all", "kafka.retries": "10"}.items()
    )


class FakeKafkaLog(DataSourceReader, DataSourceWriter):
    def __init__(self, options):
        self.file = Path(options["file"])
        self.start = options.get("startingOffsets", "earliest")

    def records(self):
        return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

    def first_offset(self):
        offsets = {"earliest": 0, "latest": len(self.records())}
        return (
            offsets[self.start]
            if self.start in offsets
            else json.loads(self.start)["weather"]["0"]
        )

    def read(self, partition):
        return iter(self.records()[self.first_offset() :])

    def write(self, rows):
        log = self.records()
        for row in rows:
            if b"refused" in row.value:
                raise ConnectionError("record refused")
            headers = [tuple(header) for header in row.headers]
            log.append(
                (
                    None,
                    row.value,
                    "weather",
                    0,
                    len(log),
                    datetime.fromtimestamp(0, UTC),
                    0,
                    headers,
                )
            )
            self.file.write_bytes(pickle.dumps(log))
        return WriterCommitMessage()


class FakeKafkaStreamReader(DataSourceStreamReader):
    def __init__(self, log):
        self.log = log

    def initialOffset(self):
        return {"weather": {"0": self.log.first_offset()}}

    def latestOffset(self):
        return {"weather": {"0": len(self.log.records())}}

    def partitions(self, start, end):
        return [InputPartition(slice(start["weather"]["0"], end["weather"]["0"]))]

    def read(self, partition):
        return iter(self.log.records()[partition.value])


class FakeKafkaDataSource(DataSource):
    """A file-backed, single-partition data source with the same schema as Spark's Kafka connector."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return FakeKafkaLog(self.options)

    def streamReader(self, schema):
        return FakeKafkaStreamReader(FakeKafkaLog(self.options))

    def writer(self, schema, overwrite):
        return FakeKafkaLog(self.options)


@pytest.fixture
def kafka(spark, tmp_path):
    spark.dataSource.register(FakeKafkaDataSource)
    return KafkaTopic(
        "broker.invalid:9092",
        options={"file": f"{tmp_path}/log"},
        connector=FakeKafkaDataSource.name(),
    )


def make_messages_df(spark, *names):
    rows = [(name, json.dumps({NAME: name}).encode()) for name in names]
    return spark.createDataFrame(rows, "name string, msg_value binary").coalesce(1)


def test_partial_kafka_publish_failure_is_reported_per_message(spark, kafka):
    kafka.publish(make_messages_df(spark, "earlier"))
    results = kafka.publish(make_messages_df(spark, "a", "b", "refused", "c"))
    expected = [
        ("a", 1, False),
        ("b", 2, False),
        ("refused", None, True),
        ("c", None, True),
    ]
    assert_same_rows(
        results.selectExpr("name", "msg_offset", "failure IS NOT NULL"), expected
    )


def test_kafka_ingest_to_catalog_resumes_from_checkpoint(spark, tmp_path, kafka):
    assert kafka.read_stream(spark, f"{tmp_path}/unused").schema == ENVELOPE_SCHEMA
    for batch, expected in (("ab", "ab"), ("c", "abc")):
        kafka.publish(make_messages_df(spark, *batch))
        assert_same_rows(
            ingest_broker_to_catalog(spark, tmp_path, tmp_path / "out", kafka).select(
                NAME
            ),
            expected,
        )


def test_folder_topic_publish_does_not_read_existing_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(make_messages_df(spark, "a", "b"))
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    assert_same_rows(
        topic.publish(make_messages_df(spark, "c")).select("msg_offset", "failure"),
        [(2, None)],
    )
