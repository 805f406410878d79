from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.observations import OBS_DATE
from skyledger.plans.maintenance.layout import compact_by_day
from skyledger.schema import BIGINT, EPOCH, NAME, STRING, WEATHER_SCHEMA, struct_of
from skyledger.sources.catalog import CatalogTable
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.quarantine import ingest_with_quarantine
from skyledger.streaming.runner import CheckpointMismatchError, StreamRun
from tests.awkward import make_message, write_archive
from tests.comparison import assert_same_rows

NUMBERED_SCHEMA = struct_of(n=BIGINT)


class IngestHarness:
    """Publish numbered messages to a file-backed topic and ingest them into a table."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(
            f"{folder}/weather_messages.parquet", files_per_batch=1
        )

    def send(self, *offsets, partition=0):
        write_archive(
            self.folder,
            weather_messages=[
                make_message(n, {"n": n}, partition=partition) for n in offsets
            ],
        )

    def start(
        self, table="table", checkpoint="checkpoint", start="earliest", **run_options
    ):
        self.table = (
            VersionedTable(self.spark, self.folder / table)
            if isinstance(table, str)
            else table
        )
        run = StreamRun(f"{self.folder}/{checkpoint}", **run_options)
        return start_ingest(
            self.topic.read_stream(self.spark, run.checkpoint, start),
            self.table,
            run,
            NUMBERED_SCHEMA,
        )

    def ingest(self, **options):
        self.start(**options).awaitTermination()
        return self.stored()

    def stored(self):
        return sorted(row.n for row in self.table.read().collect())


@pytest.fixture
def feed(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_each_run_ingests_only_new_messages(feed):
    assert feed.ingest() == []
    feed.send(1, 2)
    feed.send(3)
    assert feed.ingest() == [1, 2, 3]
    feed.send(4)
    assert feed.ingest() == feed.ingest() == [1, 2, 3, 4]
    assert feed.table.newest_version() == 3


def test_stream_runs_until_stopped_when_drain_is_disabled(feed):
    query = feed.start(drain=False)
    try:
        for offset in (1, 2):
            feed.send(offset)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert feed.stored() == [1, 2]


def test_starting_from_latest_skips_backlog_only_on_first_run(feed):
    feed.send(1, 7)
    assert feed.ingest(start="latest") == []
    feed.send(8)
    feed.send(2, partition=1)
    assert feed.ingest(start="latest") == [2, 8]


def test_checkpoint_overrides_starting_offsets(feed):
    feed.send(1)
    feed.ingest()
    feed.send(2)
    assert feed.ingest(start="latest") == [1, 2]


def test_ingest_starts_from_explicit_offsets(feed):
    feed.send(1, 2, 3)
    assert feed.ingest(start={0: 2}) == [2, 3]
    with pytest.raises(ValueError, match="newest"):
        feed.ingest(checkpoint="other", start="newest")


def test_ingest_rejects_mismatched_table_and_checkpoint(feed):
    feed.send(1)
    feed.ingest()
    feed.send(2)
    for mismatch in ({"checkpoint": "other"}, {"table": "other_table"}):
        with pytest.raises(CheckpointMismatchError):
            feed.ingest(**mismatch)
    assert feed.ingest(checkpoint="successor", start={0: 2}, take_over=True) == [1, 2]
    with pytest.raises(CheckpointMismatchError):
        feed.ingest()


def test_catalog_table_ingest_resumes_and_rejects_mismatched_checkpoint(
    spark, feed, tmp_path
):
    table, other = (
        CatalogTable(spark, name, "parquet", f"{tmp_path}/{name}")
        for name in ("resumed", "stranger")
    )
    for expected in ([1], [1, 2]):
        feed.send(expected[-1])
        assert feed.ingest(table=table) == expected
    assert table.read_stream().isStreaming
    for mismatch in ({"table": table, "checkpoint": "other"}, {"table": other}):
        with pytest.raises(CheckpointMismatchError):
            feed.ingest(**mismatch)


def test_ingest_matches_existing_table_columns_by_name(spark, feed, tmp_path):
    VersionedTable(spark, tmp_path / "table").create_if_absent(
        struct_of(note=STRING, msg_offset=BIGINT, n=BIGINT)
    )
    feed.send(5)
    feed.ingest()
    assert feed.table.read().collect() == [(None, 5, 5)]


@pytest.mark.parametrize("existing", [True, False])
def test_ingest_partitions_table_by_day(spark, feed, tmp_path, existing):
    table = VersionedTable(spark, tmp_path / "table")
    if existing:
        compact_by_day(spark.createDataFrame([], WEATHER_SCHEMA), table)
    write_archive(
        tmp_path,
        weather_messages=[make_message(0, {EPOCH: 86400}), make_message(1, b"null")],
    )
    run = StreamRun(f"{tmp_path}/checkpoint")
    start_ingest(
        feed.topic.read_stream(spark, run.checkpoint), table, run
    ).awaitTermination()
    partition_dirs = {path.name for path in tmp_path.rglob(f"{OBS_DATE}=*")}
    assert partition_dirs == {
        f"{OBS_DATE}=1970-01-02",
        f"{OBS_DATE}=__HIVE_DEFAULT_PARTITION__",
    }


def test_retry_after_quarantine_write_failure_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    # The second payload is deliberately invalid UTF-8.
    write_archive(
        tmp_path,
        weather_messages=[make_message(0, {NAME: "A"}), make_message(1, b"\xff{")],
    )
    original_append = VersionedTable.append

    def failing_append(table, *args):
        if table.path.endswith("quarantine"):
            raise OSError("storage is away")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "append", failing_append)
        ingest_with_quarantine(spark, tmp_path, tmp_path / "out")
    routed_df = ingest_with_quarantine(spark, tmp_path, tmp_path / "out").select(
        "msg_offset", "status", "destination"
    )
    assert_same_rows(routed_df, [(0, "ok", "table"), (1, "malformed", "quarantine")])
    assert (
        VersionedTable(spark, tmp_path / "out/quarantine").read().first().msg_value
        == b"\xff{"
    )
