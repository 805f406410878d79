from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.errors import SPARK_ERRORS
from skyledger.plans.maintenance.layout import add_columns, compact_loads
from skyledger.schema import BIGINT, DOUBLE, STRING, struct_of
from skyledger.sources.catalog import BranchCatalog, CatalogTable, ObjectStore
from skyledger.sources.tables import (
    ConcurrentWriteError,
    LoadId,
    StagedLoad,
    VersionedTable,
    store,
)
from tests.comparison import assert_same_rows

SCHEMA = struct_of(day=STRING, id=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table").create_if_absent(SCHEMA, "day")


def test_earlier_versions_stay_readable(spark, table, rows):
    table.append(rows(("a", 1)))
    snapshot = table.read()
    table.append(rows(("a", 2), (None, 3)))
    reopened = VersionedTable(spark, table.path)
    assert (reopened.read(0).schema, reopened.read(0).count()) == (SCHEMA, 0)
    assert snapshot.collect() == reopened.read(1).collect() == [("a", 1)]
    assert_same_rows(reopened.read(), [("a", 1), ("a", 2), (None, 3)])
    assert_same_rows(reopened.read(after=1), [("a", 2), (None, 3)])
    with pytest.raises(LookupError):
        reopened.read(3)


def test_create_if_absent_preserves_existing_schema(spark, table):
    assert (
        VersionedTable(spark, table.path)
        .create_if_absent(struct_of(other=DOUBLE))
        .read()
        .schema
        == SCHEMA
    )


def test_append_is_idempotent_per_load_id(table, rows):
    for load_id in (LoadId("nightly", 1), LoadId("nightly", 1), LoadId("manual")):
        table.append(rows(("a", 1)), load_id)
    assert table.read().count() == 2


def test_failed_and_staged_loads_are_invisible(spark, table, rows):
    with pytest.raises(SPARK_ERRORS):
        table.append(
            spark.range(100).selectExpr(
                "'a' AS day", "if(id = 99, raise_error('lost'), id) AS id"
            )
        )
    staged = table.stage(rows(("a", 1)))
    assert (table.read().count(), table.read_staged(staged).count()) == (0, 1)
    table.publish(staged)
    assert table.read().count() == 1


def test_table_is_readable_as_partitioned_parquet(spark, table, rows):
    table.append(rows(("a/b=c", 1), (None, 2)))
    table.stage(rows(("unpublished", 3)))
    assert_same_rows(
        spark.read.parquet(table.path).select("_version", "day", "id"),
        [(1, "a/b=c", 1), (1, None, 2)],
    )


def test_metadata_grows_linearly_with_commits(table):
    for batch_id in range(600):
        table.publish(
            StagedLoad(f"_staging/{batch_id}", SCHEMA, None), LoadId("stream", batch_id)
        )
    sizes = [path.stat().st_size for path in Path(table.path).rglob("*.json")]
    assert len(sizes) == 601 and max(sizes) < min(sizes) + 32


def test_conflicting_replace_raises_concurrent_write_error(spark, table, rows):
    def replace_concurrently(existing):
        VersionedTable(spark, table.path).replace(lambda _: rows(("a", 1)))
        return existing

    with pytest.raises(ConcurrentWriteError):
        table.replace(replace_concurrently)
    assert table.read().collect() == [("a", 1)]


def test_compaction_merges_loads_and_preserves_concurrent_appends(
    spark, tmp_path, rows, monkeypatch
):
    table, writer = (
        VersionedTable(spark, tmp_path).create_if_absent(SCHEMA) for _ in range(2)
    )
    for batch_id in range(3):
        writer.append(rows(("a", batch_id)), LoadId("stream", batch_id))
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda *args: writer.append(rows(("a", 3))) or original_stage(*args),
    )
    compact_loads(table)
    writer.append(rows(("a", 2)), LoadId("stream", 2))
    assert_same_rows(writer.read(), [("a", n) for n in range(4)])
    assert len(writer.read().inputFiles()) == 2
    assert (table.marker().first_live, table.read(3).count()) == (4, 3)


def test_add_columns_does_not_rewrite_existing_files(table, rows):
    table.append(rows(("a", 1)))
    old_files = table.read().inputFiles()
    for _ in range(2):
        add_columns(table, struct_of(watts=DOUBLE))
    assert (table.newest_version(), table.read().inputFiles()) == (2, old_files)
    table.append(rows(("a", 2)).withColumn("watts", F.lit(5.0)))
    assert_same_rows(table.read(), [("a", 1, None), ("a", 2, 5.0)])
    assert table.read(1).columns == SCHEMA.names
    with pytest.raises(ValueError, match="another type"):
        add_columns(table, struct_of(watts=STRING))


def test_store_overwrites_rows_without_deleting_files(tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    store(rows(("a", 1)), tmp_path)
    files = set(tmp_path.rglob("*"))
    assert store(rows(("b", 2)), tmp_path).collect() == [("b", 2)]
    assert all(map(Path.exists, files))


def test_catalog_table_is_created_once_and_appends_by_column_name(
    spark, tmp_path, rows
):
    table = CatalogTable(
        spark,
        "created_once",
        "parquet",
        str(tmp_path / "it's here"),
        partitioned_by=["day"],
    )
    assert not table.exists()
    table.create_if_absent(struct_of(id=BIGINT, note=STRING, day=STRING)).append(
        rows(("a", 1))
    )
    assert table.create_if_absent(
        struct_of(other=DOUBLE, day=STRING)
    ).read().collect() == [(1, None, "a")]


def test_time_travel_fails_for_unversioned_format(spark, tmp_path):
    table = CatalogTable(
        spark, "without_versions", "parquet", str(tmp_path)
    ).create_if_absent(SCHEMA)
    with pytest.raises(SPARK_ERRORS, match="TIME_TRAVEL"):
        table.read(1).collect()


def test_catalog_settings_include_branch_and_repr_hides_credentials():
    # These are dummy credentials.
    storage = ObjectStore(
        "http://store.invalid", access_key="made-up-id", secret_key="made-up-secret"
    )
    catalog = BranchCatalog(
        "http://catalog.invalid/api/v2", "s3a://lake/", ref="audit", store=storage
    )
    settings = catalog.spark_settings()
    assert settings["spark.sql.catalog.lake.ref"] == "audit"
    assert settings["spark.sql.catalog.lake.warehouse"] == "s3a://lake/"
    assert settings["spark.sql.catalog.lake.s3.endpoint"] == storage.endpoint
    assert settings["spark.hadoop.fs.s3a.endpoint"] == storage.endpoint
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert "made-up" not in repr(catalog)
    assert not any(
        "s3" in name
        for name in BranchCatalog(
            "http://catalog.invalid", "hdfs:/lake"
        ).spark_settings()
    )
