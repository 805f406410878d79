from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.session import fork_session
from skyledger.workspace import (
    materialize,
    materialize_compressed,
    scratch_scope,
    get_shared_folder,
)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (
        outer_df.count() == 1 and not Path(scoped_file.removeprefix("file://")).exists()
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_fork_session_inherits_config_without_modifying_parent(spark, no_broadcasts):
    conf_before = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3"}
    forked_session = fork_session(spark, overrides)
    assert (
        forked_session.conf.getAll.items()
        >= (overrides | {"spark.sql.autoBroadcastJoinThreshold": "-1"}).items()
    )
    assert spark.conf.getAll == conf_before


def test_materialize_compressed_leaves_caller_session_unchanged(spark):
    conf_before = spark.conf.getAll
    views_before = spark.catalog.listTables("global_temp")
    stored_df = materialize_compressed(spark.range(5).repartition(2))
    assert stored_df.count() == 5 and all(
        "zstd" in path for path in stored_df.inputFiles()
    )
    assert (spark.conf.getAll, spark.catalog.listTables("global_temp")) == (
        conf_before,
        views_before,
    )
