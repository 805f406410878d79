"""Working folders on shared storage that are accessible to all executors and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.files import TemporaryFolder
from skyledger.session import fork_session

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only a local session can fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/skyledger/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder for a job's tables and checkpoint: ``output_dir`` if given, otherwise a new path."""
    return str(output_dir).rstrip("/") if output_dir else new_folder(spark, "output")


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/skyledger")
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit, so long-running streams do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This reliably truncates the lineage. It also gives the optimizer accurate size statistics and enables
    column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but for large intermediate results, limiting disk usage to one such step at a time.

    Uses zstd compression and deletes the shuffle files as soon as the table is written. Spark would
    otherwise keep them until a later garbage collection.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    view_name = f"step_{uuid4().hex}"
    cleanup_session = fork_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    df.createGlobalTempView(view_name)
    try:
        view_df = cleanup_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.mode("append").parquet(path, compression="zstd")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
