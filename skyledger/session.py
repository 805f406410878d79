"""SparkSession helpers with defaults tuned for these jobs. Every job also runs in a user-provided session."""

from collections.abc import Mapping
from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Applied only if neither the caller nor spark-submit has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The Spark UI is disabled unless enabled in ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_conf = spark.conf.getAll
    for name, value in _SQL_DEFAULTS.items():
        if name not in current_conf:
            spark.conf.set(name, value)
    return spark


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext of ``spark`` and copies its config, overridden by ``settings``.

    Temporary views are not shared. Modifying the caller's session instead would affect its concurrent queries.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            # Configs that cannot be set at runtime are application-wide, so they already apply to this session.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session in the same application without evaluating it.

    The target session's config applies downstream, but file splits still follow the session that opened the files.
    """
    view = f"rows_{uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache the DataFrame.
    df.filter("true").createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)
