"""Incremental batch loads from a topic that resume after the previous load and tolerate out-of-order messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.schema import POSITION_KEY
from skyledger.sources.tables import LoadId, VersionedTable

# This many positions take about 10 MB as a hash table, which is Spark's default broadcast threshold.
_MAX_BROADCAST_POSITIONS = 100_000


def load_new_messages(
    messages: DataFrame,
    ledger_path: str,
    load_batch: Callable[[DataFrame, LoadId], None],
) -> None:
    """Pass messages that are not yet in the ledger to ``load_batch``, which must be idempotent per load ID.

    Their positions are written to the ledger first, so an interrupted load is retried with exactly the same messages.
    """
    positions = messages.select(*POSITION_KEY)
    ledger = VersionedTable(messages.sparkSession, ledger_path).create_if_absent(
        positions.schema
    )

    def load_latest_batch() -> None:
        if version := ledger.newest_version():
            # A shuffle hash join builds on each task's partition of positions and avoids sorting the payloads.
            batch_positions = _hint_shuffle_join_if_large(
                ledger.read(after=version - 1), "shuffle_hash"
            )
            load_batch(
                messages.join(batch_positions, list(POSITION_KEY), "semi"),
                LoadId("messages", version),
            )

    load_latest_batch()
    staged = ledger.stage(
        positions.join(
            _hint_shuffle_join_if_large(ledger.read(), "merge"),
            list(POSITION_KEY),
            "anti",
        )
    )
    if not ledger.read_staged(staged).isEmpty():
        ledger.publish(staged)
        load_latest_batch()


def _hint_shuffle_join_if_large(positions: DataFrame, strategy: str) -> DataFrame:
    """Apply the ``strategy`` join hint if there are too many positions to broadcast.

    Positions compress so well in Parquet that Spark, estimating from file size, would broadcast millions of rows.
    """
    return (
        positions.hint(strategy)
        if positions.count() > _MAX_BROADCAST_POSITIONS
        else positions
    )
