"""Null-safe equi-joins with salting for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sizing import is_broadcastable
from skyledger.workspace import materialize

ROWS_PER_TASK = 500_000

# Any key outside the top 4,096 accounts for less than 1/4,096 of the rows, and this many hashes are always
# small enough to broadcast.
_HOT_KEYS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join on ``keys``, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key, using ``join_on``.

    If either side is below the session's broadcast threshold, Spark handles the join directly. Otherwise the
    fact rows are counted per key, unless the lookup provides those counts in the ``counted_in`` column. Hot keys
    with more than ``rows_per_task`` rows are salted with the hash of ``spread_by``, and only their lookup rows
    are replicated to each salt bucket.
    """
    if is_broadcastable(lookup) or is_broadcastable(facts):
        return join_on(facts, lookup, keys, how)
    key_hash = F.xxhash64(
        *[F.col(key).cast(facts.schema[key].dataType) for key in keys]
    )
    key_counts = (
        lookup.select(key_hash, counted_in)
        if counted_in
        else facts.groupBy(key_hash).count()
    )
    hot_keys = materialize(
        key_counts.toDF("_key_hash", "_rows")
        .filter(F.col("_rows") > rows_per_task)
        .groupBy("_key_hash")
        .agg(F.ceil(F.max("_rows") / rows_per_task).alias("_shares"))
        .orderBy(F.desc("_shares"), "_key_hash")
        .limit(_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return join_on(facts, lookup, keys, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )

    salt_count = F.coalesce("_shares", F.lit(1))
    salted = with_salt_count(facts).withColumn(
        "_share", F.pmod(F.xxhash64(*spread_by), salt_count)
    )
    replicated = with_salt_count(lookup).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    temp_cols = ("_key_hash", "_shares")
    return join_on(
        salted.drop(*temp_cols), replicated.drop(*temp_cols), [*keys, "_share"], how
    ).drop("_share")


def select_affected_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], partition_column: str
) -> DataFrame:
    """Return the ``target`` rows matching ``changes`` on keys and partition. All other partitions are pruned."""
    partition_value = F.coalesce(F.col(partition_column).cast("string"), F.lit(""))
    affected_partitions = [
        row[0] for row in changes.select(partition_value).distinct().collect()
    ]
    join_keys = [*keys, partition_column]
    return join_on(
        target.filter(partition_value.isin(affected_partitions)),
        changes.select(join_keys),
        join_keys,
        "semi",
    )
