"""Running totals, exact quantiles and top-N ranking for groups that are too large to sort in one task."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.numbers import floor_div
from skyledger.operators.joins import join_on, lookup_join

Position = Callable[[Column], Column]
"""Maps a group's size to a 1-based position in its sorted values."""


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank percentile position function: size times ``percent`` / 100, rounded up."""
    return lambda size: floor_div(size * percent + 99, 100)


def lower_middle(size: Column) -> Column:
    """Return the 1-based position of the lower median."""
    return floor_div(size + 1, 2)


def upper_middle(size: Column) -> Column:
    """Return the 1-based position of the upper median."""
    return floor_div(size, 2) + 1


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: Column,
    bucket: Column,
    into: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per key, up to and including each row's ``order_col`` value.

    ``bucket`` must be non-decreasing in ``order_col``. Rows are sorted only within buckets, and each sum is
    offset by the total of the preceding buckets.
    """
    bucketed = df.withColumns({"_bucket": bucket, "_weight": weight})
    totals = _running_totals(bucketed, _bucket_offsets(bucketed, keys), keys, order_col)
    return totals.select(*df.columns, F.col("_through").alias(into))


def values_at_positions(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    positions: Mapping[str, Position],
    bucket_width: float = 0.004,
) -> DataFrame:
    """Return each group's ``size`` and the exact value at each of the named ``positions``.

    ``histogram`` holds finite values (``value_col``) and their frequencies (``weight_col``). Totals per logarithmic
    bucket locate each position, and only the matching buckets are sorted. ``bucket_width`` is relative to the value
    and affects only performance: narrow buckets suit a few huge groups, wide ones suit many smaller groups.
    """
    bucket = F.signum(value_col) * F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) / bucket_width
    )
    bucketed = histogram.select(
        *keys,
        value_col,
        bucket.cast("int").alias("_bucket"),
        F.col(weight_col).alias("_weight"),
    )
    targets = {
        name: position_fn(F.col("_size")) for name, position_fn in positions.items()
    }
    has_target = reduce(
        or_,
        [
            (F.col("_before") < pos) & (pos <= F.col("_after"))
            for pos in targets.values()
        ],
    )
    totals = _running_totals(
        bucketed, _bucket_offsets(bucketed, keys).filter(has_target), keys, value_col
    )
    return totals.groupBy(*keys).agg(
        F.max("_size").alias("size"),
        *[
            F.min(F.when(F.col("_through") >= pos, F.col(value_col))).alias(name)
            for name, pos in targets.items()
        ],
    )


def medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's ``size`` and exact ``median``, averaging the two middle values for even sizes."""
    middles = values_at_positions(
        histogram,
        keys,
        value_col,
        weight_col,
        {"lower": lower_middle, "upper": upper_middle},
    )
    return middles.select(
        *keys, "size", (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark applies the limit within each task before the shuffle, so each task emits at most one row per key.
    On wide rows this is several times faster than aggregating over a struct.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_turn", row_number).filter(F.col("_turn") == 1).drop("_turn")


def top_ranked_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_rank: int,
    identity: Sequence[str],
    into: str,
) -> DataFrame:
    """Rank each group by descending ``value_col`` and return the rows up to ``max_rank``, with their rank.

    Tied rows share a rank and are all returned. Distinct values are ranked rather than rows, and each task
    emits only its top values, so neither a large group nor a large tie ends up in a single partition.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    top_values = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_tied"))
        .withColumn("_step", F.row_number().over(rank_window))
        .filter(F.col("_step") <= max_rank)
        .select(
            *keys,
            value_col,
            (F.sum("_tied").over(rank_window) - F.col("_tied") + 1).alias(into),
        )
        .filter(F.col(into) <= max_rank)
        .withColumn(into, F.col(into).cast("int"))
    )
    return lookup_join(df, top_values, [*keys, value_col], spread_by=identity)


def _bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cumulative weight ``_before`` and ``_after`` each bucket, and its group's total ``_size``."""
    window = Window.partitionBy(*keys).orderBy("_bucket")
    cumsum = F.sum("_weight").over(window)
    size = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    buckets = bucketed.groupBy(*keys, "_bucket").agg(F.sum("_weight").alias("_weight"))
    return buckets.select(
        *keys,
        "_bucket",
        (cumsum - F.col("_weight")).alias("_before"),
        cumsum.alias("_after"),
        size.alias("_size"),
    )


def _running_totals(
    bucketed: DataFrame, offsets: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    bucket_cumsum = F.sum("_weight").over(
        Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    )
    return join_on(bucketed, offsets, [*keys, "_bucket"]).withColumn(
        "_through", F.col("_before") + bucket_cumsum
    )
