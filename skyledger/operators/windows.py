"""Time-based window operations that avoid processing a key's whole history in one task.

Timestamps are integers. Each key's history is partitioned into time slices that are processed independently, and
rows near a boundary are replicated to the adjacent slice. The slice length therefore bounds how much of a key one
task processes, regardless of the length or volume of its history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_div, saturating_add

# Slice length as a multiple of the window range, so one row in twelve is replicated.
_SLICE_TO_WINDOW_RATIO = 12


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns_fn: Callable[[WindowSpec], Mapping[str, Column]],
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns with a lookback of at most ``behind`` and a lookahead of at most ``ahead``.

    ``columns_fn`` receives a per-key window in ``time_col`` order, to which it may add a frame.
    """
    slice_length = _SLICE_TO_WINDOW_RATIO * max(behind + ahead, 1)
    ts = F.col(time_col)
    slice_ids = F.sequence(
        *[
            floor_div(saturating_add(ts, offset), slice_length)
            for offset in (-ahead, behind)
        ]
    )
    # Use time relative to the slice start, since frame bounds would overflow at the lowest or highest timestamps.
    relative_time = (
        floor_div(ts, slice_length) - F.col("_slice")
    ) * slice_length + F.pmod(ts, F.lit(slice_length))
    return (
        df.withColumn("_slice", F.explode(slice_ids))
        .withColumns(
            dict(columns_fn(Window.partitionBy(*keys, "_slice").orderBy(relative_time)))
        )
        .filter(F.col("_slice") == floor_div(ts, slice_length))
        .drop("_slice")
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    within: int,
) -> DataFrame:
    """Add ``next``: the time and ``value_cols`` of the key's next row, if the gap is at most ``within``."""

    def build_next(window: WindowSpec) -> dict[str, Column]:
        return {"next": F.lead(F.struct(time_col, *value_cols)).over(window)}

    next_row = F.when(
        F.col("next")[time_col] - F.col(time_col) <= within, F.col("next")
    )
    return with_bounded_window(df, keys, time_col, build_next, ahead=within).withColumn(
        "next", next_row
    )


def with_asof_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    min_lag: int,
    max_lag: int,
) -> DataFrame:
    """Add ``earlier``: the key's latest row between ``min_lag`` and ``max_lag`` before each row's time, if any.

    This is an as-of self-join, computed in one ordered pass.
    """

    def build_earlier(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rangeBetween(Window.unboundedPreceding, -min_lag)
        return {
            "earlier": F.last(F.struct(time_col, *value_cols)).over(lookback_window)
        }

    asof_row = F.when(
        F.col(time_col) - F.col("earlier")[time_col] <= max_lag, F.col("earlier")
    )
    return with_bounded_window(
        df, keys, time_col, build_earlier, behind=max_lag
    ).withColumn("earlier", asof_row)


def with_trailing_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, span: int
) -> DataFrame:
    """Add ``trailing``: the rolling ``count``, ``mean`` and ``peak`` of ``value_col`` over the last ``span``.

    The window excludes its start and includes the current row. Spark would recompute a sliding frame for every
    row. With slices exactly one span long, each window is instead a prefix of the current slice plus a suffix
    of the previous one, so two running aggregates give the result in linear time.
    """
    is_replica = F.col("_lent")
    replicated = df.withColumn("_lent", F.explode(F.lit([False, True]))).withColumns(
        {
            "_slice": floor_div(time_col, span) + is_replica.cast("int"),
            "_phase": F.pmod(time_col, F.lit(span)),
        }
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    prefix_window = slice_window.orderBy("_phase")
    suffix_window = slice_window.orderBy(F.desc("_phase"), "_lent")

    def agg_partials(agg_fn: Callable[[Column], Column]) -> tuple[Column, Column]:
        return (
            agg_fn(F.when(~is_replica, F.col(value_col))).over(prefix_window),
            agg_fn(F.when(is_replica, F.col(value_col))).over(suffix_window),
        )

    count = sum(agg_partials(F.count))
    total = sum(
        F.coalesce(partial_sum, F.lit(0)) for partial_sum in agg_partials(F.sum)
    )
    trailing = F.struct(
        count.alias("count"),
        F.try_divide(total, count).alias("mean"),
        F.greatest(*agg_partials(F.max)).alias("peak"),
    )
    return (
        replicated.withColumn("trailing", trailing)
        .filter(~is_replica)
        .drop("_lent", "_slice", "_phase")
    )
