"""Sessionization: split each key's history into runs without processing the whole history in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY
from skyledger.functions.numbers import floor_div, saturating_subtract


@dataclass(frozen=True)
class RunSpec:
    """Rules for grouping a key's consecutive rows into runs and aggregating each run.

    Attributes:
        keys: Columns to partition the history by.
        same: Columns that must be constant within a run.
        max_gap: The maximum time gap between consecutive rows of a run; None for no limit.
        measures: Columns to aggregate, each with a function that can also merge its own partial results,
            such as ``sum``, ``min`` or ``max``.
        tie_breaker: A measure that orders rows with equal timestamps.
        slice_length: The duration of a time slice. Runs are found per slice, and only those at a slice boundary
            are merged afterwards: at most two rows per key and slice. This suits distinct timestamps. If any number
            of rows may share a timestamp, pass None for slices of equal row count, at the cost of an extra shuffle.
    """

    keys: Sequence[str]
    same: Sequence[str] = ()
    max_gap: int | None = None
    measures: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    tie_breaker: str | None = None
    slice_length: int | None = DAY

    def find(
        self, df: DataFrame, time_col: str, keep: Column | None = None
    ) -> DataFrame:
        """Return one row per maximal run that satisfies ``keep``. ``time_col`` must hold non-null integers.

        Besides the keys, the ``same`` columns and the measures, each run has its first and last time
        (``start`` and ``end``), its row count (``length``), and the time of the key's next row (``next_start``).
        """
        keep = F.lit(True) if keep is None else keep
        runs = df.select(
            *self.keys,
            *self.same,
            *self.measures,
            F.col(time_col).alias("start"),
            F.col(time_col).alias("end"),
            F.lit(1).cast("long").alias("length"),
            F.lit(None).cast("long").alias("next_start"),
            F.lit(True).alias("_leads_slice"),
        )
        partial_runs = self._join_within_slices(self._sliced(runs)).filter(
            _is_slice_boundary() | keep
        )
        # Group boundary runs under a null slice to merge them. Complete runs stay distributed across their slices.
        regrouped = partial_runs.withColumn(
            "_slice", F.when(~_is_slice_boundary(), F.col("_slice"))
        )
        return (
            self._join_within_slices(regrouped)
            .filter(keep)
            .drop("_leads_slice", "_slice")
        )

    def _order(self) -> list[str]:
        return ["start", self.tie_breaker] if self.tie_breaker else ["start"]

    def _sliced(self, runs: DataFrame) -> DataFrame:
        if self.slice_length:
            return runs.withColumn("_slice", floor_div("start", self.slice_length))
        return runs.repartitionByRange(*self.keys, *self._order()).withColumn(
            "_slice", F.spark_partition_id()
        )

    def _join_within_slices(self, runs: DataFrame) -> DataFrame:
        partition_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*partition_keys).orderBy(*self._order())
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbered = runs.withColumns(
            {
                "_opens_run": F.when(self._continues(window), 0).otherwise(1),
                "_leads_slice": F.col("_leads_slice")
                & F.lag("end").over(window).isNull(),
                "next_start": F.coalesce("next_start", F.lead("start").over(window)),
            }
        ).withColumn("_run", F.sum("_opens_run").over(cumulative_window))
        return (
            numbered.groupBy(*partition_keys, "_run", *self.same)
            .agg(
                *[agg_fn(name).alias(name) for name, agg_fn in self.measures.items()],
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.sum("length").alias("length"),
                F.when(
                    F.every(F.col("next_start").isNotNull()), F.max("next_start")
                ).alias("next_start"),
                F.bool_or("_leads_slice").alias("_leads_slice"),
            )
            .drop("_run")
        )

    def _continues(self, window: WindowSpec) -> Column:
        continues_run = F.col("_leads_slice")
        for name in self.same:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
        if self.max_gap is not None:
            continues_run &= (
                saturating_subtract("start", F.lag("end").over(window)) <= self.max_gap
            )
        return continues_run


def _is_slice_boundary() -> Column:
    return F.col("_leads_slice") | F.col("next_start").isNull()


def merge_overlapping(runs: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge runs from a few separately computed sets where they overlap or are at most ``max_gap`` apart.

    Returns the keys, ``start``, ``end`` and ``next_start``. Runs within one set are more than ``max_gap`` apart,
    so the number of rows per key depends on the time range covered rather than on the key's event volume.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "_opens_run",
            F.when(F.col("start") - max_previous_end <= max_gap, 0).otherwise(1),
        )
        .withColumn("_run", F.sum("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("next_start", F.lead("start").over(window))
        .drop("_run")
    )
