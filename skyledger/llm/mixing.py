"""Mixing sources by temperature, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the natural mix and 0 makes
all sources equal. The exponent is found by bisection. Each source then fills its part of the token budget from its
documents, which are grouped in blocks and read in a new order of blocks in each epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import stash_columns, salt_duplicate_ranks
from skyledger.llm.expressions import word_count
from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize

DOCUMENTS_PER_BLOCK = 1000

_MIN_BLOCKS = 16
_MAX_BLOCKS = 2**20

# One aggregation over the sources tries every exponent that so many steps of the bisection can come to.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """What the mixture should be like.

    ``entropy`` is that of the weights, as a share of the most that so many sources can have. The mix is flattened
    no more than it takes to get there, and never so far that a source would be read over ``max_epochs`` times.
    ``budget`` is the size of the mixture, as a multiple of the corpus's tokens. With ``grow_budget`` it is only the
    least size, and the mixture is the largest that has its weights within ``max_epochs``.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    grow_budget: bool = False

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget above 0 and within max_epochs."
            )


def source_weights(sources: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """To one row per source with its ``tokens``, above 0, add the ``exponent``, its ``weight`` and its ``quota``."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        trials = _evaluate_exponents(
            sources,
            [low + (high - low) * step / steps for step in range(steps + 1)],
            target,
        )
        if not trials:
            return sources.withColumns(
                {"exponent": F.lit(1.0), "weight": F.lit(0.0), "quota": F.lit(0)}
            )
        below, above = 0, steps
        while above - below > 1:
            middle = (below + above) // 2
            below, above = (
                (middle, above) if trials[middle].may_rise else (below, middle)
            )
        low, high = trials[below].exponent, trials[above].exponent
    chosen = trials[
        above if trials[above].may_rise or trials[below].too_repetitive else below
    ]
    weight = F.pow("tokens", chosen.exponent) / chosen.mass
    budget = (
        target.budget / chosen.epochs * target.max_epochs
        if target.grow_budget
        else target.budget
    )
    quota = F.least(
        F.round(weight * chosen.tokens * budget),
        F.floor(F.col("tokens") * target.max_epochs),
    )
    return sources.withColumns(
        {
            "exponent": F.lit(chosen.exponent),
            "weight": weight,
            "quota": quota.cast("bigint"),
        }
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    tokens_column: str | None = None,
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """The mixture: one row for each time that a document is drawn, with all its columns.

    Added are ``n_tokens``, the ``epoch`` from 0, the ``block``, the source's ``weight``, the ``exponent``, and a
    ``position`` from 0 to 1; in that order every stretch of the mixture has the same weights. Tokens are words
    unless ``tokens_column`` has counts. Documents stay whole and are drawn if their middle is within the quota,
    so a source misses its quota by at most half a document.

    A null source is a source. Null and empty texts have no tokens and are never drawn. Repeated rows and null ids
    are documents like any other, and the order of equal rows makes no difference. Columns named like a result are
    replaced. No rows give no rows.
    """
    counted = (
        word_count("text")
        if tokens_column is None
        else F.col(tokens_column).cast("bigint")
    )
    rows, restore = stash_columns(
        docs, "doc_id", "text", "source", (tokens_column or "text").lower()
    )
    # Blocks split a hot source over many tasks, and leave few enough rows to order a source's blocks in one.
    blocks = min(max(docs.count() // documents_per_block, _MIN_BLOCKS), _MAX_BLOCKS)
    rank = F.xxhash64(F.lit(seed), "doc_id", "text")
    # In an array, a null source equals itself in a join.
    pool = F.array(F.col("source").cast("string"))
    ranked = rows.withColumns(
        {"pool": pool, "rank": rank, "n_tokens": F.greatest(counted, F.lit(0))}
    )
    rows = salt_duplicate_ranks(ranked).withColumn(
        "block", F.pmod("rank", F.lit(blocks))
    )
    in_block = rows.withColumn(
        "offset",
        _exclusive_running_sum(
            "n_tokens", ["pool", "block"], "rank", "doc_id", "n_tokens"
        ),
    )
    placed = in_block.join(_schedule_blocks(rows, target, seed), ["pool", "block"])
    middle = F.when(
        F.col("n_tokens") > 0, F.expr("block_start + offset + n_tokens / 2")
    )
    mixture = placed.withColumn("position", middle / F.col("quota")).filter(
        "position <= 1"
    )
    return restore(
        mixture, "n_tokens", "epoch", "block", "weight", "exponent", "position"
    )


def _evaluate_exponents(
    sources: DataFrame, exponents: list[float], target: MixTarget
) -> list[Row]:
    """For each exponent in order, whether it repeats a source too often and whether a higher one would do."""
    power = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)
    epochs = (
        target.budget * F.sum("tokens") * F.max(power / F.col("tokens")) / F.sum(power)
    )
    flat_enough = entropy >= target.entropy * F.log(F.count("*")) - _ROUNDING_TOLERANCE
    too_repetitive = epochs > target.max_epochs + _ROUNDING_TOLERANCE
    trials = sources.select(
        "tokens", F.explode(F.lit(exponents)).alias("exponent")
    ).groupBy("exponent")
    outcomes = trials.agg(
        F.sum(power).alias("mass"),
        F.sum("tokens").alias("tokens"),
        epochs.alias("epochs"),
        too_repetitive.alias("too_repetitive"),
        (flat_enough | too_repetitive).alias("may_rise"),
    )
    return sorted(outcomes.collect())


def _exclusive_running_sum(size: str, group: list[str], *order: Column | str) -> Column:
    so_far = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(size).over(so_far) - F.col(size)


def _schedule_blocks(rows: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """For each reading of a block within its source's quota, the tokens that the source gives before it."""
    sizes = materialize(
        rows.groupBy("pool", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    blocks = sizes.filter("block_tokens > 0")
    totals = blocks.groupBy("pool").agg(
        F.sum("block_tokens").alias("tokens"), F.count("*").alias("blocks")
    )
    weights = source_weights(materialize(totals), target).filter("quota > 0")
    epochs = F.explode(F.expr("sequence(0, int((quota - 1) div tokens))"))
    readings = lookup_join(
        blocks, weights, ["pool"], ["block"], counted_in="blocks"
    ).withColumn("epoch", epochs)
    shuffled = F.xxhash64(F.lit(seed), "pool", "epoch", "block")
    start = F.col("epoch") * F.col("tokens") + _exclusive_running_sum(
        "block_tokens", ["pool", "epoch"], shuffled, "block"
    )
    within = readings.withColumn("block_start", start).filter("block_start < quota")
    return within.select(
        "pool", "block", "epoch", "block_start", "quota", "weight", "exponent"
    )
