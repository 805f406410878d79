"""Removing the lines that many documents of one host share, such as menus and footers, in built-in functions only.

Lines are counted by hash, with partial sums in each task, so neither a hot host nor a hot line gathers in one place.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import DOCUMENT_KEY, stash_columns, with_document_key
from skyledger.llm.expressions import let, total, words_of
from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize, materialize_compressed

_LINE_KEY = ["host_hash", "line_hash"]


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when too little of a document is left without such lines.

    A line goes if it is in more than ``max_documents`` documents of a host, however large the host is. Setting
    ``max_share`` spares the lines that are in no more than that share of the host's documents.
    A document that loses lines is depleted below ``min_words_left`` words or ``min_share_left`` of its words.
    """

    max_documents: int = 10
    max_share: float = 0.0
    min_words_left: int = 20
    min_share_left: float = 0.3


def remove_frequent_lines(
    docs: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    host: str = "source",
) -> DataFrame:
    """Cut the boilerplate lines from ``text``, and add ``n_lines_removed``, ``n_words_removed`` and ``depleted``.

    Lines are compared in lower case, with every number as 0 and white space as one space. Those without a word
    always stay, so null and empty texts do too; long texts count in full. A null host is a host. Rows with the same
    id, host and text are one document and get the same result, and ids may be null or reused. Every row stays, and
    so do its columns unless named like a result.
    """
    rows, restore = stash_columns(docs, "doc_id", "text", host.lower())
    keyed = with_document_key(rows, host)
    lines = F.split("text", "\n")
    described = F.transform(lines, _summarize_line)
    outlines = keyed.select(
        *DOCUMENT_KEY, F.xxhash64(host).alias("host_hash"), described.alias("lines")
    )
    outlines = materialize_compressed(
        outlines.distinct().withColumn("all_words", total(F.col("lines.words")))
    )
    judged = keyed.join(_removals_per_document(outlines, limits), DOCUMENT_KEY, "left")

    def remaining(all_lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "removed")
        return F.concat_ws("\n", F.transform(numbers, lambda number: all_lines[number]))

    cleaned = judged.withColumn(
        "text", F.nvl2("removed", let(lines, remaining), "text")
    )
    untouched = {"n_lines_removed": 0, "n_words_removed": 0, "depleted": False}
    return restore(cleaned.fillna(untouched), *untouched)


def _summarize_line(line: Column) -> Column:
    normalised = words_of(F.regexp_replace(F.lower(line), "[0-9]+", "0"))
    return let(
        normalised,
        lambda words: F.struct(
            F.xxhash64(words).alias("line_hash"), F.size(words).alias("words")
        ),
    )


def _frequent_lines(outlines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """The lines above the limits, with their number of ``documents``."""
    worded = F.filter("lines", lambda line: line["words"] > 0)
    distinct = outlines.select(
        "host_hash", F.explode(F.array_distinct(worded["line_hash"])).alias("line_hash")
    )
    counted = distinct.groupBy(*_LINE_KEY).agg(F.count("*").alias("documents"))
    common = materialize_compressed(
        counted.filter(F.col("documents") > limits.max_documents)
    )
    if not limits.max_share:
        return common
    hosts = materialize(
        outlines.groupBy("host_hash").agg(F.count("*").alias("host_documents"))
    )
    shared = lookup_join(common, hosts, ["host_hash"], ["line_hash"])
    frequent = shared.filter(
        F.col("documents") > limits.max_share * F.col("host_documents")
    )
    return materialize(frequent.drop("host_documents"))


def _removals_per_document(
    outlines: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """What each document loses that loses anything. The verdict needs no second look at the text."""
    numbered = outlines.select(
        *DOCUMENT_KEY,
        "host_hash",
        "all_words",
        F.posexplode("lines").alias("number", "line")
    )
    lines = numbered.select("*", "line.*").drop("line").filter("words > 0")
    lost = lookup_join(
        lines,
        _frequent_lines(outlines, limits),
        _LINE_KEY,
        DOCUMENT_KEY,
        counted_in="documents",
    )
    left = F.max("all_words") - F.sum("words")
    return lost.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("number").alias("removed"),
        F.count("*").alias("n_lines_removed"),
        F.sum("words").alias("n_words_removed"),
        (
            (left < limits.min_words_left)
            | (left < limits.min_share_left * F.max("all_words"))
        ).alias("depleted"),
    )
