"""Corpus table access and shared helpers for document keys, rank salting and pass-through columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_running_total
from skyledger.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Composite key for joining results back to documents. It covers both the id and the text, so null or duplicate ids
# cannot cause mismatches. Neither column is ever null.
DOCUMENT_KEY = ["key_id", "key_hash"]

ROWS_PER_RANK = 1000

# This many ranks always fit in a broadcast, and any remaining rank holds less than 1 / _HOT_RANKS of the rows.
_HOT_RANKS = 2**16
_NUMBERING_BITS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_document_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, which are equal for rows with the same id, text and ``extra_columns``."""
    key_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    return docs.withColumns(
        {"key_id": key_id, "key_hash": F.xxhash64("doc_id", "text", *extra_columns)}
    )


def salt_duplicate_ranks(df: DataFrame) -> DataFrame:
    """Salt any ``rank`` hash shared by more than ``ROWS_PER_RANK`` duplicate rows, giving each row its own rank.

    This prevents skew when partitioning by rank. Duplicates are numbered from 1 in bounded chunks, so the salted
    ranks do not depend on the input partitioning.
    """
    rank_counts = df.groupBy("rank").count().filter(F.col("count") > ROWS_PER_RANK)
    hot_ranks = F.broadcast(
        materialize(rank_counts.orderBy(F.desc("count"), "rank").limit(_HOT_RANKS))
    )
    if hot_ranks.isEmpty():
        return df
    hot_rows = materialize(
        df.join(hot_ranks, "rank", "semi").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    numbered = with_running_total(
        hot_rows,
        ["rank"],
        "row",
        F.lit(1),
        F.shiftright("row", _NUMBERING_BITS),
        "copy",
    )
    salted = numbered.withColumn("rank", F.xxhash64("rank", "copy")).select(*df.columns)
    return salted.unionByName(df.join(hot_ranks, "rank", "anti"))


def stash_columns(
    df: DataFrame, *required: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Temporarily rename all but the ``required`` columns to avoid collisions with an operator's own columns.

    Returns the renamed DataFrame and a restore function, which takes the processed DataFrame and the output column
    names. It selects the input columns followed by the outputs, which replace input columns of the same name.
    """
    aliases = [
        name.lower() if name.lower() in required else f"aside_{index}"
        for index, name in enumerate(df.columns)
    ]

    def restore(processed: DataFrame, *outputs: str) -> DataFrame:
        restored = [
            F.col(alias).alias(name)
            for alias, name in zip(aliases, df.columns)
            if name.lower() not in outputs
        ]
        return processed.select(*restored, *outputs)

    return df.toDF(*aliases), restore
