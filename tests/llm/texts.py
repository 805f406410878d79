"""Synthetic test documents, including edge cases."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "to", "ru", "ki", "so"],
    "bb": [
        "sch",
        "ung",
        "ein",
        "\N{LATIN SMALL LETTER U WITH DIAERESIS}b",
        "er",
        "tz",
        "ge",
        "pf",
    ],
    "cc": ["да", "не", "ко", "ст", "ли", "вы"],
}

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_NAMES = (
    "key_id",
    "key_hash",
    "node",
    "block",
    "rank",
    "row",
    "copy",
    "pool",
    "offset",
    "tokens",
    "count",
    "first",
    "removed",
    "lines",
    "words",
    "prediction",
    "aside_0",
    "_share",
    "_right_node",
    "digest",
    "page",
    "odd.`name",
)


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate ID and a duplicate row."""
    return [
        (900, None, "aa", "web"),
        (901, "", None, "web"),
        (902, " \t\r\n\v\f ", "aa", None),
        (903, "one", "aa", "books"),
        (904, "123 !!! \N{GRINNING FACE}", "aa", "web"),
        (905, "no\N{NO-BREAK SPACE}break\x1fhere \x00 ÉA ~ <|endoftext|>", None, None),
        (906, generate_text("long", 30_000), "aa", "books"),
        (907, "x" * 20_000, None, "web"),
        (None, generate_text("first without id", 60), "aa", "web"),
        (None, generate_text("second without id", 60, "bb"), "bb", None),
        (908, generate_text("one of an id", 50), "aa", "web"),
        (908, generate_text("other of an id", 50), "aa", "web"),
        *[(909, generate_text("repeated row", 70), "aa", "books")] * 2,
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def assert_native(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
