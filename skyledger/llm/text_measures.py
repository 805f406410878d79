"""Measures of a single text that show junk and repetition, in built-in functions only and without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.llm.expressions import WORD, let, total, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

_SYMBOL = r"[#*$%&|<>]"


def measure_text(text: ColumnOrName, window_words: int = REPEAT_WINDOW_WORDS) -> Column:
    """A struct of counts over the whole text, all 0 for a null or empty one.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of markup and spam;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and ``n_repeat_words``, the words inside a
    window of ``window_words`` words that the text has more than once, its first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(worded_lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > window_words, _count_repeated_words(words, window_words)
            ).otherwise(0),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in named.items()]
        )

    return let(words_of(text), counts)


def fails_basic_rules(
    measures: Column, min_words: int = MIN_WORDS, max_percent: int = MAX_REPEAT_PERCENT
) -> Column:
    """Whether a text with these measures is too short or repeats too much of itself."""
    n_words = measures["n_words"]
    return (n_words < min_words) | (
        100 * measures["n_repeat_words"] > max_percent * n_words
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Hashes show cheaply that most texts repeat no window. The others are sorted by the windows' own words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, width))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            before, after = (F.get(ordered, index + step)["words"] for step in (-1, 1))
            return (item["words"] == before) | (item["words"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        return total(
            F.transform(
                repeated,
                lambda start, i: F.least(F.get(repeated, i + 1) - start, F.lit(width)),
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    spelled = F.transform(
        starts,
        lambda start: F.struct(window(start).alias("words"), start.alias("start")),
    )
    return F.when(
        let(hashes, _count_duplicates) > 0,
        let(let(F.sort_array(spelled), repeated_starts), covered),
    ).otherwise(0)
