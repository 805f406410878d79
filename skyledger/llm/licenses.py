"""Recognising licences sentence by sentence (German, Manabe and Inoue, 2010), in built-in functions only.

A text is cut into sentences, each is normalised and mapped to the identifier of a known licence sentence, and the
run of identifiers is matched against ordered rules. It is one projection: nothing is shuffled or joined.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import stash_columns
from skyledger.llm.expressions import let
from skyledger.llm.license_rules import (
    CATEGORIES,
    CUE_KEYWORDS,
    IGNORED,
    RULES,
    SENTENCES,
    LicenseRule,
)

UNKNOWN = "Unknown"

# A sentence ends at its mark, but not at the "v." before a version or the colon of a tag. It runs on over a line
# break, as in a comment, but not over a line without letters or digits.
_SENTENCE_END = r"[.!?:](?<!\bv\.|identifier:)\s|\n[^\p{L}\p{N}\n]*\n"

# A tag may join several licences by AND and OR. Each is matched where the one before it ended, exception included.
_TAG = "spdx-license-identifier:"
_TAGGED_LICENSE = (
    rf"(?:{_TAG}|\G(?!\A)[\h)]+(?:and|or)\b)[\h(]*([\w.+-]+)(?:\h+with\h+[\w.+-]+)?"
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Add the ``license_sentences`` and ``licenses`` of each whole ``text``, in order, and the ``license_category``.

    Case, punctuation, line breaks and comment marks do not matter, nor does other text between the sentences. Licence
    sentences that complete no rule give the licence ``Unknown``. Of several licences the most restrictive sets the
    category, even where an SPDX tag offers a choice, and a licence that is stated twice is listed once.

    Null and empty texts have no licences and the category ``none``. Every row stays, repeated ones too, and so do its
    columns unless named like a result.
    """
    rows, restore = stash_columns(docs, "text")
    scanned = rows.withColumn(
        "license_sentences", _sentence_identifiers(F.col("text"), sentences, cues)
    )
    identifiers = F.col("license_sentences")
    licenses = F.when(
        F.size(identifiers) > 0, _apply_rules(rules, identifiers)
    ).otherwise(F.array())
    named = scanned.withColumn("licenses", licenses)

    def has(category: str) -> Column:
        names = [rule.license for rule in rules if rule.category == category] + [
            UNKNOWN
        ] * (category == "unknown")
        return F.arrays_overlap("licenses", F.lit(names).cast("array<string>"))

    category = F.coalesce(
        *[F.when(has(category), category) for category in CATEGORIES], F.lit("none")
    )
    return restore(
        named.withColumn("license_category", category),
        "license_sentences",
        "licenses",
        "license_category",
    )


def _sentence_identifiers(
    text: Column, sentences: Mapping[str, str], cues: Sequence[str]
) -> Column:
    def has_cue(lowered: Column) -> Column:
        return reduce(or_, [lowered.contains(cue) for cue in cues])

    def identify(normalised: Column) -> Column:
        known = [
            F.when(normalised.rlike(rf"\b(?:{phrase})\b"), name)
            for name, phrase in sentences.items()
        ]
        return F.when(~normalised.rlike(IGNORED), F.coalesce(*known))

    def normalise(sentence: Column) -> Column:
        return F.replace(
            F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "),
            F.lit("licence"),
            F.lit("license"),
        )

    def identifiers(lowered: Column) -> Column:
        legal = F.filter(F.split(_tags_as_sentences(lowered), _SENTENCE_END), has_cue)
        found = F.array_compact(
            F.transform(legal, lambda sentence: let(normalise(sentence), identify))
        )
        return F.when(has_cue(lowered), found).otherwise(F.array())

    return let(F.lower(text), identifiers)


def _tags_as_sentences(lowered: Column) -> Column:
    """The text with a sentence of its own for each licence that an SPDX tag names."""
    separated = F.regexp_replace(lowered, _TAGGED_LICENSE, f". {_TAG} $1. ")
    return F.when(lowered.contains(_TAG), separated).otherwise(lowered)


def _apply_rules(rules: Sequence[LicenseRule], identifiers: Column) -> Column:
    """Each rule in turn replaces the runs of ``<identifier>`` that it matches by its ``[licence]``."""
    run = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for rule in rules:
        steps = [
            f"(?:<{step[:-1]}>)?" if step.endswith("?") else f"<{step}>"
            for step in rule.sentences.split()
        ]
        run = F.regexp_replace(run, "".join(steps), f"[{rule.license}]")
    run = F.regexp_replace(run, r"<\w+>", f"[{UNKNOWN}]")
    return F.array_distinct(F.regexp_extract_all(run, F.lit(r"\[(.*?)\]"), 1))
