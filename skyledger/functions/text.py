"""String column expressions."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

# All Unicode whitespace characters. None has a code point above the ideographic space.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def strip_to_null(column: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including line breaks. Return null if the result is empty."""
    return F.nullif(F.btrim(column, F.lit(WHITE_SPACE)), F.lit(""))


def decode_utf8(column: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input.

    Only valid UTF-8 is unchanged by a round trip through a Java string. This check gives the same result as
    ``try_validate_utf8`` in less than half the time, which matters because it runs on every message.
    """
    text = as_column(column).cast("string")
    return F.when(F.format_string("%s", text) == text, text)


def percent_encode(column: ColumnOrName) -> Column:
    """Percent-encode a string so that it round-trips through both URL path and form decoding."""
    form_encoded = F.url_encode(column)
    return F.replace(
        F.replace(form_encoded, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")
    )


def fill_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with a column or a string literal.

    Values are concatenated verbatim, so braces and percent signs in them need no escaping.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.lit(values[name]))
    return F.concat(*parts)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
