"""Flatten nested structs with a known schema in a single projection, for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from skyledger.functions.columns import quoted


class _Leaf(NamedTuple):
    path: tuple[str, ...]
    data_type: DataType


def flatten_structs(
    df: DataFrame,
    separator: str = "_",
    prefix: str = "",
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Flatten structs depth-first into one column per leaf field, named by its path. Arrays and maps are left intact.

    Columns in ``keep`` come first and are passed through unchanged. On a name collision the later field
    overwrites the earlier one, or a ``ValueError`` is raised if ``strict`` is set.
    """
    nested_schema = StructType([field for field in df.schema if field.name not in keep])
    leaves = _named_leaves(nested_schema, separator, prefix, strict)
    return df.selectExpr(
        *map(quoted, keep),
        *[
            f"{'.'.join(map(quoted, leaf.path))} AS {quoted(name)}"
            for name, leaf in leaves.items()
        ],
    )


def flat_schema(
    schema: StructType, separator: str = "_", prefix: str = ""
) -> StructType:
    """Return the schema that ``flatten_structs`` produces for the given input schema."""
    leaves = _named_leaves(schema, separator, prefix, strict=False)
    return StructType(
        [StructField(name, leaf.data_type) for name, leaf in leaves.items()]
    )


def _named_leaves(
    schema: StructType, separator: str, prefix: str, strict: bool
) -> dict[str, _Leaf]:
    leaves_by_name: dict[str, _Leaf] = {}
    for leaf in _walk(schema, ()):
        name = separator.join(dropwhile(lambda part: not part, (prefix, *leaf.path)))
        if strict and name in leaves_by_name:
            raise ValueError(
                f"{leaves_by_name[name].path} and {leaf.path} both flatten to {name!r}"
            )
        leaves_by_name[name] = leaf
    return leaves_by_name


def _walk(data_type: DataType, path: tuple[str, ...]) -> Iterator[_Leaf]:
    if not isinstance(data_type, StructType):
        yield _Leaf(path, data_type)
        return
    for field in data_type:
        yield from _walk(field.dataType, (*path, field.name))
