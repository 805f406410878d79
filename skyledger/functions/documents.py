"""Flatten JSON strings whose schema is not known in advance.

This is the only per-row step in the data path that runs in Python. Built-in expressions cannot recurse
to arbitrary depth, and the variant type loses the key order needed to resolve name collisions.
"""

import json
import sys
from collections.abc import Mapping
from json.encoder import encode_basestring_ascii
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName

_FLATTENED_TYPE = pa.struct({"text": pa.string(), "field_count": pa.int32()})
_JSON_LITERALS = {None: "null", True: "true", False: "false"}


def flatten_json(
    text: ColumnOrName,
    separator: str = "_",
    prefix: str = "",
    overrides: Mapping[str, Column] | None = None,
) -> Column:
    """Flatten a JSON object of any depth, returning a struct of the flattened JSON ``text`` and its ``field_count``.

    Leaves are named by key path. Arrays and nulls are leaves, empty objects are dropped, and name collisions keep
    the last occurrence. Numbers are preserved verbatim. ``overrides`` are strings applied after flattening that
    replace leaves of the same name. Input other than a single JSON object yields the text ``null`` and zero fields.
    """
    overrides = overrides or {}
    override_names = tuple(overrides)

    def parse_and_flatten(
        decoder: json.JSONDecoder, body: str, values: tuple[str, ...]
    ) -> tuple[str, int]:
        try:
            document = decoder.decode(body)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return "null", 0
        leaves = _flatten_document(document, separator, prefix) | dict(
            zip(override_names, values)
        )
        return _encode(leaves), len(leaves)

    @F.arrow_udf("text string, field_count int")
    def flatten_batch(texts: pa.Array, *override_values: pa.Array) -> pa.Array:
        fast_decoder = _decoder()
        fallback_decoder = _decoder()
        fallback_decoder.scan_once = py_make_scanner(fallback_decoder)

        def flatten_row(body: str, *values: str) -> tuple[str, int]:
            try:
                return parse_and_flatten(fast_decoder, body, values)
            except RecursionError:
                # The pure-Python scanner keeps its frames on the heap and needs two per nesting level.
                original_limit = sys.getrecursionlimit()
                sys.setrecursionlimit(original_limit + 2 * len(body))
                try:
                    return parse_and_flatten(fallback_decoder, body, values)
                finally:
                    sys.setrecursionlimit(original_limit)

        columns = [
            column.to_pylist() for column in (texts.fill_null(""), *override_values)
        ]
        return pa.array(list(map(flatten_row, *columns)), _FLATTENED_TYPE)

    return flatten_batch(text, *overrides.values())


def _decoder() -> json.JSONDecoder:
    """Build a decoder that returns numbers as their source bytes, avoiding precision and range limits."""
    number_parsers = dict.fromkeys(
        ("parse_int", "parse_float", "parse_constant"), str.encode
    )
    return json.JSONDecoder(object_pairs_hook=_deduplicate_keys, **number_parsers)


def _encode(value: Any) -> str:
    value_type = type(value)
    if value_type is bytes:
        return value.decode()
    if value_type is str:
        return encode_basestring_ascii(value)
    if value_type is list:
        return "[" + ",".join([_encode(item) for item in value]) + "]"
    if value_type is dict:
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring_ascii(key)}:{_encode(item)}"
                    for key, item in value.items()
                ]
            )
            + "}"
        )
    return _JSON_LITERALS[value]


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) == len(pairs):
        return members
    return {key: members[key] for key in reversed(dict(reversed(pairs)))}


def _flatten_document(
    document: dict[str, Any], separator: str, prefix: str
) -> dict[str, Any]:
    leaves = {}
    key_path = prefix and prefix + separator
    stack = [(len(key_path), iter(document.items()))]
    while stack:
        path_length, members = stack[-1]
        key_path = key_path[:path_length]
        for key, value in members:
            if type(value) is dict:
                key_path = (key_path or key) and key_path + key + separator
                stack.append((len(key_path), iter(value.items())))
                break
            leaves[key_path + key] = value
        else:
            stack.pop()
    return leaves
