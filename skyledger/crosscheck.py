"""DuckDB reference queries for testing job output, written for simplicity rather than scale.

A job's reference query is in ``<job name>.sql`` next to its module. If only part of the result is deterministic,
a differently named file covers that part. Queries read the archive's tables as views and can reference the shared
SQL fragments below as ``$name``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql.types import DataType, StructType

from skyledger.schema import DOCUMENT_SCHEMA, PLACE_KEY, WEATHER_COLUMNS, WEATHER_SCHEMA

IDENTIFIED_SQL = """(
    SELECT *, current_last_updated_epoch AS epoch FROM weather
    WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
)"""

# DuckDB also lists Java's three-letter abbreviations, which are not IANA names.
IANA_ZONES_SQL = """(
    SELECT name FROM pg_timezone_names()
    WHERE (length(name) <> 3 AND name NOT LIKE 'SystemV/%')
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET')
)"""

PARSED_MESSAGES_SQL = """(
    WITH decoded AS (SELECT *, try(decode(msg_value)) AS text FROM weather_messages),
    checked AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS any_json FROM decoded),
    objects AS MATERIALIZED (SELECT *, CASE WHEN json_type(any_json) = 'OBJECT' THEN any_json END AS doc FROM checked)
    SELECT * EXCLUDE (any_json), $payload_fields FROM objects
)"""

RESPONSE_LEAVES_SQL = """(
    WITH RECURSIVE bodies AS MATERIALIZED (
        SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses
    ), nodes (request_id, field_name, value, type, ordinals) AS (
        SELECT request_id, '', doc, 'OBJECT', []::UBIGINT[] FROM bodies WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT request_id, if(field_name = '', '', field_name || '_') || item.key, item.value, item.type,
               list_append(ordinals, item.id)
        FROM (FROM nodes WHERE type = 'OBJECT') AS node, json_each(node.value) AS item
    )
    SELECT request_id, field_name, value, type FROM nodes WHERE type <> 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, field_name ORDER BY ordinals DESC) = 1
)"""

LOCATION_PAIRS_SQL = """(
    WITH placed AS (
        SELECT location_id, location_lat AS lat, if(abs(location_lat) = 90, 0, location_lon) AS lon
        FROM poll_locations WHERE location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
    )
    SELECT a.location_id, b.location_id AS other_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM placed AS a JOIN placed AS b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND a.location_id <> b.location_id
)"""

# Accepted JSON types per column type. String columns accept any JSON type.
_ACCEPTED_JSON_TYPES = {
    "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "int": "'BIGINT', 'UBIGINT'",
}


def crosscheck_sql(job: Callable, part: str | None = None) -> str | None:
    """Load the reference query for a job or a named ``part`` of it. Return None if there is no such file."""
    path = Path(inspect.getfile(job)).with_name(f"{part or job.__name__}.sql")
    return (
        _expand_sql_fragments(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def _expand_sql_fragments(statement: str) -> str:
    """Replace the statement's ``$name`` placeholders with the shared SQL fragments."""
    payload_fields = ", ".join(_json_field_expressions(WEATHER_SCHEMA))
    return Template(statement).substitute(
        place=", ".join(PLACE_KEY),
        place_key=f"json_array({', '.join(PLACE_KEY)})::VARCHAR",
        weather_columns=", ".join(f'"{name}"' for name in WEATHER_COLUMNS),
        greatest_row_first=", ".join(
            f'"{name}" DESC NULLS LAST' for name in WEATHER_COLUMNS
        ),
        payload_fields=payload_fields,
        document_fields=", ".join(_json_field_expressions(DOCUMENT_SCHEMA)),
        identified=IDENTIFIED_SQL,
        iana_zones=IANA_ZONES_SQL,
        parsed_messages=Template(PARSED_MESSAGES_SQL).substitute(
            payload_fields=payload_fields
        ),
        response_leaves=RESPONSE_LEAVES_SQL,
        location_pairs=LOCATION_PAIRS_SQL,
    )


def _json_field_expressions(
    data_type: DataType, path: tuple[str, ...] = ()
) -> list[str]:
    """Build SQL expressions that extract each leaf field of a schema from the JSON column ``doc``."""
    if isinstance(data_type, StructType):
        return [
            expr
            for field in data_type
            for expr in _json_field_expressions(field.dataType, (*path, field.name))
        ]
    name = "_".join(path)
    pointer = "/" + "/".join(path)
    sql_type = data_type.simpleString()
    value_expr = f"json_extract_string(doc, '{pointer}')"
    if sql_type in _ACCEPTED_JSON_TYPES:
        type_check = (
            f"json_type(doc, '{pointer}') IN ({_ACCEPTED_JSON_TYPES[sql_type]})"
        )
        value_expr = (
            f"CASE WHEN {type_check} THEN try_cast({value_expr} AS {sql_type}) END"
        )
    return [f'{value_expr} AS "{name}"']
