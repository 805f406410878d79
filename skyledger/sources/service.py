"""Weather API clients that send requests from the executors or replay recorded responses.

The access token is never stored in a column. URLs contain a placeholder that is replaced with the token only
at request time, and the token is redacted from error messages before they are returned.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import fill_template, percent_encode
from skyledger.operators.ranking import first_row_per_key
from skyledger.operators.remote import call_for_each
from skyledger.sources.datasets import SCHEMAS

MASK = "***"

# The URL template and token used to record the archived calls.
RECORDED_URL_TEMPLATE = "http://wx.invalid/v1/now?key={token}&q={query}&aqi=yes"
RECORDED_TOKEN = "DEMO-TOKEN"

Transport = Callable[[str], tuple[int, str]]
"""Sends a GET request to a URL and returns the status and body. Raises if no response is received."""

_OUTCOME_COLUMNS = ("fetched_at", "elapsed_ms", "http_status", "body", "failure")


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int, str]:
    """Send a GET request and return the status and body, even for HTTP errors. This is the default transport."""
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}),
            timeout=timeout_seconds,
        )
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True, kw_only=True)
class WeatherService(ABC):
    """Base class for weather API clients. ``url_template`` contains ``{token}`` and ``{query}`` placeholders."""

    url_template: str
    token: str = field(repr=False)

    def fetch(self, locations: DataFrame, polls: Sequence[int] = ()) -> DataFrame:
        """Query each ``location_id`` by its ``search_text``, either once or once per poll round in ``polls``.

        Each request produces a row with its ``url``, ``request_id``, ``fetched_at``, ``elapsed_ms``, and
        either ``http_status`` and ``body`` or a ``failure``.
        """
        url = fill_template(
            self.url_template, token=MASK, query=percent_encode("search_text")
        )
        poll_round = F.explode_outer(F.lit(list(polls)).cast("array<int>"))
        return self._call(
            locations.select(
                "location_id", poll_round.alias("poll_round"), url.alias("url")
            ),
            polls,
        )

    @abstractmethod
    def _call(self, requests: DataFrame, polls: Sequence[int]) -> DataFrame:
        """Return the requests with ``request_id`` and the result columns added, and the token redacted."""


@dataclass(frozen=True, kw_only=True)
class LiveService(WeatherService):
    """Calls the weather API through ``transport``.

    Concurrency is capped at ``tasks`` times ``connections_per_task`` requests, and each connection sleeps
    for ``pause_seconds`` after a request. Together these limit the request rate. A retried task resends its
    requests and gets newer data, so materialize the responses before using them.
    """

    transport: Transport = http_get
    tasks: int = 8
    connections_per_task: int = 4
    pause_seconds: float = 0

    def _call(self, requests: DataFrame, polls: Sequence[int]) -> DataFrame:
        result_schema = StructType(
            [SCHEMAS["api_responses"][name] for name in _OUTCOME_COLUMNS]
        )
        call_fn = partial(
            _get,
            transport=self.transport,
            token=self.token,
            pause_seconds=self.pause_seconds,
        )
        responses = call_for_each(
            requests,
            "url",
            call_fn,
            result_schema,
            self.tasks,
            self.connections_per_task,
        )
        return responses.withColumn(
            "request_id", F.xxhash64("location_id", "poll_round", "fetched_at")
        )


def _get(
    masked_url: str, transport: Transport, token: str, pause_seconds: float
) -> dict[str, Any]:
    encoded_token = quote(token, safe="")

    def redact_token(text: str) -> str:
        return (
            text.replace(encoded_token, MASK).replace(token, MASK)
            if text and token
            else text
        )

    start_time = time.monotonic()
    try:
        status, body = transport(masked_url.replace(MASK, encoded_token))
        result = {
            "http_status": status,
            "body": body if status == 200 else redact_token(body),
        }
    except Exception as error:
        result = {"failure": redact_token(f"{type(error).__name__}: {error}")}
    result |= {
        "fetched_at": datetime.now(UTC),
        "elapsed_ms": round((time.monotonic() - start_time) * 1000),
    }
    time.sleep(pause_seconds)
    return result


@dataclass(frozen=True)
class RecordedService(WeatherService):
    """Replays the first recorded call per location, or per location and poll round.

    The recorded data grows with the number of polled locations, so it is joined instead of loaded into task memory.
    """

    calls: DataFrame
    _: KW_ONLY
    url_template: str = RECORDED_URL_TEMPLATE
    token: str = field(default=RECORDED_TOKEN, repr=False)

    def _call(self, requests: DataFrame, polls: Sequence[int]) -> DataFrame:
        join_keys = ["location_id", "poll_round"] if polls else ["location_id"]
        calls = (
            self.calls.filter(F.col("poll_round").isin(*polls)) if polls else self.calls
        )
        responses = first_row_per_key(
            calls.select(*join_keys, "request_id", *_OUTCOME_COLUMNS),
            join_keys,
            ["request_id"],
        )
        redacted_failure = F.replace("failure", F.lit(self.token), F.lit(MASK))
        failure = F.when(F.col("request_id").isNull(), "no response").otherwise(
            redacted_failure
        )
        return requests.join(responses, join_keys, "left").withColumn(
            "failure", failure
        )
