"""The language model that writes SQL: a client of the caller's, or recorded replies standing in for it."""

import pkgutil
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.operators.ranking import first_row_per_key
from skyledger.operators.remote import call_for_each
from skyledger.schema import STRING, struct_of
from skyledger.workspace import materialize

CLIENT_SETTING = "spark.skyledger.model.client"


class Completion(NamedTuple):
    """The generated text, and whether it was truncated by the token limit."""

    text: str | None
    truncated: bool = False


Client = Callable[..., Completion | str]
"""Called as ``client(prompt, temperature=..., max_tokens=...)``. Raises if the request fails."""


class Model(Protocol):
    """Interface for completing a DataFrame of prompts. Responses are reusable only for the same model ``name``."""

    name: str

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Return at most one response per (``question``, ``prompt``) row. Input rows must be distinct.

        The output columns are ``question``, ``call_id``, ``text``, ``truncated`` and ``failure``. ``call_id`` is
        null for failed calls.
        """


@dataclass(frozen=True)
class LiveModel:
    """Sends prompts through ``client`` from the executors, retrying failed calls with exponential backoff.

    The defaults request a short, deterministic response. Set ``label`` if the same client function can serve
    multiple models.
    """

    client: Client
    temperature: float = 0
    max_tokens: int = 100
    attempts: int = 3
    backoff_seconds: float = 1
    tasks: int = 4
    connections_per_task: int = 4
    label: str = ""

    @property
    def name(self) -> str:
        client_name = f"{self.client.__module__}:{getattr(self.client, '__qualname__', self.client)}"
        return f"{self.label or client_name} at temperature {self.temperature:g} with {self.max_tokens} tokens"

    @classmethod
    def from_session(cls, spark: SparkSession) -> "LiveModel | None":
        """Build a model from the ``module:function`` client in the session config, or return None if it is unset."""
        client_name = spark.conf.get(CLIENT_SETTING, None)
        return cls(pkgutil.resolve_name(client_name)) if client_name else None

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Send the prompts and eagerly materialize the responses, so downstream steps do not repeat paid calls."""
        send = partial(
            self.client, temperature=self.temperature, max_tokens=self.max_tokens
        )
        call_fn = partial(
            _send_with_retries,
            send=send,
            attempts=self.attempts,
            backoff_seconds=self.backoff_seconds,
        )
        result_schema = struct_of(text=STRING, truncated=BooleanType(), failure=STRING)
        requests = prompts.select("question", "prompt")
        responses = call_for_each(
            requests,
            "prompt",
            call_fn,
            result_schema,
            self.tasks,
            self.connections_per_task,
        )
        call_id = F.when(F.col("failure").isNull(), F.xxhash64("prompt"))
        return materialize(
            responses.select("question", call_id.alias("call_id"), *result_schema.names)
        )


def _send_with_retries(
    prompt: str, send: Client, attempts: int, backoff_seconds: float
) -> dict[str, Any]:
    last_error = "not attempted"
    for attempt in range(attempts):
        if attempt:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
        try:
            response = send(prompt)
            text, truncated = (
                response if isinstance(response, tuple) else (response, False)
            )
            if not isinstance(text, str | None):
                raise TypeError(
                    f"the client returned {type(text).__name__} instead of text"
                )
            return {"text": text, "truncated": bool(truncated)}
        except Exception as error:
            last_error = f"{type(error).__name__}: {error}"
    return {"failure": last_error}


@dataclass(frozen=True)
class RecordedModel:
    """Replays recorded calls, using the first successful call whose question matches exactly."""

    calls: DataFrame
    name: str = "recorded replies"

    def successful_calls(self) -> DataFrame:
        """Return the ``question``, ``call_id``, first block's ``text`` and ``truncated`` flag of successful calls."""
        return self.calls.filter(F.col("http_status") == 200).select(
            "question",
            "call_id",
            F.get("blocks", 0)["text"].alias("text"),
            F.col("stop_reason").eqNullSafe("length").alias("truncated"),
        )

    def complete(self, prompts: DataFrame) -> DataFrame:
        responses = first_row_per_key(
            self.successful_calls(), ["question"], ["call_id"]
        )
        return responses.join(prompts.select("question"), "question").withColumn(
            "failure", F.lit(None).cast("string")
        )
