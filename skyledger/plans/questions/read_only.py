"""Run untrusted SQL, such as language model output, with read-only access to a given set of views.

Validation uses Spark's own parser and analyser. It guards against mistakes and simple abuse, but is not a
substitute for access controls on the account that Spark runs under.
"""

import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import (
    FIRST_COMPLETED,
    Future,
    ThreadPoolExecutor,
    as_completed,
    wait,
)
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.errors import SPARK_ERRORS, error_summary
from skyledger.schema import STRING, struct_of
from skyledger.session import fork_session
from skyledger.workspace import scratch_folder

_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Functions that call arbitrary Java code.
_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")

# Logical plan leaf nodes that do not read stored data.
_ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}

_OUTCOMES_PER_FILE = 256


class _Outcome(NamedTuple):
    sql_text: str
    status: str
    error: str | None = None
    timed_out: bool = False


class RejectedStatementError(ValueError):
    """Raised before execution when the SQL text is not exactly one read-only query."""


class HiddenTableError(LookupError):
    """Raised before execution when a query reads anything other than the allowed views."""


class ReadOnlySql:
    """An isolated, read-only Spark session that can only access ``views``."""

    def __init__(self, spark: SparkSession, views: Mapping[str, DataFrame]) -> None:
        self._session = fork_session(spark, _SANDBOX_SETTINGS)
        state = self._session._jsparkSession.sessionState()
        self._parser = state.sqlParser()
        for name in _REFLECTION_FUNCTIONS:
            state.functionRegistry().dropFunction(
                self._parser.parseFunctionIdentifier(name)
            )
        for name, df in views.items():
            self._adopt(name, df)

    def query(self, sql_text: str) -> DataFrame:
        """Validate a single query and return its lazy DataFrame. Comments and trailing semicolons are allowed."""
        # The grammar only accepts a query after DESCRIBE QUERY, which also rules out WITH ... INSERT.
        try:
            is_query = (
                self._parser.parsePlan(f"DESCRIBE QUERY {sql_text}").nodeName()
                == "DescribeQueryCommand"
            )
        except ParseException as error:
            raise RejectedStatementError(
                f"Not a single query: {error.getCondition()}."
            ) from error
        if not is_query:
            raise RejectedStatementError("Not a single query.")
        result = self._session.sql(sql_text)
        _validate_plan(result._jdf.queryExecution().analyzed())
        return result

    def run_each(
        self,
        statements: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        summary_schema: StructType,
        max_workers: int = 8,
        timeout_seconds: float | None = None,
    ) -> DataFrame:
        """Run each distinct ``sql_text`` and return its ``status``, any ``error`` and its one-row ``summarize`` output.

        The status is ``rejected``, ``failed`` or ``ran``. Each statement runs as a Spark job over the full views,
        and an executor writes its summary row. Failures are isolated per statement. A runaway query can occupy all
        cores until its timeout, so if several statements time out, each is retried once, sequentially.
        """
        schema = StructType(
            [*struct_of(sql_text=STRING, status=STRING, error=STRING), *summary_schema]
        )
        spark = statements.sparkSession
        path = scratch_folder(statements.sparkSession)

        def execute(sql_text: str) -> _Outcome:
            start_time = time.monotonic()
            try:
                with self._cancelled_after(timeout_seconds):
                    summary = summarize(self.query(sql_text)).withColumns(
                        {"sql_text": F.lit(sql_text), "status": F.lit("ran")}
                    )
                    summary.write.parquet(f"{path}/{uuid4().hex}")
                return _Outcome(sql_text, "ran")
            except RejectedStatementError as error:
                return _Outcome(sql_text, "rejected", str(error))
            except (HiddenTableError, *SPARK_ERRORS) as error:
                if (
                    timeout_seconds is not None
                    and time.monotonic() - start_time >= timeout_seconds
                ):
                    return _Outcome(
                        sql_text,
                        "failed",
                        f"Cancelled after {timeout_seconds:g} seconds.",
                        timed_out=True,
                    )
                return _Outcome(sql_text, "failed", error_summary(error))

        sql_texts = (
            row.sql_text
            for row in statements.select("sql_text")
            .dropna()
            .distinct()
            .toLocalIterator()
        )
        outcomes = _retry_timeouts(
            spark, execute, _run_concurrently(spark, execute, sql_texts, max_workers)
        )
        for batch in batched(
            (outcome for outcome in outcomes if outcome.error), _OUTCOMES_PER_FILE
        ):
            failures = spark.createDataFrame(
                pa.Table.from_pylist([outcome._asdict() for outcome in batch])
            )
            failures.coalesce(1).write.parquet(f"{path}/{uuid4().hex}")
        return (
            spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
        )

    def _adopt(self, name: str, df: DataFrame) -> None:
        """Register another session's DataFrame as a temp view, using a short-lived global temp view."""
        global_view = f"bridge_{uuid4().hex}"
        df.createGlobalTempView(global_view)
        try:
            database = self._session.conf.get("spark.sql.globalTempDatabase")
            self._session.table(f"{database}.{global_view}").createTempView(name)
        finally:
            self._session.catalog.dropGlobalTempView(global_view)

    @contextmanager
    def _cancelled_after(self, timeout_seconds: float | None) -> Iterator[None]:
        """Cancel the Spark jobs started by this thread when the timeout expires."""
        if timeout_seconds is None:
            yield
            return
        sc = self._session.sparkContext
        job_group = uuid4().hex
        timer = threading.Timer(
            timeout_seconds, sc._jsc.sc().cancelJobGroupAndFutureJobs, [job_group]
        )
        sc.setJobGroup(job_group, "read-only statement", interruptOnCancel=True)
        timer.start()
        try:
            yield
        finally:
            timer.cancel()


def _run_concurrently(
    spark: SparkSession,
    execute: Callable[[str], _Outcome],
    sql_texts: Iterable[str],
    max_workers: int,
) -> Iterator[_Outcome]:
    """Yield outcomes in completion order, submitting the next statement as soon as a worker is free."""
    pending: set[Future] = set()
    with ThreadPoolExecutor(max_workers) as pool:
        for sql_text in sql_texts:
            # Create a new wrapper per statement, because calls to the same wrapper share job properties.
            pending.add(
                pool.submit(inheritable_thread_target(spark)(execute), sql_text)
            )
            if len(pending) == max_workers:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from map(Future.result, done)
        yield from map(Future.result, as_completed(pending))


def _retry_timeouts(
    spark: SparkSession,
    execute: Callable[[str], _Outcome],
    outcomes: Iterable[_Outcome],
) -> Iterator[_Outcome]:
    timeouts = []
    for outcome in outcomes:
        if outcome.timed_out:
            timeouts.append(outcome)
        else:
            yield outcome
    yield from (
        timeouts
        if len(timeouts) < 2
        else _run_concurrently(spark, execute, [t.sql_text for t in timeouts], 1)
    )


def _validate_plan(plan: JavaObject) -> None:
    """Check that an analysed plan and its subqueries run no scripts and read only the session's temp views."""
    stack = [plan]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name == "ScriptTransformation":
            raise RejectedStatementError("A query may not run a script.")
        if (
            node_name == "View"
            and node.isTempView()
            and node.desc().identifier().database().isEmpty()
        ):
            continue
        if node_name == "View" or (
            node.children().isEmpty() and node_name not in _ALLOWED_LEAF_NODES
        ):
            raise HiddenTableError(
                "The query reads a table that it has not been given."
            )
        for nodes in (node.children(), node.subqueries()):
            stack.extend(nodes.apply(index) for index in range(nodes.size()))
