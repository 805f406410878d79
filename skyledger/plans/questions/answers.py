"""Execute model-generated SQL. Statements are deduplicated across questions, so each runs once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import strip_to_null
from skyledger.jobs import job
from skyledger.operators.joins import lookup_join
from skyledger.plans.questions.read_only import ReadOnlySql
from skyledger.plans.questions.translation import (
    VIEW_NAME,
    ask_model,
    join_to_questions,
)
from skyledger.schema import BIGINT, INT, STRING, struct_of
from skyledger.sources.datasets import read_table, read_weather
from skyledger.sources.models import LiveModel, Model, RecordedModel
from skyledger.workspace import materialize

PREVIEW_ROWS = 20

# Statements that exceed this are cancelled and marked as failed, so a runaway query cannot block the rest.
TIMEOUT_SECONDS = 1800


def preview(result: DataFrame) -> DataFrame:
    """Return the first rows of a result as a JSON array of objects, along with the number of rows shown."""
    json_rows = result.limit(PREVIEW_ROWS).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json")
    )
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("json"), ","), F.lit("]")
    )
    return json_rows.agg(
        F.count("*").cast("int").alias("shown_rows"), json_array.alias("preview")
    )


def dimensions(result: DataFrame) -> DataFrame:
    """Return the column and row counts of a fully evaluated result.

    A plain count would let Spark prune the columns and hide any errors in evaluating them. Counting the
    rows of the executed plan forces full evaluation on the executors.
    """
    counts = {
        "column_count": len(result.columns),
        "row_count": result._jdf.queryExecution().toRdd().count(),
    }
    return result.sparkSession.sql(
        "SELECT int(:column_count) AS column_count, bigint(:row_count) AS row_count",
        counts,
    )


def answer(
    questions: DataFrame,
    weather: DataFrame,
    model: Model,
    timeout_seconds: float | None = TIMEOUT_SECONDS,
) -> DataFrame:
    """Generate SQL for each question, run it against the ``weather`` view and return it with a result preview.

    ``status`` is ``answered``, ``no_reply``, ``rejected`` (not a single read-only query) or ``failed``
    (the query raised an error or timed out). ``error`` holds the error message.
    """
    replies = materialize(ask_model(questions, weather.schema, model))
    outcomes = ReadOnlySql(weather.sparkSession, {VIEW_NAME: weather}).run_each(
        replies,
        preview,
        struct_of(shown_rows=INT, preview=STRING),
        timeout_seconds=timeout_seconds,
    )
    status = F.when(F.col("status") == "ran", "answered").otherwise(
        F.coalesce("status", F.lit("no_reply"))
    )
    return join_to_questions(
        questions, lookup_join(replies, outcomes, ["sql_text"], ["question"], "left")
    ).select(
        "question_id",
        "sql_text",
        status.alias("status"),
        "shown_rows",
        "preview",
        "truncated",
        F.coalesce("error", "failure").alias("error"),
    )


def run_statements(
    statements: DataFrame,
    weather: DataFrame,
    timeout_seconds: float | None = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fully execute each distinct ``sql_text`` against the ``weather`` view and join its outcome to the input."""
    outcomes = ReadOnlySql(weather.sparkSession, {VIEW_NAME: weather}).run_each(
        statements,
        dimensions,
        struct_of(column_count=INT, row_count=BIGINT),
        timeout_seconds=timeout_seconds,
    )
    return statements.join(outcomes, "sql_text")


@job
def answer_questions(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Answer plain-language questions with up to 20 rows. Without a ``model``, the recorded replies answer.

    A statement that outlasts ``timeout_seconds`` is ``failed``.
    """
    model = model or RecordedModel(read_table(spark, data_dir, "model_replies"))
    answers = answer(
        read_table(spark, data_dir, "questions"),
        read_weather(spark, data_dir),
        model,
        timeout_seconds,
    )
    return answers.drop("truncated", "error")


@job
def answer_with_live_model(
    spark: SparkSession, data_dir: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Answer questions using the session's configured hosted model, with error reporting and a timeout.

    The client is set by ``spark.skyledger.model.client``. If it is unset, the job falls back to the recorded
    replies. ``answered_by`` records which source was used.
    """
    live_model = LiveModel.from_session(spark)
    model = live_model or RecordedModel(read_table(spark, data_dir, "model_replies"))
    answers = answer(
        read_table(spark, data_dir, "questions"),
        read_weather(spark, data_dir),
        model,
        timeout_seconds,
    )
    return answers.withColumn(
        "answered_by", F.lit("live model" if live_model else "recorded replies")
    )


@job
def run_sql_statements(
    spark: SparkSession, data_dir: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Fully execute every model-generated statement, rejecting any that is not a single read-only query.

    Statements that exceed ``timeout_seconds`` are marked ``failed``.
    """
    statements = (
        RecordedModel(read_table(spark, data_dir, "model_replies"))
        .successful_calls()
        .groupBy(strip_to_null("text").alias("sql_text"))
        .agg(F.min("call_id").alias("first_call_id"))
    )
    outcomes = run_statements(
        statements, read_weather(spark, data_dir), timeout_seconds
    )
    return outcomes.select(
        "first_call_id", "sql_text", "status", "column_count", "row_count"
    )
