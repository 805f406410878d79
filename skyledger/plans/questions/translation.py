"""Text-to-SQL translation. Questions are deduplicated, so each distinct one is sent to the model once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import fill_template, strip_to_null
from skyledger.jobs import job
from skyledger.operators.joins import lookup_join
from skyledger.sources.datasets import read_table, stored_schema
from skyledger.sources.models import Model, RecordedModel

VIEW_NAME = "weather"

# The question comes last so that all prompts share the longest possible prefix.
PROMPT_TEMPLATE = (
    "Table {table} has these columns: {columns}.\n"
    "Reply to the question below with one Spark SQL query on that table, without explanation or formatting.\n"
    "\n"
    "Question: {question}"
)


class NoReplyError(RuntimeError):
    """Raised when the model is unreachable or returns an empty reply."""


def build_prompts(
    questions: DataFrame, schema: StructType, table: str = VIEW_NAME
) -> DataFrame:
    """Build one ``prompt`` per distinct non-blank question, including the table's column names and types."""
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString().upper()}" for field in schema
    )
    prompt = fill_template(
        PROMPT_TEMPLATE, table=table, columns=columns, question=F.col("question")
    )
    return (
        questions.filter(strip_to_null("question").isNotNull())
        .groupBy("question")
        .agg(
            F.min("question_id").alias("first_question_id"),
            F.count("*").alias("times_asked"),
        )
        .select("first_question_id", "question", "times_asked", prompt.alias("prompt"))
    )


def ask_model(questions: DataFrame, schema: StructType, model: Model) -> DataFrame:
    """Return the model's reply to each distinct ``question``, with the trimmed text as ``sql_text``."""
    return (
        model.complete(build_prompts(questions, schema))
        .withColumn("sql_text", strip_to_null("text"))
        .drop("text")
    )


def join_to_questions(questions: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to every ``question_id`` on the question text, handling skew from frequent questions."""
    return lookup_join(
        questions.select("question_id", "question"),
        results,
        ["question"],
        ["question_id"],
        "left",
    )


def translation_columns() -> list[Column | str]:
    """Return the translation output columns. Each row has either unvalidated ``sql_text`` or an ``error``."""
    error = (
        F.when(strip_to_null("question").isNull(), "blank_question")
        .when(F.col("call_id").isNull(), "no_reply")
        .when(F.col("sql_text").isNull(), "empty_reply")
    )
    return ["call_id", "sql_text", "truncated", error.alias("error")]


def translate(questions: DataFrame, schema: StructType, model: Model) -> DataFrame:
    """Translate each question to unvalidated ``sql_text``, or report the failure reason in ``error``."""
    return join_to_questions(questions, ask_model(questions, schema, model)).select(
        "question_id", *translation_columns()
    )


def translate_one(
    spark: SparkSession, question: str, schema: StructType, model: Model
) -> str:
    """Return the model's unvalidated SQL for a single question."""
    question_df = spark.range(1).select(
        F.col("id").alias("question_id"), F.lit(question).alias("question")
    )
    reply = ask_model(question_df, schema, model).first()
    if reply is None or reply.sql_text is None:
        raise NoReplyError(
            (reply and reply.failure) or "The model gave no SQL for this question."
        )
    return reply.sql_text


@job
def build_question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one text-to-SQL prompt for each distinct question."""
    return build_prompts(
        read_table(spark, data_dir, "questions"),
        stored_schema(spark, data_dir, "weather"),
    )


@job
def translate_questions(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Translate all questions to SQL without running any. Without a ``model``, the recorded replies answer."""
    model = model or RecordedModel(read_table(spark, data_dir, "model_replies"))
    return translate(
        read_table(spark, data_dir, "questions"),
        stored_schema(spark, data_dir, "weather"),
        model,
    )
