"""Cache model replies across runs, so that only uncached prompts incur a paid model call."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import HOUR, instant_between
from skyledger.functions.text import strip_to_null
from skyledger.jobs import job
from skyledger.observations import ARCHIVE_END
from skyledger.operators.joins import union_all
from skyledger.plans.questions.translation import (
    build_prompts,
    join_to_questions,
    translation_columns,
)
from skyledger.sources.datasets import read_table, stored_schema
from skyledger.sources.models import Model, RecordedModel
from skyledger.sources.tables import VERSION, VersionedTable
from skyledger.workspace import materialize, resolve_output_folder

_REPLY_COLUMNS = "model string, prompt_digest string, question string, call_id bigint, text string, truncated boolean"


def translate_with_cache(
    questions: DataFrame, schema: StructType, model: Model, cache: VersionedTable
) -> DataFrame:
    """Return the output of ``translate`` plus ``origin``, calling the model only on a cache miss.

    ``origin`` is ``blank`` for a blank question, ``stored`` for a reply cached by an earlier run, ``sent`` for the
    first occurrence of a new question, or ``shared`` for its duplicates. The cache key is the model name and the
    exact prompt, including the table and columns. All replies are cached, even empty ones; failed calls are not.
    """
    previous_version = cache.create_if_absent(
        StructType.fromDDL(_REPLY_COLUMNS)
    ).newest_version()
    is_same_model = F.col("model") == model.name
    prompts = materialize(
        build_prompts(questions, schema).withColumn(
            "prompt_digest", F.sha2("prompt", 256)
        )
    )
    cache_misses = prompts.join(
        cache.read(previous_version).filter(is_same_model), "prompt_digest", "anti"
    )
    new_replies = (
        model.complete(cache_misses)
        .filter(F.col("call_id").isNotNull())
        .join(prompts, "question")
    )
    cache.append(new_replies.withColumn("model", F.lit(model.name)))

    replies = (
        cache.history()
        .filter(is_same_model)
        .drop("question")
        .withColumn("sql_text", strip_to_null("text"))
    )
    origin = (
        F.when(F.col("prompt_digest").isNull(), "blank")
        .when(F.col(VERSION) <= previous_version, "stored")
        .when(F.col("question_id") == F.col("first_question_id"), "sent")
        .otherwise("shared")
    )
    translations = join_to_questions(
        questions, prompts.drop("prompt").join(replies, "prompt_digest", "left")
    )
    return translations.select(
        "question_id", origin.alias("origin"), *translation_columns()
    )


@job
def reuse_translations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    cutoffs: Sequence[int] = (ARCHIVE_END, ARCHIVE_END + 4 * HOUR),
) -> DataFrame:
    """Translate questions in successive runs split at the cutoff epochs, using a shared reply cache."""
    model = model or RecordedModel(read_table(spark, data_dir, "model_replies"))
    questions = read_table(spark, data_dir, "questions")
    schema = stored_schema(spark, data_dir, "weather")
    cache = VersionedTable(spark, f"{resolve_output_folder(spark, output_dir)}/replies")
    run_dfs = []
    for run_number, period in enumerate(pairwise([None, *cutoffs, None]), 1):
        run_df = translate_with_cache(
            questions.filter(instant_between("asked_at", *period)), schema, model, cache
        )
        run_dfs.append(
            run_df.select(
                "question_id",
                F.lit(run_number).alias("run_number"),
                *run_df.columns[1:],
            )
        )
    return union_all(run_dfs)
