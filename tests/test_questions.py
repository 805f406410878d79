"""Tests for prompts, model clients and guardrails on generated SQL. All questions and responses are synthetic."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from skyledger.plans.questions.answers import (
    answer,
    answer_questions,
    answer_with_live_model,
    run_sql_statements,
    run_statements,
)
from skyledger.plans.questions.reuse import translate_with_cache
from skyledger.plans.questions.translation import build_question_prompts, translate
from skyledger.schema import WEATHER_SCHEMA
from skyledger.sources.models import CLIENT_SETTING, Completion, LiveModel
from skyledger.sources.tables import VersionedTable
from tests.awkward import instant, write_archive
from tests.comparison import assert_same_rows, run_duckdb


@pytest.fixture
def weather(spark):
    return spark.range(30).selectExpr("id", "if(id = 29, NULL, 'x') AS note")


def make_questions_df(spark, questions):
    return spark.createDataFrame(
        enumerate(questions), "question_id bigint, question string"
    )


def repeat_the_question(prompt, temperature, max_tokens):
    assert (temperature, max_tokens) == (0, 100)
    return prompt.partition("Question: ")[2]


def test_prompts_include_verbatim_question_and_schema(spark, awkward_dir):
    prompts = (
        build_question_prompts(spark, awkward_dir).sort("first_question_id").collect()
    )
    assert [row[:3] for row in prompts[:3]] == [
        (0, "How many?", 5),
        (5, "how many?", 1),
        (6, "100% of {it} \\ %s", 1),
    ]
    assert len(prompts) == 6
    (prefix,) = {row.prompt.removesuffix(row.question) for row in prompts}
    assert WEATHER_SCHEMA.toDDL().replace(",", ", ") in prefix
    assert "weather" in prefix and "Spark SQL" in prefix


def test_runs_only_single_read_only_queries_on_allowed_view(spark, weather, tmp_path):
    weather.write.option("path", f"{tmp_path}/secret").saveAsTable("secret")
    weather.createOrReplaceTempView("private")
    weather.createOrReplaceGlobalTempView("shared")
    statements_by_status = {
        "ran": [
            "SELECT * FROM weather;; -- done",
            "/* drop */ SELECT id AS drop_to FROM WEATHER WHERE note <> 'update; delete'",
            "WITH secret AS (SELECT * FROM weather) SELECT * FROM secret WHERE id > (SELECT min(id) FROM weather)",
            "(SELECT id FROM weather) EXCEPT (VALUES (1), (2)) UNION SELECT explode(array(1))",
            "FROM weather SELECT id, id",
            "SELECT NULL, make_interval(1), max(id) FROM weather GROUP BY note HAVING false",
        ],
        "rejected": [
            "DROP VIEW weather",
            "DROP TABLE secret",
            "SET spark.sql.shuffle.partitions = 1",
            "WITH w AS (SELECT * FROM weather) INSERT INTO secret SELECT * FROM w",
            "FROM weather INSERT INTO secret SELECT *",
            "SELECT 1; DROP TABLE secret",
            "BEGIN DROP TABLE secret; END",
            "EXECUTE IMMEDIATE 'DROP TABLE secret'",
            f"SELECT TRANSFORM(id) USING 'touch {tmp_path}/touched' FROM weather",
            "```sql\nSELECT 1\n```",
            "SELECT max(",
            "Sorry",
        ],
        "failed": [
            "SELECT missing FROM weather",
            "SELECT 1 / (id - 29) FROM weather",
            "SELECT * FROM secret",
            "SELECT * FROM private",
            "SELECT * FROM global_temp.shared",
            "SELECT * FROM weather WHERE id IN (SELECT id FROM IDENTIFIER('sec' || 'ret'))",
            f"SELECT * FROM parquet.`{tmp_path}/secret`",
            "SELECT reflect('java.lang.System', 'setProperty', 'changed', 'yes')",
        ],
    }
    cases = [
        (sql, status)
        for status, statements in statements_by_status.items()
        for sql in statements
    ]
    results = run_statements(
        spark.createDataFrame(cases, "sql_text string, expected string"), weather
    )
    assert_same_rows(results.select("sql_text", "status"), cases)
    assert results.filter(
        "(status = 'ran') <> (error IS NULL AND row_count IS NOT NULL)"
    ).isEmpty()
    assert spark.table("secret").count() == 30
    assert not (tmp_path / "touched").exists() and not spark.catalog.tableExists(
        "weather"
    )


def test_timeout_fails_only_the_slow_statement(spark, weather):
    statements = [
        ("SELECT max(hash(id)) FROM range(0, 20000000000, 1, 1)",),
        ("SELECT 1",),
    ]
    results = run_statements(
        spark.createDataFrame(statements, "sql_text string"), weather, timeout_seconds=4
    )
    assert_same_rows(
        results.select("status", "row_count"), [("failed", None), ("ran", 1)]
    )


@pytest.mark.parametrize("job", [answer_questions, run_sql_statements])
def test_runaway_query_using_all_cores_does_not_starve_others(spark, tmp_path, job):
    queries = [
        "SELECT max(hash(id)) FROM range(1000000000000000)",
        "SELECT count(*) FROM weather",
        "SELECT 2",
    ]
    questions = [
        {"question_id": n, "call_id": n, "asked_at": instant(n), "question": q}
        for n, q in enumerate(queries)
    ]
    responses = [
        row | {"http_status": 200, "blocks": [{"text": row["question"]}]}
        for row in questions
    ]
    write_archive(tmp_path, weather=[{}], questions=questions, model_replies=responses)
    results = job(spark, tmp_path, timeout_seconds=4).selectExpr(
        "sql_text", "status = 'failed'"
    )
    assert_same_rows(results, zip(queries, [True, False, False]))


def test_response_cache_is_keyed_by_model_and_prompt(spark, weather, tmp_path):
    def client(prompt, **_):
        Path(tmp_path, f"call-{uuid4().hex}").touch()
        return {"a": "SELECT 1"}[prompt[-1]]

    def translate_and_count_calls(label, schema):
        model = LiveModel(client, attempts=1, tasks=1, label=label)
        cache = VersionedTable(spark, tmp_path / "kept")
        translated = translate_with_cache(
            make_questions_df(spark, ["a", "a", "b", ""]), schema, model, cache
        )
        return [row.origin for row in sorted(translated.collect())], len(
            list(tmp_path.glob("call-*"))
        )

    assert translate_and_count_calls("one", weather.schema) == (
        ["sent", "shared", "sent", "blank"],
        2,
    )
    assert translate_and_count_calls("one", weather.schema) == (
        ["stored", "stored", "sent", "blank"],
        3,
    )
    assert translate_and_count_calls("two", weather.schema) == (
        ["sent", "shared", "sent", "blank"],
        5,
    )
    assert translate_and_count_calls("one", WEATHER_SCHEMA) == (
        ["sent", "shared", "sent", "blank"],
        7,
    )
    assert VersionedTable(spark, tmp_path / "kept").read().count() == 3


def test_preview_contains_first_rows_in_order(spark, weather):
    texts = [
        "SELECT * FROM weather ORDER BY id DESC",
        "SELECT * FROM weather WHERE id < 0",
        "DELETE FROM weather",
        " ",
    ]
    model = LiveModel(repeat_the_question, tasks=1)
    answers = (
        answer(make_questions_df(spark, texts), weather, model)
        .sort("question_id")
        .collect()
    )
    expected = [
        ("answered", 20),
        ("answered", 0),
        ("rejected", None),
        ("no_reply", None),
    ]
    assert [(row.status, row.shown_rows) for row in answers] == expected
    assert json.loads(answers[0].preview) == [
        {"id": n, "note": None if n == 29 else "x"} for n in range(29, 9, -1)
    ]
    assert [row.preview for row in answers[1:]] == ["[]", None, None]


def test_live_model_calls_are_deduplicated_and_retried_on_error(
    spark, weather, tmp_path
):
    def client(prompt, **_):
        question = prompt.rpartition(" ")[2]
        Path(tmp_path, f"{question}-{uuid4().hex}").touch()
        if question == "never" or (
            question == "later" and len(list(tmp_path.glob("later-*"))) == 1
        ):
            raise ConnectionError("too many calls")
        return {
            "common": " SELECT 1\n",
            "later": Completion("SELECT", truncated=True),
            "mute": None,
        }[question]

    questions = make_questions_df(
        spark, ["common", "common", "later", "never", "mute", None]
    )
    translated = translate(
        questions, weather.schema, LiveModel(client, backoff_seconds=0, tasks=2)
    )
    assert translated.count() == 6
    assert translated.sort("question_id").select(
        "sql_text", "truncated", "error"
    ).collect() == [
        ("SELECT 1", False, None),
        ("SELECT 1", False, None),
        ("SELECT", True, None),
        (None, None, "no_reply"),
        (None, False, "empty_reply"),
        (None, None, "blank_question"),
    ]
    calls = sorted(path.name.partition("-")[0] for path in tmp_path.iterdir())
    assert calls == ["common", "later", "later", "mute", "never", "never", "never"]


def test_session_config_selects_live_model(spark, awkward_dir):
    recorded = (
        answer_with_live_model(spark, awkward_dir)
        .groupBy("answered_by", "status")
        .count()
    )
    expected_counts = {"answered": 5, "failed": 1, "rejected": 1, "no_reply": 6}
    assert_same_rows(
        recorded, [("recorded replies", *pair) for pair in expected_counts.items()]
    )
    spark.conf.set(CLIENT_SETTING, f"{__name__}:repeat_the_question")
    try:
        live = (
            answer_with_live_model(spark, awkward_dir).filter("question_id = 0").first()
        )
    finally:
        spark.conf.unset(CLIENT_SETTING)
    assert (live.answered_by, live.sql_text, live.status) == (
        "live model",
        "How many?",
        "rejected",
    )


def test_recorded_statements_and_answers_match_duckdb(spark, recorded_dir):
    results_by_sql = {
        row.sql_text: row for row in run_sql_statements(spark, recorded_dir).collect()
    }
    assert {row.status for row in results_by_sql.values()} == {
        "ran",
        "rejected",
        "failed",
    }
    for sql, row in results_by_sql.items():
        shape = (
            run_duckdb(recorded_dir, sql).shape if row.status == "ran" else (None, None)
        )
        assert (row.row_count, row.column_count) == shape
    for row in answer_questions(spark, recorded_dir).collect():
        result = results_by_sql.get(row.sql_text)
        assert row.status == (
            result.status.replace("ran", "answered") if result else "no_reply"
        )
        if row.status == "answered":
            assert (
                row.shown_rows
                == len(json.loads(row.preview))
                == min(result.row_count, 20)
            )
