"""End-to-end CLI tests, from polling a mock service to querying the table."""

import pytest

from skyledger.cli import TOKEN_VARIABLE, main
from skyledger.jobs import all_jobs
from tests.test_service import TOKEN, URL_TEMPLATE


@pytest.fixture
def run(spark, capsys):
    def run_cli(command, *extra_args):
        main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_cli


def test_poll_ingest_and_ask(run, tmp_path, monkeypatch):
    monkeypatch.setenv(TOKEN_VARIABLE, TOKEN)
    run(
        f"poll --location Lima Oslo Atlantis --url-template {URL_TEMPLATE} --once --tasks 1 --connections 1",
        *f"--replies {tmp_path}/replies --checkpoint {tmp_path}/polling --destination {tmp_path}/topic".split(),
        "--transport=tests.test_service:pretend_transport",
        "--request-pause=0.3",
    )
    rate_limit_sql = "SELECT string(max(fetched_at) - min(fetched_at) >= INTERVAL 0.6 SECONDS) FROM weather"
    assert "true" in run(f"sql --table {tmp_path}/replies", rate_limit_sql)
    assert "msg_offset" in run(
        f"produce --source {tmp_path}/replies --destination {tmp_path}/topic"
    )
    run(
        f"ingest --source {tmp_path}/topic --table {tmp_path}/weather --checkpoint {tmp_path}/ingest --drain"
    )
    run(f"compact --table {tmp_path}/weather --into {tmp_path}/by_day")

    count_sql = "SELECT concat(count(*), ' rows, ', max(location_name)) FROM weather"
    assert "6 rows, Oslo" in run(f"sql --table {tmp_path}/by_day", count_sql)
    assert "Oslo" not in run(f"sql --table {tmp_path}/weather --version 0", count_sql)
    ask_command = f"ask --table {tmp_path}/weather --client tests.test_questions:repeat_the_question --question"
    assert "6 rows, Oslo" in run(ask_command, count_sql)
    for question, expected_error in (
        ("DROP VIEW weather", "Not a single query"),
        (" ", "no SQL"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            run(ask_command, question)
    assert "Lima" in run(f"run geography_rollup --data {tmp_path}")
    run(f"compact --table {tmp_path}/weather")
    run(f"expire --table {tmp_path}/weather --summary {tmp_path}/summary --cutoff 0")
    assert "6 rows, Oslo" in run(f"sql --table {tmp_path}/weather", count_sql)


def test_flow_command_runs_end_to_end(run, tmp_path, awkward_dir):
    output = run(
        f"flow --source {awkward_dir}/api_responses.parquet --destination {tmp_path}/topic --as-of 1710201600",
        *f"--table {tmp_path}/table --checkpoint {tmp_path}/checkpoint".split(),
    )
    assert "Westland" in output


def test_ask_command_answers_questions_from_table(run, awkward_dir):
    tables = {"table": "weather", "questions": "questions", "replies": "model_replies"}
    assert "answered" in run(
        "ask",
        *[
            f"--{option}={awkward_dir}/{name}.parquet"
            for option, name in tables.items()
        ],
    )


def test_jobs_are_listed_and_accept_arguments(spark, run, tmp_path, awkward_dir):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(all_jobs())
    run(
        f"run max_gust_region_yesterday --data {awkward_dir} --save {tmp_path}/out --set region=Ice as_of=500000"
    )
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(None, 0)]
