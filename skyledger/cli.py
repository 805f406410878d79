"""Poll a weather service, publish and ingest its replies, and question the stored table.

A TOPIC is kafka://host:port or a folder. A TABLE is a path, if it holds a slash, or else a catalog name.
"""

import argparse
import inspect
import json
import os
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import error_summary
from skyledger.jobs import all_jobs
from skyledger.observations import OBS_DATE
from skyledger.plans.feed.flow import publish_and_ingest
from skyledger.plans.feed.producer import publish_new_responses, publish_responses
from skyledger.plans.maintenance import expiry
from skyledger.plans.maintenance.layout import (
    compact_by_day,
    build_compaction_session,
    compact_loads,
)
from skyledger.plans.questions.answers import PREVIEW_ROWS, TIMEOUT_SECONDS, answer
from skyledger.plans.questions.read_only import (
    HiddenTableError,
    ReadOnlySql,
    RejectedStatementError,
)
from skyledger.plans.questions.translation import VIEW_NAME, NoReplyError, translate_one
from skyledger.plans.reports.headline import average_temperature_by_country
from skyledger.schema import POSITION_KEY
from skyledger.session import build_session
from skyledger.sources.catalog import BranchCatalog, CatalogTable, ObjectStore
from skyledger.sources.models import LiveModel, RecordedModel
from skyledger.sources.service import LiveService
from skyledger.sources.tables import VersionedTable
from skyledger.sources.topics import DEFAULT_TOPIC, Start, open_topic
from skyledger.streaming.ingest import FILE_FORMATS, TRACED_SCHEMA, Table, start_ingest
from skyledger.streaming.polling import (
    LIVE_PAUSE_SECONDS,
    stream_unbounded_polls,
    start_polling,
)
from skyledger.streaming.runner import CheckpointMismatchError, StreamRun

TOKEN_VARIABLE = "SKYLEDGER_SERVICE_TOKEN"

# Errors that call for a message rather than a stack trace.
_USER_ERRORS = (
    AnalysisException,
    CheckpointMismatchError,
    HiddenTableError,
    NoReplyError,
    RejectedStatementError,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the locations until stopped, storing the replies and, with a destination, publishing them with receipts."""
    if TOKEN_VARIABLE not in os.environ:
        raise SystemExit(f"Put the service's access token in {TOKEN_VARIABLE}.")
    service = LiveService(
        url_template=args.url_template,
        token=os.environ[TOKEN_VARIABLE],
        transport=pkgutil.resolve_name(args.transport),
        tasks=args.tasks,
        connections_per_task=args.connections,
        pause_seconds=args.request_pause,
    )
    if args.locations:
        locations = _read_table(spark, args.locations)
    else:
        locations = spark.createDataFrame(
            enumerate(args.location), "location_id bigint, search_text string"
        )
    topic = open_topic(args.destination, args.topic) if args.destination else None
    run = StreamRun(args.checkpoint, drain=args.once, pause_seconds=args.pause)
    table = VersionedTable(spark, args.replies)
    start_polling(
        stream_unbounded_polls(spark), locations, service, table, run, topic
    ).awaitTermination()


def produce(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish stored replies as flat, stamped messages; with receipts, only those not delivered before."""
    responses = _read_table(spark, args.source)
    topic = open_topic(args.destination, args.topic)
    if args.receipts:
        delivered = publish_new_responses(
            responses, topic, VersionedTable(spark, args.receipts)
        )
    else:
        delivered = publish_responses(responses, topic)
    return delivered.select("request_id", *POSITION_KEY)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a topic's messages to a table until stopped, or until the backlog is drained."""
    messages = open_topic(args.source, args.topic).read_stream(
        spark, args.checkpoint, args.start
    )
    run = StreamRun(
        args.checkpoint,
        drain=args.drain,
        pause_seconds=args.pause,
        take_over=args.take_over,
    )
    table = _catalog_table(spark, args.table, args.provider)
    columns = TRACED_SCHEMA if args.with_positions else None
    start_ingest(messages, table, run, table_schema=columns).awaitTermination()


def flow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish stored replies, ingest them, and average the last day's temperature by country."""
    topic = open_topic(args.destination, args.topic)
    table = _catalog_table(spark, args.table, args.provider)
    stored = publish_and_ingest(
        _read_table(spark, args.source), topic, table, args.checkpoint
    )
    return average_temperature_by_country(stored, args.as_of)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a versioned table's small files in place, or copy any table into a new one laid out by day."""
    spark = build_compaction_session(spark)
    if args.into and args.into.rstrip("/") != args.table.rstrip("/"):
        compact_by_day(_read_table(spark, args.table), VersionedTable(spark, args.into))
    else:
        compact_loads(VersionedTable(spark, args.table))


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move a versioned table's old observations into a lasting summary per place and day."""
    expiry.expire(
        VersionedTable(spark, args.table),
        VersionedTable(spark, args.summary),
        args.cutoff,
    )


def ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer one question in plain language, or a table of them."""
    model = (
        LiveModel(pkgutil.resolve_name(args.client))
        if args.client
        else RecordedModel(_read_table(spark, args.replies))
    )
    weather = _read_table(spark, args.table, args.version)
    if args.questions:
        return answer(_read_table(spark, args.questions), weather, model, args.timeout)
    statement = translate_one(spark, args.question, weather.schema, model)
    print(statement)
    return ReadOnlySql(spark, {VIEW_NAME: weather}).query(statement)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one read-only query on the view 'weather'."""
    return ReadOnlySql(
        spark, {VIEW_NAME: _read_table(spark, args.table, args.version)}
    ).query(args.statement)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of tables."""
    return all_jobs()[args.job](spark, args.data, **dict(args.set))


def _catalog_table(spark: SparkSession, name: str, provider: str = "iceberg") -> Table:
    if "/" in name:
        return VersionedTable(spark, name)
    # Spark's plain file sink guesses a partition's type from its values, and fails on a table of only failed polls.
    return CatalogTable(
        spark,
        name,
        provider,
        partitioned_by=[] if provider in FILE_FORMATS else [OBS_DATE],
    )


def _read_table(
    spark: SparkSession, name: str, version: int | str | None = None
) -> DataFrame:
    """The rows of a catalog table, a versioned table or plain Parquet."""
    table = _catalog_table(spark, name)
    is_plain = (
        isinstance(table, VersionedTable) and version is None and not table.exists()
    )
    return spark.read.parquet(name) if is_plain else table.read(version)


def _value(text: str) -> object:
    """An argument as JSON if it is JSON, so that numbers and lists need no further quoting, or else as text."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, _value(value)


def _start(text: str) -> Start:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in (pair.split(":") for pair in text.split(","))
    }


def _common_options() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    output = common.add_argument_group("result")
    output.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to show"
    )
    output.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    catalog = common.add_argument_group("versioned catalog, addressed as lake.TABLE")
    catalog.add_argument("--catalog-uri", metavar="URI", help="the Nessie server")
    catalog.add_argument(
        "--warehouse", metavar="PATH", help="where the catalog keeps its tables"
    )
    catalog.add_argument("--ref", default="main", help="the branch or tag")
    catalog.add_argument(
        "--s3-endpoint", metavar="URI", help="the address of S3-compatible storage"
    )
    return common


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    common = _common_options()

    def add(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=[common],
        )
        added.set_defaults(command=command)
        return added

    (
        polling,
        producing,
        ingesting,
        flowing,
        compacting,
        expiring,
        asking,
        querying,
        running,
    ) = map(add, (poll, produce, ingest, flow, compact, expire, ask, sql, run))
    for options in (polling, producing, ingesting, flowing):
        options.add_argument(
            "--topic", default=DEFAULT_TOPIC, metavar="NAME", help="the topic's name"
        )
    for options in (polling, producing, flowing):
        options.add_argument(
            "--destination", metavar="TOPIC", required=options is not polling
        )
    for options in (polling, ingesting, flowing):
        options.add_argument("--checkpoint", metavar="PATH", required=True)
    for options in (producing, flowing):
        options.add_argument(
            "--source",
            metavar="TABLE",
            required=True,
            help="the service's stored replies",
        )
    for options in (ingesting, flowing, compacting, expiring, asking, querying):
        options.add_argument("--table", required=True, help="the weather table")
    for options in (ingesting, flowing):
        options.add_argument(
            "--provider", default="iceberg", help="the format of a catalog table"
        )
    for options in (asking, querying):
        options.add_argument(
            "--version", type=_value, help="an earlier version of the table"
        )

    listed = polling.add_mutually_exclusive_group(required=True)
    listed.add_argument(
        "--location", nargs="+", metavar="TEXT", help="what to ask the service for"
    )
    listed.add_argument(
        "--locations", metavar="TABLE", help="rows of location_id and search_text"
    )
    polling.add_argument(
        "--url-template",
        required=True,
        help="the service's URL with {token} and {query}",
    )
    polling.add_argument(
        "--replies", metavar="PATH", required=True, help="the table for the raw replies"
    )
    polling.add_argument(
        "--transport",
        default="skyledger.sources.service:http_get",
        metavar="MODULE:FUNCTION",
    )
    polling.add_argument(
        "--tasks",
        type=int,
        default=LiveService.tasks,
        help="how many tasks call at once",
    )
    polling.add_argument(
        "--connections",
        type=int,
        default=LiveService.connections_per_task,
        help="calls per task",
    )
    polling.add_argument(
        "--request-pause",
        type=float,
        default=LIVE_PAUSE_SECONDS,
        help="seconds after each request",
    )
    polling.add_argument(
        "--pause",
        type=float,
        default=LIVE_PAUSE_SECONDS,
        help="seconds from poll to poll",
    )
    polling.add_argument(
        "--once", action="store_true", help="make the next poll and stop"
    )

    producing.add_argument(
        "--receipts", metavar="PATH", help="a table for one receipt per message"
    )

    ingesting.add_argument("--source", metavar="TOPIC", required=True)
    ingesting.add_argument(
        "--start",
        type=_start,
        default="earliest",
        help="earliest, latest or PARTITION:OFFSET,...",
    )
    ingesting.add_argument(
        "--drain", action="store_true", help="stop when the backlog is done"
    )
    ingesting.add_argument(
        "--pause", type=float, default=60, help="seconds from batch to batch"
    )
    ingesting.add_argument(
        "--with-positions",
        action="store_true",
        help="give a new table each row's log position",
    )
    ingesting.add_argument(
        "--take-over",
        action="store_true",
        help="continue a table that another checkpoint fed",
    )

    flowing.add_argument(
        "--as-of",
        type=int,
        default=int(time.time()),
        metavar="EPOCH",
        help="by default now",
    )

    compacting.add_argument(
        "--into", metavar="PATH", help="the table to lay out by day"
    )

    expiring.add_argument(
        "--summary",
        metavar="PATH",
        required=True,
        help="the table for the expired rows' figures",
    )
    expiring.add_argument(
        "--cutoff",
        type=int,
        metavar="EPOCH",
        required=True,
        help="rows observed before it go",
    )

    asked = asking.add_mutually_exclusive_group(required=True)
    asked.add_argument("--question", metavar="TEXT")
    asked.add_argument(
        "--questions", metavar="TABLE", help="rows of question_id and question"
    )
    replier = asking.add_mutually_exclusive_group(required=True)
    replier.add_argument(
        "--client", metavar="MODULE:FUNCTION", help="the function that calls your model"
    )
    replier.add_argument(
        "--replies", metavar="TABLE", help="recorded calls that stand in for a model"
    )
    asking.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT_SECONDS,
        help="seconds for each of many questions",
    )

    querying.add_argument("statement")

    running.add_argument("job", choices=all_jobs(), metavar="JOB")
    running.add_argument(
        "--data", metavar="PATH", required=True, help="the folder of tables"
    )
    running.add_argument(
        "--set",
        type=_setting,
        nargs="*",
        default=[],
        metavar="NAME=VALUE",
        help="job arguments",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in all_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    settings = {}
    if args.catalog_uri:
        if not args.warehouse:
            parser.error("--catalog-uri needs --warehouse")
        store = ObjectStore(args.s3_endpoint) if args.s3_endpoint else None
        settings = BranchCatalog(
            args.catalog_uri, args.warehouse, ref=args.ref, store=store
        ).spark_settings()
    try:
        result = args.command(build_session(settings=settings), args)
    except _USER_ERRORS as error:
        raise SystemExit(error_summary(error)) from error
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
