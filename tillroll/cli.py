"""Run a job on the tables under a home folder. Each prints its outcome as JSON, one object to a line."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.functions import clock
from tillroll.jobs import (
    analyst,
    batch,
    ingest,
    maintenance,
    quality_checks,
    reports,
    serving,
    silver,
    star_schema,
    totals,
)
from tillroll.jobs.home import Home
from tillroll.operators import quality
from tillroll.rules import LINE_RULES
from tillroll.runtime import limit_listing_parallelism, session_builder
from tillroll.sources import csv_files, landing, workbook
from tillroll.sources.keyed_tables import FeedExpired
from tillroll.sources.tables import Table
from tillroll.streaming import triggers
from tillroll.streaming.from_changes import CustomerRollup, Replica, Subscriber
from tillroll.streaming.from_events import (
    CountryReach,
    CountryRollup,
    DailyRevenue,
    DashboardHistory,
)
from tillroll.streaming.job import StreamJob
from tillroll.streaming.medallion import Medallion

MAX_PRINTED_ROWS = 10_000
_ROLLUPS = {
    job.name: job
    for job in (CountryReach, CountryRollup, DailyRevenue, DashboardHistory)
}
_MATERIALISED_VIEWS = _ROLLUPS | {job.name: job for job in (CustomerRollup, Replica)}


class JobFailed(RuntimeError):
    """A job could not do what was asked, for a reason that needs no stack trace."""


_EXPECTED_ERRORS = (
    JobFailed,
    FeedExpired,
    FileNotFoundError,
    ingest.NoRecords,
    quality_checks.GateClosed,
    analyst.QueryRefused,
)


def _print_json(**outcome: object) -> None:
    print(json.dumps(outcome, default=str))


def _load_rules(home: Home, args: Namespace) -> Sequence[quality.Rule]:
    if args.rules is None:
        return LINE_RULES
    reader = home.spark.read.schema(schemas.RULE_SETTINGS)
    is_json = args.rules.endswith((".json", ".jsonl"))
    table = (
        reader.json(args.rules, mode="FAILFAST")
        if is_json
        else reader.parquet(args.rules)
    )
    return quality.load_rules(table, args.max_rules)


def _output_result(answer: DataFrame, args: Namespace) -> None:
    if args.output:
        answer.write.parquet(args.output)
        return
    rows = answer.take(args.max_rows + 1)
    if len(rows) > args.max_rows:
        raise JobFailed(
            f"the answer has more than {args.max_rows} rows; write it with --output"
        )
    for row in rows:
        _print_json(**row.asDict(recursive=True))


def _run_landing_stream(job: Medallion | StreamJob, args: Namespace) -> None:
    members = [*schemas.EVENT_FIELDS, *args.member]
    events = landing.read_stream(
        job.home.spark, job.home.landing, members, args.files_per_trigger
    )
    if args.once:
        job.drain(events)
    else:
        job.start(events, args.every).awaitTermination()


def _workbook(home: Home, args: Namespace) -> None:
    """Stack the sheets of a historical workbook and write them as raw CSV."""
    ingest.conform_workbook(
        home, *(workbook.read_sheet(home.spark, path) for path in args.sheets)
    )
    _print_json(raw_csv=home.workbook_csv)


def _replay(home: Home, args: Namespace) -> None:
    """Land CSV records as JSON-Lines files."""
    if args.csv:
        _print_json(
            events=ingest.replay_csv(
                home, csv_files.read_lines(home.spark, args.csv), args.events_per_file
            )
        )
    else:
        _print_json(events=ingest.replay_workbook(home, args.events_per_file))


def _bronze(home: Home, args: Namespace) -> None:
    """Append newly landed files to bronze and stop."""
    _print_json(
        bronze_rows=ingest.ingest_landed_files(
            home, [*schemas.EVENT_FIELDS, *args.member], args.files_per_trigger
        )
    )


def _silver(home: Home, args: Namespace) -> None:
    """Upsert what bronze has gained into silver."""
    _print_json(silver_rows=silver.run(home))


def _quarantine(home: Home, args: Namespace) -> None:
    """Write the bronze rows that silver refuses, with the reasons."""
    silver.quarantine(home, home.bronze.read())
    _print_json(rejected_rows=home.quarantine.read().count())


def _quality(home: Home, args: Namespace) -> None:
    """Score silver against quality rules and save the report."""
    report = quality_checks.run(
        home, silver.lines(home), _load_rules(home, args), args.strict
    )
    _print_json(**report.first().asDict(recursive=True))


def _star(home: Home, args: Namespace) -> None:
    """Build the star schema and its KPI tables from silver, and export them as CSV."""
    _print_json(**star_schema.run(home, silver.lines(home), args.single_file))


def _batch(home: Home, args: Namespace) -> None:
    """Run bronze, silver, quality and star in order."""
    outcome = batch.run(home, _load_rules(home, args), args.strict)
    _print_json(
        bronze_rows=outcome.bronze_rows,
        silver_rows=outcome.silver_rows,
        **outcome.gold_rows,
    )


def _stream(home: Home, args: Namespace) -> None:
    """Keep bronze, silver, the running totals, the quality tables and the snapshot current as files land."""
    rules = _load_rules(home, args)
    job = Medallion(
        home,
        rules,
        args.offset_minutes,
        args.maintain_every,
        args.retain_hours,
        args.checkpoint,
    )
    _run_landing_stream(job, args)
    _print_json(snapshot_version=serving.version(home))


def _rollup(home: Home, args: Namespace) -> None:
    """Keep one rollup current as files land, without the tables of the main stream."""
    _run_landing_stream(_ROLLUPS[args.name](home), args)


def _report(home: Home, args: Namespace) -> None:
    """Run an audit or an analysis on the home's tables, or show a rollup."""
    job = _MATERIALISED_VIEWS.get(args.name)
    _output_result(job(home).result() if job else reports.run(home, args.name), args)


def _feed(home: Home, args: Namespace) -> None:
    """Show silver's change feed from a version on. Each batch is one version."""
    _output_result(
        silver.feed(home, args.from_version).withColumnRenamed(
            "batch_id", "commit_version"
        ),
        args,
    )


def _subscribe(home: Home, args: Namespace) -> None:
    """Bring a copy of another home's silver lines, and its customers' values, up to date from its change feed."""
    publisher = Home(home.spark, args.publisher)
    if not publisher.silver.exists():
        raise JobFailed(f"{args.publisher} has no silver table")
    Subscriber(home, publisher).catch_up()


def _purge(home: Home, args: Namespace) -> None:
    """Move the silver lines that break an accuracy rule to quarantine, and take them out of the totals."""
    _print_json(purged_lines=silver.purge(home))
    totals.update(home)


def _expire(home: Home, args: Namespace) -> None:
    """Expire the versions of silver's change feed, or of another stored history, that are past their retention."""
    if args.history:
        history = Table(
            home.spark,
            args.history,
            schemas.LINE_CHANGE,
            partition_by=["commit_version"],
        )
        _, left = maintenance.expire_history(history, args.retain_hours)
    else:
        left = home.silver.expire(args.retain_hours)
    for folder in left:
        _print_json(expired=folder)


def _rebuild(home: Home, args: Namespace) -> None:
    """Rebuild the per-invoice and per-product totals from silver."""
    totals.rebuild(home)
    _print_json(
        invoices=totals.invoices(home).count(), products=totals.products(home).count()
    )


def _maintain(home: Home, args: Namespace) -> None:
    """Compact the tables and list the folders that they no longer need."""
    upkeep = maintenance.run(home, args.retain_hours, args.whole)
    for folder in upkeep.left_to_remove:
        _print_json(expired=folder)
    if upkeep.failures:
        raise JobFailed(f"maintenance failed for {', '.join(upkeep.failures)}")


def _snapshot(home: Home, args: Namespace) -> None:
    """Print the dashboard's payload."""
    payload = serving.payload(home)
    if payload is None:
        raise JobFailed("no snapshot has been published yet")
    _print_json(**payload)


def _ask(home: Home, args: Namespace) -> None:
    """Answer a standard question from the running totals."""
    _output_result(
        analyst.ask(home.spark, args.question, analyst.get_live_views(home)), args
    )


def _sql(home: Home, args: Namespace) -> None:
    """Run one read-only statement on the KPI views."""
    views = analyst.get_star_views(home) if args.star else analyst.get_live_views(home)
    try:
        answer = analyst.run_sql(home.spark, args.statement, views)
    except AnalysisException as error:
        raise JobFailed(error.getMessage()) from error
    _output_result(answer, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--home",
        required=True,
        help="the folder that holds the landing folder and all tables",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable[[Home, Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        return added

    command(_workbook).add_argument(
        "sheets", nargs="+", help="each sheet as a CSV or .parquet file"
    )
    replay = command(_replay)
    replay.add_argument(
        "csv",
        nargs="?",
        help="a CSV export or a folder of them; by default the workbook's CSV",
    )
    replay.add_argument("--events-per-file", type=int, default=landing.EVENTS_PER_FILE)
    bronze = command(_bronze)
    command(_silver)
    command(_quarantine)
    check = command(_quality)
    command(_star).add_argument(
        "--single-file", action="store_true", help="export each table as one file"
    )
    run_all = command(_batch)
    stream = command(_stream)
    stream.add_argument("--checkpoint", help="by default a folder in the home")
    stream.add_argument(
        "--offset-minutes",
        type=int,
        default=clock.SHOP_OFFSET_MINUTES,
        help="the display zone",
    )
    stream.add_argument(
        "--maintain-every",
        type=int,
        default=maintenance.MAINTENANCE_INTERVAL_BATCHES,
        help="batches; 0 is never",
    )
    rollup = command(_rollup)
    rollup.add_argument("name", choices=_ROLLUPS)
    report = command(_report)
    report.add_argument("name", choices=[*reports.REPORT_NAMES, *_MATERIALISED_VIEWS])
    feed = command(_feed)
    feed.add_argument(
        "--from-version", type=int, help="by default the oldest that has not expired"
    )
    command(_subscribe).add_argument(
        "publisher", help="the home whose silver table is followed"
    )
    command(_purge)
    expire = command(_expire)
    expire.add_argument(
        "--history", help="the path of a table that is stored by commit_version"
    )
    command(_rebuild)
    maintain = command(_maintain)
    maintain.add_argument(
        "--whole",
        action="store_true",
        help="rewrite all of each table, not only its changes",
    )
    command(_snapshot)
    ask = command(_ask)
    ask.add_argument("question", choices=analyst.STANDARD_QUERIES)
    sql = command(_sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--star",
        action="store_true",
        help="query the star schema instead of the live views",
    )

    for job in (check, run_all, stream):
        job.add_argument(
            "--rules",
            help="a JSON-Lines or Parquet table of rules to use instead of the standard ones",
        )
        job.add_argument(
            "--max-rules",
            type=int,
            default=quality.MAX_RULES,
            help="refuse a longer table of rules",
        )
    for job in (check, run_all):
        job.add_argument(
            "--strict", action="store_true", help="fail if a critical rule is broken"
        )
    for job in (bronze, stream, rollup):
        job.add_argument(
            "--member", action="append", default=[], help="one more JSON member to keep"
        )
        job.add_argument(
            "--files-per-trigger",
            type=int,
            default=landing.FILES_PER_TRIGGER,
            help="for a backlog",
        )
    for job in (stream, rollup):
        job.add_argument(
            "--every",
            type=float,
            default=triggers.TRIGGER_INTERVAL_SECONDS,
            help="seconds between triggers",
        )
        job.add_argument(
            "--once", action="store_true", help="take what has landed and stop"
        )
    for job in (stream, maintain, expire):
        job.add_argument(
            "--retain-hours", type=float, default=maintenance.RETENTION_HOURS
        )
    for job in (ask, sql, report, feed):
        job.add_argument(
            "--max-rows",
            type=int,
            default=MAX_PRINTED_ROWS,
            help="refuse to print a longer answer",
        )
        job.add_argument(
            "--output",
            help="write the answer as Parquet to this new folder instead of printing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job that the arguments name and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or session_builder(f"tillroll {args.command}").getOrCreate()
    try:
        with limit_listing_parallelism(spark):
            args.job(Home(spark, args.home), args)
    except _EXPECTED_ERRORS as failure:
        print(f"tillroll: {failure}", file=sys.stderr)
        return 1
    return 0
