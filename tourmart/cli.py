"""Command-line interface with one subcommand per job, plus ``stream`` for streaming queries."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tourmart.catalog import Job, all_jobs
from tourmart.schemas import TABLES
from tourmart.session import build_session
from tourmart.sources.database import Database
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import scratch_scope
from tourmart.sources.tables import empty_table, read_tables
from tourmart.streaming import bookings, consumer, queues, services, visits
from tourmart.streaming.stream import Stream

# Maps each stream to its start function and the table that provides its initial state, if any.
_STREAMS = {
    "archive": (queues.start_archive, None),
    "service_upsert": (services.start_service_upsert, "services"),
    "provider_dashboard": (services.start_provider_dashboard, "services"),
    "provider_feed": (bookings.start_provider_feed, "services"),
    "booking_decisions": (bookings.start_decisions, None),
    "queue_health": (queues.start_queue_health, None),
    "top_requested": (queues.start_top_requested, "searches"),
    "resend_filter": (queues.start_resend_filter, None),
    "dashboard_activity": (visits.start_activity, None),
}

# argparse settings for job parameters that are not plain strings.
_OPTION_TYPES = {
    "apply_suggestions": {"action": "store_true"},
    "database": {"type": Database, "metavar": "JDBC_URL"},
    "instalments": {"type": int},
    "new_columns": {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run the requested job or stream. If given, ``jobs`` replaces the built-in commands."""
    parser = ArgumentParser(prog="tourmart")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    if jobs is None:
        jobs = all_jobs()
        description = "Run a stream on the files that land in a folder."
        _add_stream_options(subparsers.add_parser("stream", help=description))
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(job_parser, job)

    args = parser.parse_args(argv)
    spark = spark or build_session(f"tourmart {args.command}")
    if args.command == "stream":
        _run_stream(spark, args)
    else:
        _run_job(spark, jobs[args.command], args)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=["consumer", *_STREAMS])
    for option in ("--input-dir", "--output-dir", "--checkpoint-dir"):
        parser.add_argument(option, required=True)
    parser.add_argument(
        "--tables-dir", help="tables to start from; empty ones if omitted"
    )
    parser.add_argument(
        "--interval", help='such as "1 minute"; if omitted, end when caught up'
    )
    parser.add_argument("--max-files-per-batch", type=int)


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--result-dir", help="save the result here instead of showing its top"
    )
    for parameter in _get_job_parameters(job):
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_OPTION_TYPES.get(parameter.name, {}),
        )


def _run_job(spark: SparkSession, job: Job, args: Namespace) -> None:
    with scratch_scope(spark):
        result_df = job(
            spark, **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)}
        )
        if args.result_dir:
            result_df.write.parquet(args.result_dir)
        else:
            result_df.show(truncate=60)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    stream = Stream(
        args.input_dir,
        OutputFolder(spark, args.output_dir),
        args.checkpoint_dir,
        args.interval,
        args.max_files_per_batch,
    )
    if args.tables_dir:
        tables = read_tables(spark, args.tables_dir)
    else:
        tables = {name: empty_table(spark, schema) for name, schema in TABLES.items()}
    if args.name == "consumer":
        query = consumer.start_consumer(stream, tables)
    else:
        start_query, table_name = _STREAMS[args.name]
        query = (
            start_query(stream, tables[table_name])
            if table_name
            else start_query(stream)
        )
    query.awaitTermination()
