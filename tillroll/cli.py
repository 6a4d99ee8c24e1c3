"""Command-line interface for the batch run, individual jobs, merges and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillroll.operators.quality import Limits
from tillroll.plans import batch, catalog
from tillroll.session import JOIN_SETTINGS, create_local_session
from tillroll.sources.tables import store_table
from tillroll.workspace import unless_configured

log = logging.getLogger("tillroll")

EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    if options.local:
        spark = create_local_session(options.local)
    else:
        spark = SparkSession.builder.appName("tillroll").getOrCreate()
    with spark, unless_configured(spark, JOIN_SETTINGS):
        return execute_command(spark, options)


def execute_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command in the given session and return the exit status."""
    try:
        options.command(spark, options)
    except batch.DeliveryRefused as exc:
        log.error("Delivery refused, nothing was written. Failed checks: %s", exc)
        return EXIT_REFUSED
    return 0


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = batch.run_batch(
        spark,
        options.input_dir,
        options.output_dir,
        limits=Limits() if options.gate else None,
        on_written=lambda name: log.info("Wrote %s", name),
    )
    batch.control_totals(outputs).show(truncate=False)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    batch.ingest_delivery(spark, options.input_dir, options.output_dir).show(
        truncate=False
    )


def _run_landing(spark: SparkSession, options: argparse.Namespace) -> None:
    batch.land_delivery(spark, options.input_dir, options.output_dir)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and write its result. Jobs that accept ``output_dir`` write their own output."""
    job = catalog.JOBS[options.name]
    if options.cutoff:
        job = partial(job, cutoff=options.cutoff)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, options.input_dir, options.output_dir)
    else:
        result_df = store_table(
            job(spark, options.input_dir), f"{options.output_dir}/{options.name}"
        )
    result_df.show()


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    table = catalog.MERGED_TABLES[options.name].open(
        spark, f"{options.output_dir}/{options.name}"
    )
    rewritten_partitions = table.merge(
        spark.read.schema(table.FEED_SCHEMA).parquet(options.input_dir)
    )
    log.info("Rewrote %d partitions", len(rewritten_partitions))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_stream = catalog.STREAMS[options.name]
    start_stream(
        spark, options.input_dir, options.output_dir, options.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Order and returns analytics."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, jobs: Mapping | None = None
    ):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_job_list(jobs) if jobs else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if jobs:
            subparser.add_argument("name", choices=jobs, metavar="NAME")
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir")
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run", _run_batch, "turn a delivery of CSV exports into all outputs"
    )
    run_parser.add_argument(
        "--gate", action="store_true", help="refuse a delivery that fails a check"
    )
    add_command(
        "ingest", _run_ingest, "split a delivery into typed tables and a quarantine"
    )
    add_command(
        "land",
        _run_landing,
        "store a delivery as the raw Parquet tables that single jobs read",
    )
    job_parser = add_command(
        "job", _run_job, "run a single job on the raw Parquet tables", catalog.JOBS
    )
    job_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DAY",
        help="let a model learn up to this day",
    )
    add_command(
        "merge",
        _run_merge,
        "apply Parquet files of changes to a table",
        catalog.MERGED_TABLES,
    )
    stream_parser = add_command(
        "stream", _run_stream, "start or resume a streaming job", catalog.STREAMS
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    return parser


def _format_job_list(jobs: Mapping[str, Callable]) -> str:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())
