"""Run one corpus job and store its result as Parquet."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import queries
from tillroll.llm.chat_layouts import normalise_turns
from tillroll.llm.chat_template import format_turns
from tillroll.llm.fixity import audit_replica
from tillroll.session import create_local_session


def format_chats(spark: SparkSession, records: str) -> DataFrame:
    """Render JSON Lines records in any supported chat layout as training text with a loss mask."""
    return format_turns(normalise_turns(spark.read.text(records).toDF("record")))


# Maps each job to the input path arguments it takes after the Spark session.
JOBS = {
    queries.repeated_passages: ["tables"],
    queries.license_notices: ["tables"],
    queries.toxicity_scores: ["tables"],
    queries.near_duplicates: ["tables"],
    queries.piece_round_trip: ["tables"],
    queries.quality_verdicts: ["tables"],
    queries.benchmark_leaks: ["tables"],
    queries.languages: ["tables"],
    format_chats: ["records"],
    audit_replica: ["original", "replica"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, input_names in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        for name in input_names:
            subparser.add_argument(name)
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    input_paths = (getattr(options, name) for name in JOBS[options.job])
    options.job(spark, *input_paths).write.parquet(options.output)


if __name__ == "__main__":
    chosen = build_parser().parse_args()
    session = (
        create_local_session(chosen.local)
        if chosen.local
        else SparkSession.builder.getOrCreate()
    )
    with session:
        run_job(session, chosen)
