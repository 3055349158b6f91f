"""Command-line interface: ``python -m readingpacks.llm JOB --data FOLDER --result FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from readingpacks.llm import jobs
from readingpacks.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.embedding_copies,
    jobs.repeated_line_report,
    jobs.secret_report,
    jobs.personal_data_report,
    jobs.license_report,
    jobs.source_mixture,
    jobs.token_report,
    jobs.word_token_report,
    jobs.conversation_report,
    jobs.benchmark_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="readingpacks.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--result", required=True, help="new folder for the result"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
