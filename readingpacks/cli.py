"""Command-line interface: ``python -m readingpacks JOB --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame

from readingpacks import plans, streaming
from readingpacks.rules import DrawRules
from readingpacks.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``plans`` and ``streaming``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readingpacks")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            required=True,
            action="append",
            help="folder of input tables; may be repeated",
        )
        command.add_argument(
            "--result",
            help="new folder for the result as Parquet; otherwise its start is shown",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "output_dir" in parameters:
            command.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="folder for what the job stores",
            )
        if "packs_dir" in parameters:
            command.add_argument(
                "--packs", dest="packs_dir", help="output folder of the pack jobs"
            )
        if "only" in parameters:
            command.add_argument(
                "--only", nargs="+", metavar="KEY", help="produce just these packs"
            )
        for rule in fields(DrawRules) if "rules" in parameters else ():
            command.add_argument(
                f"--{rule.name.replace('_', '-')}",
                type=int,
                default=rule.default,
                help="%(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, data_dirs, result_dir, master = (
        options.pop(name) for name in ("job", "data", "result", "master")
    )
    if rules := {
        rule.name: options.pop(rule.name)
        for rule in fields(DrawRules)
        if rule.name in options
    }:
        try:
            options["rules"] = DrawRules(**rules)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(
        build_session(master),
        data_dirs[0] if len(data_dirs) == 1 else data_dirs,
        **options,
    )
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)
