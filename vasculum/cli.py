"""Run any job from the command line: ``python -m vasculum JOB SOURCE [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from vasculum import jobs, streaming
from vasculum.addresses import Addresses
from vasculum.plans.collection import Collection
from vasculum.session import get_or_create_session
from vasculum.sources.formats import infer_format
from vasculum.sources.inputs import find_tables
from vasculum.sources.schemas import InputError
from vasculum.sources.stored import store
from vasculum.streaming.running import Pace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that take ``(spark, source)``, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="vasculum", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", nargs="?", help="folder of input tables")
        subparser.add_argument(
            "--input", nargs=2, action="append", default=[], metavar=("TABLE", "PATH")
        )
        subparser.add_argument(
            "--addresses",
            type=json.loads,
            default={},
            help="JSON object of address prefixes",
        )
        subparser.add_argument(
            "--result",
            help="store the returned rows here, in the format that the name ends in",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for parameter in _get_job_options(job):
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                **_get_argparse_kwargs(parameter.annotation),
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    option_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if get_origin(option_type) is Sequence:
        return {"type": get_args(option_type)[0], "nargs": "+"}
    if get_origin(option_type) is Mapping:
        return {"type": json.loads, "help": "JSON object"}
    if option_type is bool:
        return {"action": "store_true"}
    if option_type is Pace:
        return {
            "type": lambda text: Pace(**json.loads(text)),
            "help": 'JSON object, like {"interval": "1 minute"}',
        }
    return {"type": option_type}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vasculum").setLevel(logging.INFO)

    spark = get_or_create_session(args.master)
    table_paths = {
        **(find_tables(spark, args.source) if args.source else {}),
        **dict(args.input),
    }
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        collection = Collection(spark, table_paths, Addresses(**args.addresses))
        result_df = args.job(spark, collection, **options)
    except InputError as error:
        parser.exit(1, f"vasculum: {error}\n")
    if args.result:
        store(result_df, args.result, infer_format(args.result))
    else:
        result_df.show(truncate=40)
