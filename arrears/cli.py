"""Command-line interface that runs a job and exposes its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from arrears.catalog import discover_jobs
from arrears.errors import InputError
from arrears.features.definitions import Feature
from arrears.session import build_session

_HELP = {
    "tables": "the folder that holds the input tables",
    "output": "the folder for models, reports and tables; a new scratch folder by default",
    "model": "the folder 'model' in the output of a training job",
    "trees": "the number of trees per model, in place of each preset's own",
    "shape_rows": "the rows per fit on which a block of boosting rounds chooses its splits",
    "max_train_rows": "sample the train split down to this many rows",
    "explanations": "explain the model on all held-out rows",
    "table": "the name of a table in the folder of input tables",
    "file": "the name of a file in the folder of input tables",
    "template": "a JSON file that lists the base, status, bill and payment columns",
    "published": "the folder 'published' in the output of forest_model_export",
    "labels": "the label columns that must be there, each as TABLE=COLUMN",
    "train_only": "learn medians and selections from the train rows alone",
    "deliveries": "the number of steps in which the table is merged",
    "definitions": 'each as JSON, such as {"name": "y", "inputs": ["x"], "formula": "2 * {0}"}',
    "every": "keep running, with a batch at this interval, such as '1 minute'",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="arrears", description="Loan-default modelling on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        command.add_argument(
            "--result", help="write the result here as Parquet, not to the screen"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job: Callable[..., DataFrame] = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = job(build_session(job.__name__), **options)
    except InputError as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(40, truncate=40)


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = (
            member for member in get_args(arg_type) if member is not NoneType
        )
    required = parameter.default is inspect.Parameter.empty
    options = {"required": True} if required else {"default": parameter.default}
    options["help"] = _HELP.get(parameter.name)
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        (arg_type,) = get_args(arg_type)
        options["nargs"] = "+"
    return options | {"type": _feature_from_json if arg_type is Feature else arg_type}


def _feature_from_json(text: str) -> Feature:
    return Feature(**json.loads(text))
