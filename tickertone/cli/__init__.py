"""Command-line interface.

Each command is a function that takes a SparkSession. Its remaining parameters become CLI options
and its docstring becomes the help text. Any report it returns is printed as one line of JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tickertone.cli import reports, signals, training
from tickertone.cli.options import HELP
from tickertone.jobs.datasets import UnreadableLineError
from tickertone.models.settings import MissingBackendError
from tickertone.session import PACKAGE, build_session

COMMANDS = (
    reports.query,
    reports.files,
    signals.poll,
    signals.ingest,
    signals.stream_ingest,
    signals.stream_index,
    signals.stream_outcomes,
    signals.compact_index,
    signals.score,
    signals.backfill,
    signals.news_to_sentiment,
    signals.stream_view,
    signals.windows,
    signals.watch_scoring,
    signals.merge,
    signals.repair,
    training.label,
    training.distill,
    training.distill_and_pack,
    training.check_examples,
    training.resplit,
    training.release,
    training.pack,
    training.mine,
    training.reinject,
    training.train_student,
    training.improve_student,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(PACKAGE).setLevel(logging.INFO)
    try:
        report = command(build_session(settings=settings), **options)
    except (MissingBackendError, UnreadableLineError) as error:
        raise SystemExit(f"{PACKAGE}: {error}") from error
    if report is not None:
        print(json.dumps(report))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=PACKAGE,
        description="Market sentiment signals and their training data, on Spark.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
            epilog=reports.format_query_list() if command is reports.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation is not SparkSession:
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help=HELP["conf"],
    )


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    default = parameter.default
    help_text = HELP[parameter.name]
    if annotation is bool:
        return {"action": "store_true", "help": help_text}
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    else:
        kwargs = {
            "type": next(
                (arg for arg in get_args(annotation) if arg is not NoneType), annotation
            )
        }
    if default is parameter.empty:
        return {**kwargs, "required": True, "help": help_text}
    full_help = help_text if default is None else f"{help_text} (default: %(default)s)"
    return {**kwargs, "default": default, "help": full_help}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
