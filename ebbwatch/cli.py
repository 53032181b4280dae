"""Command-line interface. See ``python -m ebbwatch COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbwatch import commands
from ebbwatch.functions.times import as_utc
from ebbwatch.plans import (
    archive,
    community,
    dashboard,
    features,
    live_path,
    quality,
    risk,
    signals,
)
from ebbwatch.session import build_session
from ebbwatch.streaming.runner import Pace

_PLAN_MODULES = (
    archive,
    community,
    dashboard,
    features,
    live_path,
    quality,
    risk,
    signals,
)
_MAX_DISPLAY_ROWS = 300


def instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_OPTIONS = {
    "archive": {"help": "Parquet table of loaded, unfiltered archive events"},
    "as_of": {
        "type": instant,
        "help": "the moment taken as now; ISO-8601, by default in UTC",
    },
    "baseline_start": {"type": instant, "help": "first week of the baseline"},
    "bronze": {"help": "folder of the bronze layer"},
    "checkpoint": {"help": "folder in which this stream records its progress"},
    "data_dir": {"help": "folder with the capture's Parquet tables"},
    "days": {"type": int, "help": "days to keep"},
    "dumps": {
        "nargs": "+",
        "help": "plain or gzipped JSON-lines files, folders or globs",
    },
    "history": {"help": "folder of every week's scores, as model-score writes it"},
    "hours": {"type": int, "help": "length of the period"},
    "kind": {"choices": commands.READERS, "help": "what the table holds"},
    "landing": {"help": "folder in which the input files arrive"},
    "min_precision": {"type": float, "help": "lowest tolerable share of true alerts"},
    "model": {"help": "folder of the saved model"},
    "new_dumps": {"nargs": "+", "help": "dumps that are downloaded but not yet loaded"},
    "page_format": {
        "choices": ["parquet", "json"],
        "help": "format of the landed responses",
    },
    "quarantine": {"help": "folder for rejected messages"},
    "raw": {"help": "the raw-event table: a folder, or db:NAME"},
    "running_week": {"type": instant, "help": "a moment in the week to score"},
    "serve": {
        "help": "db:NAME of a published copy that is to get the changed rows too"
    },
    "stop_after_batch": {"type": int, "help": "number of the micro-batch, from 0"},
    "table": {"help": "folder of the table"},
    "test_weeks": {"type": int, "help": "number of labelled weeks to test on"},
    "threshold": {"type": float, "help": "risk from which a repo is flagged"},
    "to": {"help": "the table or topic to write to"},
    "topic": {
        "help": "kafka:NAME (see EBBWATCH_KAFKA_*), or a folder that stands in for a topic"
    },
    "watchlist": {"help": "text file with one owner/repo per line"},
    "weekly": {
        "help": "the weekly feature table: a folder, or db:NAME unless it is upserted"
    },
    "weeks": {"type": int, "help": "number of weeks"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Await streaming queries; print other results or write them to ``--output``."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    output = options.pop("output", None)
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("batch_limit"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    try:
        result = handler(build_session(), **options)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=120)
    elif result is not None:
        print(result)


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public query functions in ``plans``, keyed by name."""
    return {
        name: query
        for module in _PLAN_MODULES
        for name, query in _get_public_functions(module).items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbwatch", description="Track repository activity on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in _get_public_functions(commands).items():
        _add_command(subparsers.add_parser, name.replace("_", "-"), function)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a capture folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in get_builtin_queries().items():
        _add_command(query_subparsers.add_parser, name, function)
    return parser


def _add_command(add_parser: Callable, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    parser.set_defaults(run=function)
    for parameter in signature.parameters.values():
        if parameter.name != "spark":
            _add_option(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument("--output", help="new Parquet folder for the whole result")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--interval", help="keep running, such as every '30 seconds'"
        )
        parser.add_argument(
            "--batch-limit", type=int, help="most files or messages per batch"
        )
        return
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, **_OPTIONS[parameter.name], **kwargs)


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
