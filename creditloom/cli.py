"""Command-line interface: one subcommand per job, stream and query, with options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from creditloom.jobs import (
    comparison,
    end_to_end,
    feature_tables,
    ingestion,
    model_change,
    new_applications,
    preparation,
    pruning,
    publishing,
    reports,
    scoring,
    searches,
    service,
)
from creditloom.jobs.experiments import BALANCING_METHODS
from creditloom.models.selection import grid
from creditloom.models.tuning import OBJECTIVES
from creditloom.plans import (
    clients,
    evaluation,
    explanation,
    exploration,
    features,
    files,
    profiling,
    sampling,
    training,
)
from creditloom.session import create_session
from creditloom.streaming import applications, payments, requests
from creditloom.streaming.feeds import Feed

_MODULES = (
    *(
        end_to_end,
        ingestion,
        reports,
        feature_tables,
        preparation,
        searches,
        comparison,
        publishing,
        scoring,
        service,
    ),
    *(pruning, new_applications, model_change),
    *(applications, payments, requests),
    *(
        files,
        profiling,
        exploration,
        features,
        sampling,
        training,
        evaluation,
        explanation,
        clients,
    ),
)

# Keyword arguments for argparse's add_argument, keyed by parameter name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "input_dir": {"help": "folder of the input tables or CSV files"},
    "output_dir": {"help": "folder to write to", "required": True},
    "model_dir": {
        "help": "folder of the model, if it does not lie beside the input tables"
    },
    "model_name": {"help": "name of the stored model"},
    "old_model_name": {"help": "name of the model in service"},
    "old_model_dir": {"help": "its folder, if it does not lie beside the input tables"},
    "new_model_name": {"help": "name of the model that is to replace it"},
    "new_model_dir": {"help": "its folder, if it does not lie beside the input tables"},
    "algorithm": {"choices": comparison.ALGORITHMS, "help": "the kind of classifier"},
    "balancing_method": {
        "choices": list(BALANCING_METHODS),
        "help": "how the classes are made to count equally",
    },
    "metrics": {"nargs": "+", "choices": comparison.METRICS, "help": "what to lay out"},
    "max_correlation": {
        "type": float,
        "help": "a feature that correlates more than this with a kept one is dropped",
    },
    "table": {"help": "name of the table to read"},
    "applicant": {"type": int, "help": "applicant id"},
    "load": {
        "type": int,
        "help": "number of this load; must be higher than those merged before",
    },
    "limit": {"type": int, "help": "read only this many rows of each source"},
    "infer_types": {
        "action": "store_true",
        "help": "take the columns from the files, not the declared schemas",
    },
    "single_line": {
        "action": "store_true",
        "help": "no text spans lines, so large files need no check for that",
    },
    "all_features": {
        "action": "store_true",
        "help": "include the indicators and category shares",
    },
    "missing_as_category": {
        "nargs": "*",
        "help": "tables in which null is a category: histories, or applications",
    },
    "max_train_rows": {
        "type": int,
        "help": "fit on at most this many random labelled rows",
    },
    "with_missing": {
        "action": "store_true",
        "help": "add an indicator per column for missing values",
    },
    "ignore": {"nargs": "+", "help": "columns that the model must not learn from"},
    "sizes": {"nargs": "+", "type": int, "help": "sample sizes"},
    "n": {"type": int, "help": "how many to list"},
    "k": {"type": int, "help": "number of neighbours"},
    "n_reasons": {"type": int, "help": "number of reasons per applicant, from 2 to 20"},
    "n_trials": {"type": int, "help": "number of settings to try"},
    "c": {"type": float, "help": "inverse strength of the penalty"},
    "slack": {
        "type": float,
        "help": "0 for an exact search; higher is faster and less exact",
    },
    "objective": {"choices": list(OBJECTIVES), "help": "what to maximise"},
    "settings": {
        "type": json.loads,
        "help": 'model settings to change, as in {"n_trees": 300}',
    },
    "space": {
        "type": json.loads,
        "help": 'search ranges to change, as in {"max_depth": [3, 5]}',
    },
    "payoffs": {
        "type": json.loads,
        "help": 'payoffs to change, as in {"granted_and_defaulted": -8}',
    },
    "grid": {
        "type": json.loads,
        "help": 'values to combine, as in {"n_trees": [50, 100]}',
    },
    "grids": {
        "type": json.loads,
        "help": 'a grid per algorithm, as in {"RandomForest": {"n_trees": [50, 100]}}',
    },
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a Spark session and an input directory or feed, and return a DataFrame."""

    def is_command(function: Callable) -> bool:
        signature = inspect.signature(function)
        has_input = any(
            p.name == "input_dir" or p.annotation is Feed
            for p in signature.parameters.values()
        )
        is_public = (
            "spark" in signature.parameters and not function.__name__.startswith("_")
        )
        return is_public and has_input and signature.return_annotation is DataFrame

    return {
        name.replace("_", "-"): function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and is_command(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or save the full result as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    command = discover_commands()[options["command"]]
    kwargs = {}
    for parameter in _get_parameters(command):
        kwargs[parameter.name] = _resolve_argument(parameter, options | kwargs)
    result_df = command(create_session(f"creditloom {options['command']}"), **kwargs)
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in discover_commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in _get_parameters(command):
            if parameter.annotation is Feed:
                _add_feed_options(subparser)
            else:
                option_kwargs = {
                    "required": parameter.default is parameter.empty
                } | _OPTIONS[parameter.name]
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **option_kwargs
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
    return parser


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed-dir",
        required=True,
        help="folder in which the stream's Parquet files arrive",
    )
    parser.add_argument(
        "--progress-dir",
        required=True,
        help="folder for the stream's progress and state",
    )
    parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    parser.add_argument(
        "--poll-every",
        help='keep running and look for files this often, as in "1 minute"',
    )


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if parameter.annotation is Feed:
        return Feed(
            options["feed_dir"],
            options["progress_dir"],
            options["files_per_batch"],
            options["poll_every"],
        )
    value = options[parameter.name]
    default = parameter.default
    if value is None:
        return default
    if parameter.name == "grid":
        default_grid = default or comparison.GRIDS.get(options["algorithm"])
        return default_grid and grid(type(default_grid[0]), **value)
    if parameter.name == "grids":
        return {
            algorithm: grid(type(default[algorithm][0]), **params)
            for algorithm, params in value.items()
        }
    return replace(default, **value) if isinstance(value, dict) else value
