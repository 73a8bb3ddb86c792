"""Command-line interface: `python -m retailflow [--config FILE] COMMAND`."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from retailflow.config import Config
from retailflow.deployment import Deployment
from retailflow.registry import (
    ANALYSES,
    AUDITS,
    LIVE_TABLES,
    MERGED_ON_READ,
    MODELS,
    REPORTS,
)
from retailflow.session import build_session
from retailflow.sources.lake import PROCESSED_LAYOUTS
from retailflow.warehouse import colocation

_QUERY_PACKAGES = (
    "streaming",
    "plans",
    "quality",
    "warehouse",
    "reports",
    "behavior",
    "models",
)

_DATE_ARGUMENT = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ONCE_OPTION = {
    "--once": {"action": "store_true", "help": "take what is there now, then stop"}
}
_DATE_RANGE_OPTIONS = {"--first": _DATE_ARGUMENT, "--last": _DATE_ARGUMENT}

# `Deployment` methods exposed as subcommands, mapped to their argparse argument specs.
_COMMANDS = {
    Deployment.run: {},
    Deployment.publish: _ONCE_OPTION,
    Deployment.ingest: _ONCE_OPTION,
    Deployment.ingest_processed: _ONCE_OPTION,
    Deployment.track: {"table": {"choices": LIVE_TABLES}, **_ONCE_OPTION},
    Deployment.current: {"table": {"choices": MERGED_ON_READ}},
    Deployment.crawl: {"layer": {"choices": ["processed", "curated"]}},
    Deployment.curate: {"day": _DATE_ARGUMENT},
    Deployment.curate_arrivals: {},
    Deployment.backfill: {**_DATE_RANGE_OPTIONS, "--name": {"default": "backfill"}},
    Deployment.load_warehouse: {"--accounts": {}, "--products": {}},
    Deployment.update_warehouse: {"since": _DATE_ARGUMENT},
    Deployment.export: {"day": _DATE_ARGUMENT},
    Deployment.colocate: {"--parts": {"type": int, "default": colocation.NUM_BUCKETS}},
    Deployment.look_up: {"fact": {"choices": colocation.FACTS}, "key": {}},
    Deployment.reload_sales: _DATE_RANGE_OPTIONS,
    Deployment.load_exports: {"folder": {}},
    Deployment.compact: {
        "table": {"choices": PROCESSED_LAYOUTS},
        **_DATE_RANGE_OPTIONS,
    },
    Deployment.reprocess: _DATE_RANGE_OPTIONS,
    Deployment.restore_windows: _DATE_RANGE_OPTIONS,
    Deployment.erase: {"requests": {}},
    Deployment.republish: {"--folder": {}},
    Deployment.replay_dead_letters: {"--folder": {}},
    Deployment.report: {"name": {"choices": REPORTS}, "--today": _DATE_ARGUMENT},
    Deployment.analyze: {"name": {"choices": ANALYSES}},
    Deployment.audit: {"name": {"choices": AUDITS}},
    Deployment.validate: {},
    Deployment.train: {"name": {"choices": MODELS}, "day": _DATE_ARGUMENT},
    Deployment.sql: {"statement": {}},
}


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a dataset directory, keyed by name."""
    modules = [
        importlib.import_module(f"retailflow.{name}.queries")
        for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    config_file = options.pop("config")
    num_rows = options.pop("rows")
    save_dir = options.pop("save")
    if command == "list":
        for name, query in dataset_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if command != "query" and config_file is None:
        parser.error(f"{command} needs --config")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retailflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"retailflow {command}")
    if command == "query":
        query = dataset_queries()[options.pop("name")]
        query_kwargs = {
            name: value for name, value in options.items() if value is not None
        }
        if (
            unknown_args := query_kwargs.keys()
            - inspect.signature(query).parameters.keys()
        ):
            parser.error(f"{query.__name__} takes no {', '.join(unknown_args)}")
        result = query(spark, **query_kwargs)
    else:
        deployment = Deployment(spark, Config.load(config_file))
        result = getattr(deployment, command.replace("-", "_"))(**options)
    if result is not None and save_dir:
        result.write.parquet(save_dir)
    elif result is not None:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="retailflow", description="Retail event analytics."
    )
    parser.add_argument(
        "--config", metavar="FILE", help="the deployment's TOML settings"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for method, argument_specs in _COMMANDS.items():
        description = inspect.getdoc(method)
        command_parser = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        for name, spec in argument_specs.items():
            command_parser.add_argument(name, **spec)
    subparsers.add_parser("list", help="List the queries that run on a dataset folder.")
    query_parser = subparsers.add_parser(
        "query", help="Run one of those queries; needs no --config."
    )
    query_parser.add_argument("name", choices=dataset_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="where to keep the tables that it writes"
    )
    query_parser.add_argument("--today", **_DATE_ARGUMENT)
    return parser
