"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from carryover.jobs import JOBS, Job
from carryover.model import FEEDS, Feed
from carryover.rules import MigrationRules
from carryover.runtime.session import build_session
from carryover.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, n_rows = (
        options.pop(key) for key in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carryover").setLevel(logging.INFO)

    result_df = JOBS[job_name](build_session(f"carryover {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="carryover",
        description="Move legacy balances and usage counters into billing tables.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        is_required = parameter.default is parameter.empty
        default_kwargs = {
            "type": type(parameter.default),
            "help": f"default: {parameter.default}",
        }
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=argparse.SUPPRESS,
            **_OPTIONS.get(parameter.name, default_kwargs),
        )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _rules(path: str) -> MigrationRules:
    return MigrationRules.from_json(Path(path).read_text(encoding="utf-8"))


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_feed(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise argparse.ArgumentTypeError(f"no feed is called {name}")


# argparse settings for every option that is not a plain number with a default.
_OPTIONS = {
    "data_dir": {
        "help": "the folder of the input tables, or catalog:<namespace>,<namespace>"
    },
    "store_dir": {"help": "the folder of published tables; without it nothing is kept"},
    "landing_dir": {"help": "the folder of delivered text files"},
    "chunk_dir": {"help": "the folder into which the feed's chunks were handed off"},
    "balance_dir": {
        "help": "the folder in which the loader searches for balance chunks"
    },
    "accumulator_dir": {
        "help": "the folder in which the loader searches for accumulator chunks"
    },
    "staging": {"help": "the namespace of the feeds and the crosswalks"},
    "target": {"help": "the namespace of the billing tables"},
    "with_empty_files": {
        "action": "store_true",
        "help": "also list the files of zero bytes",
    },
    "promotions": {
        "action": "store_true",
        "help": "evaluate the promotions, not the feeds",
    },
    "inbox_dir": {"help": "the folder in which Parquet deliveries arrive"},
    "prepared": {
        "action": "store_true",
        "help": "load the chunks prepared in this store",
    },
    "shard": {"type": int, "help": "the number of a shard"},
    "shards": {"type": int, "nargs": "+", "help": "default: all that have delivered"},
    "stop_after_headers_of": {
        "type": int,
        "help": "a shard in which to end the run early",
    },
    "release": {"type": int, "help": "the number of a release"},
    "feed": {"type": _parse_feed, "help": "balance or accumulator"},
    "rules": {"type": _rules, "help": "a JSON file of business rules to override"},
    "database": {
        "type": _load_database_config,
        "help": "a JSON file with the JDBC url and properties",
    },
}
