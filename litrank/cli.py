"""Command-line interface with one subcommand per job and one option per job parameter.

litrank build_corpus --input-dir downloads --corpus-dir corpus
litrank rank_genes --corpus-dir corpus --keywords "heart failure" --json
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from litrank.plans import (
    contents,
    estimates,
    evaluation,
    learning,
    loading,
    network,
    quality,
    requests,
    searches,
    upkeep,
)
from litrank.session import build_session
from litrank.sources.outputs import write_table
from litrank.streaming import jobs as streams

JOB_MODULES = (
    loading,
    searches,
    requests,
    contents,
    upkeep,
    streams,
    quality,
    evaluation,
    network,
    estimates,
    learning,
)

# When called from Python, these jobs may write to scratch space. The CLI requires an explicit
# directory because scratch space does not outlive the command.
WRITER_MODULES = (loading, upkeep, streams)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="litrank", description="Rank genes by their literature, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = inspect.signature(job, eval_str=True).parameters
        required_names = {"keywords"}
        if inspect.getmodule(job) in WRITER_MODULES:
            required_names.add(
                "state_dir" if "state_dir" in parameters else "corpus_dir"
            )
        for parameter in list(parameters.values())[1:]:
            _add_option(subparser, parameter, parameter.name in required_names)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder, as Parquet",
        )
        output_group.add_argument(
            "--json", action="store_true", help="print the whole result as a JSON array"
        )
        output_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="print the first rows (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit status 0 only if the job completed and its tables were committed."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_dir, as_json, n_rows = (
        options.pop(key) for key in ("job", "save", "json", "show")
    )
    try:
        result = jobs[job_name](build_session(), **options)
        if output_dir:
            write_table(result, output_dir)
        elif as_json:
            _print_json(result)
        else:
            result.show(n_rows, truncate=60)
    except (OSError, ValueError, PySparkException) as error:
        print(f"litrank {job_name}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, force_required: bool
) -> None:
    arg_types = get_args(parameter.annotation) or (parameter.annotation,)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_types[0] is bool
        else {"type": arg_types[0]}
    )
    if force_required or parameter.default is inspect.Parameter.empty:
        kwargs["required"] = force_required or type(None) not in arg_types
    elif parameter.default is not None:
        kwargs.update(default=parameter.default, help="default: %(default)r")
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "*"
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _print_json(df: DataFrame) -> None:
    """Print the rows in order as a JSON array, fetching one partition at a time."""
    print("[", end="")
    for i, row in enumerate(df.toLocalIterator()):
        print(
            ",\n " if i else "",
            json.dumps(row.asDict(True), ensure_ascii=False, default=str),
            sep="",
            end="",
        )
    print("]")
