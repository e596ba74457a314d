"""Command-line interface for running jobs. Each job's options are derived from its function signature."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any, get_args

from wardbook.clock import to_wall_time
from wardbook.errors import CheckFailed, TargetExists
from wardbook.jobs import Job, all_jobs
from wardbook.session import build_session
from wardbook.sources.formats import FORMAT_OPTIONS
from wardbook.sources.hospital import Hospital
from wardbook.sources.normalized import read_normalized

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_HELP = {
    "source": "folder that holds the source tables",
    "target": "folder that the job stores its tables in",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
    "today": "the day to report for",
    "now": "the local time to report for",
    "time_zone": "the hospital's time zone, such as Europe/Lisbon",
    "instant": "the time of the run, in UTC; default: the present",
}
_CLOCK_PARAMETERS = {"today": date, "now": datetime}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or write its result. Return 1 on a failed check or target conflict, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "rows")
    )
    source_format = options.pop("source_format")
    output_format = options.pop("output_format")
    normalized = options.pop("normalized")

    spark = build_session(master)
    try:
        if "source" in options and (normalized or source_format != "parquet"):
            tables = Hospital.from_folder(spark, options["source"], source_format)
            options["source"] = read_normalized(spark, tables) if normalized else tables
        result_df = all_jobs()[job_name](
            spark, **_resolve_clock_options(options, all_jobs()[job_name])
        )
    except (CheckFailed, TargetExists) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.options(**FORMAT_OPTIONS[output_format]).save(
            output_path, output_format, "errorifexists"
        )
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of every job")
    group.add_argument("--master", help="Spark master; leave out under spark-submit")
    group.add_argument("--source-format", choices=FORMAT_OPTIONS, default="parquet")
    group.add_argument(
        "--normalized",
        action="store_true",
        help="the source has a table per lookup list",
    )
    group.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    group.add_argument("--output-format", choices=FORMAT_OPTIONS, default="parquet")
    group.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="wardbook",
        description="Hospital billing and operations analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_parameters(
            subparsers.add_parser(
                name, parents=[common_parser], help=summary, description=description
            ),
            job,
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's parameters as options. Date-dependent jobs require an explicit date or time, or a time zone."""
    parameters = dict(inspect.signature(job).parameters)
    for name in _CLOCK_PARAMETERS.keys() & parameters.keys():
        clock_group = subparser.add_mutually_exclusive_group(required=True)
        clock_group.add_argument(
            f"--{name}", type=_PARSERS[_CLOCK_PARAMETERS[name]], help=_HELP[name]
        )
        clock_group.add_argument("--time-zone", help=_HELP["time_zone"])
        parameters.pop("time_zone", None)
    for name, parameter in parameters.items():
        if name not in ("spark", "notify", *_CLOCK_PARAMETERS):
            help_text = _HELP.get(
                name, f"default: {_format_default(parameter.default)}"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                help=help_text,
                **_build_argument_kwargs(parameter),
            )


def _resolve_clock_options(options: dict[str, Any], job: Job) -> dict[str, Any]:
    """Return the options the job accepts, setting ``now`` and ``today`` to local time if a time zone is given."""
    if options.get("time_zone"):
        now = to_wall_time(options["time_zone"])
        options = options | {"now": now, "today": now.date()}
    return {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Infer ``add_argument`` kwargs from the parameter's default, or its first annotated type if that is None."""
    default = parameter.default
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {"type": _PARSERS.get(get_args(parameter.annotation)[0], str)}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, tuple):
        return {
            "nargs": "+",
            "type": _PARSERS.get(type(default[0]), str),
            "default": default,
        }
    return {"type": _PARSERS.get(type(default), str), "default": default}


def _format_default(default: Any) -> str:
    text = " ".join(map(str, default)) if isinstance(default, tuple) else str(default)
    return "built in" if "\n" in text else text or "none"
