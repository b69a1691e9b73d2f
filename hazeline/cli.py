"""Command-line interface: ``python -m hazeline JOB --data DIR [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from hazeline import plans
from hazeline.session import build_session


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions defined in ``modules`` whose required parameters are exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and required == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in :mod:`hazeline.plans`."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(
        importlib.import_module(module.name) for module in plan_modules
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _value(text: str, parameter: inspect.Parameter) -> object:
    """Parse a setting as JSON if possible; non-null string settings such as ``pollutant=88101`` stay strings."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return (
        text
        if value is not None and parameter.annotation in (str, str | None)
        else value
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="hazeline",
        description="Run a job on a folder of Parquet tables.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument("--out", metavar="DIR", help="folder for what the job stores")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="new Parquet folder for the result, else its head is shown",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job setting",
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the selected job from ``jobs``, which defaults to :func:`available_jobs`."""
    jobs = jobs or available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    parameters = dict(list(inspect.signature(jobs[args.job]).parameters.items())[2:])
    if args.out and "out_dir" not in parameters:
        parser.error(
            f"{args.job} stores nothing by itself; keep its result with --save"
        )
    raw_settings = dict(args.set) | ({"out_dir": args.out} if args.out else {})
    if unknown := raw_settings.keys() - parameters.keys():
        known = ", ".join(parameters) or "none"
        parser.error(
            f"{args.job} has no setting {', '.join(sorted(unknown))}; it has: {known}"
        )
    settings = {
        name: _value(text, parameters[name]) for name, text in raw_settings.items()
    }
    result = jobs[args.job](build_session(args.master), args.data, **settings)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
