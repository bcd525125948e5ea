"""Run any job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame

from parcelworth import plans, streaming
from parcelworth.models.settings import QUICK
from parcelworth.session import build_session
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.tables import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the `(spark, data_dir, ...)` functions in `plans` and `streaming`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelworth").setLevel(logging.INFO)
    job = discover_jobs()[args["job"]]
    spark = build_session()
    csv_options = {"encoding": args.get("encoding", "utf-8")}
    extracts = Extracts(
        spark, args["data_dir"], dict(args.get("path", ())), csv_options
    )
    result_df = job(spark, extracts, **_resolve_options(job, args))
    write_table(result_df, f"{args['output_dir']}/results/{args['job']}").show(
        truncate=40
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelworth", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of extracts")
        subparser.add_argument(
            "output_dir", help="folder for the job's tables and results/JOB"
        )
        subparser.add_argument(
            "--path",
            nargs=2,
            action="append",
            metavar=("EXTRACT", "PATH"),
            help="where an extract lies if not in the folder under its own name; may be repeated",
        )
        subparser.add_argument("--encoding", help="of CSV extracts; utf-8 by default")
        for option, default in _get_default_options(job).items():
            if is_dataclass(default):
                group = subparser.add_argument_group(option, inspect.getdoc(default))
                _add_option_flags(group, asdict(default))
            elif option != "output_dir":
                _add_option_flags(subparser, {option: default})
        if "settings" in _get_default_options(job):
            subparser.add_argument(
                "--quick", action="store_true", help="start from the small model"
            )
    return parser


def _add_option_flags(parser, defaults: dict) -> None:
    """Add one flag per option, inferring its type from the option's default value."""
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            parser.add_argument(flag, action=argparse.BooleanOptionalAction)
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="*", type=type(default[0]))
        else:
            parser.add_argument(flag, type=str if default is None else type(default))


def _get_default_options(job: Callable) -> dict:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _resolve_options(job: Callable, args: dict) -> dict:
    options = _get_default_options(job)
    if args.get("quick"):
        options["settings"] = QUICK
    for name, default in options.items():
        if is_dataclass(default):
            overrides = {
                field: args[field] for field in asdict(default) if field in args
            }
            options[name] = replace(default, **overrides)
        else:
            options[name] = args.get(name, default)
    return options
