"""Run any job from the command line: `python -m martkit <job> --data-dir <folder> ...`.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit import streaming
from martkit.operators.checks import QualityError, raise_on_errors
from martkit.plans import customers, ingestion, loading, marts, migration, quality, rfm
from martkit.plans.shop import BatchRange
from martkit.session import build_session
from martkit.sources.jdbc import Database

JOBS = {
    name: getattr(module, name)
    for module in (
        quality,
        rfm,
        migration,
        customers,
        ingestion,
        loading,
        marts,
        streaming,
    )
    for name in module.__all__
}

# Maps each parameter type to its argparse (type, metavar). DataFrames are passed as Parquet paths.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    BatchRange: (BatchRange.parse, "[START]..[END]"),
    Database: (Database, "JDBC_URL"),
    DataFrame: (str, "PARQUET_PATH"),
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> int:
    """Run one of `jobs`. The exit status is 1 if a blocking quality check failed."""
    parser = _parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    strict = options.pop("strict")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = spark or build_session(f"martkit {name}")
    try:
        result = _run(jobs[name], spark, options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=60)
        if strict:
            if "severity" not in result.columns:
                parser.error(
                    f"--strict needs a job that gives a check report, and {name} doesn't"
                )
            raise_on_errors(result)
    except QualityError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    return 0


def _run(
    job: Callable[..., DataFrame], spark: SparkSession, options: dict
) -> DataFrame:
    hints = {
        name: _without_none(hint) for name, hint in typing.get_type_hints(job).items()
    }
    kwargs = {
        name: spark.read.parquet(value) if hints[name] is DataFrame else value
        for name, value in options.items()
    }
    return job(spark, **kwargs) if "spark" in hints else job(**kwargs)


def _parser(jobs: Mapping[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martkit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="for reports: exit with 1 if an error check failed",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for `parameter`, skipping types that the CLI does not support."""
    hint = _without_none(parameter.annotation)
    is_sequence = typing.get_origin(hint) is Sequence
    value_type = typing.get_args(hint)[0] if is_sequence else hint
    if value_type not in _OPTION_TYPES:
        return
    converter, metavar = _OPTION_TYPES[value_type]
    required = parameter.default is inspect.Parameter.empty
    defaults = [] if required or parameter.default is None else [parameter.default]
    default_text = " ".join(
        map(str, parameter.default if is_sequence and defaults else defaults)
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        metavar="FOLDER" if parameter.name.endswith("_dir") else metavar,
        nargs="+" if is_sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=default_text and f"default: {default_text}",
    )


def _without_none(hint):
    if isinstance(hint, types.UnionType):
        return next(arg for arg in typing.get_args(hint) if arg is not types.NoneType)
    return hint
