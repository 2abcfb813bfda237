"""The command-line tools ``sales-data`` and ``dialbook``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from logging.handlers import RotatingFileHandler

from pyspark.sql import SparkSession

from dialbook.catalog import Job, list_jobs
from dialbook.plans.reports.job import (
    ALL_REPORTS,
    MAIN_REPORTS,
    Options,
    write_reports,
    extract,
)
from dialbook.session import build_session
from dialbook.sources.tables import write_table

log = logging.getLogger("dialbook")

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
_LOG_FILE_BYTES, _LOG_FILES_KEPT = 2**20, 3

# Job parameter parsers, keyed by the type of the default value. Other types are parsed as JSON.
_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}

_REPORT_OPTIONS = {
    "area": "the department whose biggest earners are listed",
    "limit": "how many of them",
    "threshold": "the success ratio that a bonus requires more than",
    "country": "the market in which products are ranked",
}


def sales_data(argv: Sequence[str] | None = None) -> int:
    """Build the management reports from the three CSV data sets, one folder per report."""
    parser = _build_parser("sales-data", sales_data.__doc__)
    parser.add_argument("calls", help="CSV file or folder with the call counts")
    parser.add_argument("personal", help="CSV file or folder with the personal data")
    parser.add_argument("sales", help="CSV file or folder with the single sales")
    parser.add_argument("output_dir", help="folder for the reports")
    parser.add_argument(
        "--all", action="store_true", help="also build the six further reports"
    )
    parser.add_argument(
        "--run-id", help="name this run; the same name resumes it after a stop"
    )
    for name, default in Options()._asdict().items():
        help_text = f"{_REPORT_OPTIONS[name]} (default: {default})"
        parser.add_argument(
            f"--{name}", type=type(default), default=default, help=help_text
        )
    args = parser.parse_args(argv)

    def build_reports(spark: SparkSession) -> None:
        inputs = extract(
            spark, args.calls, args.personal, args.sales, keep_sales=args.all
        )
        options = Options(*[getattr(args, name) for name in Options._fields])
        reports = ALL_REPORTS if args.all else MAIN_REPORTS
        write_reports(inputs, args.output_dir, reports, args.run_id, options)

    return _run_command("sales-data", args, build_reports)


def run_job(argv: Sequence[str] | None = None) -> int:
    """Run one job. If it writes no output itself, save its result to <output_dir>/results/<job>."""
    jobs = list_jobs()
    parser = _build_parser("dialbook", run_job.__doc__)
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument("output_dir", help="folder for all that the job writes")
    _add_key_value_option(parser, "--set", "a parameter of the job, such as limit=10")
    parser.add_argument(
        "--store-result", action="store_true", help="store the result in any case"
    )
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name} {' '.join(f'[{key}]' for key in _get_default_params(job))}\n"
        f"      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    try:
        parameters = _parse_job_params(job, dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = args.output_dir

    def execute_job(spark: SparkSession) -> None:
        result = job(spark, args.data_dir, **parameters)
        if args.store_result or "output_dir" not in parameters:
            write_table(result, f"{args.output_dir}/results/{args.job}")

    return _run_command(args.job, args, execute_job)


def _get_default_params(job: Job) -> dict[str, object]:
    """Return a job's configurable parameters and their default values."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default not in (param.empty, None)
    }


def _parse_job_params(job: Job, raw_params: Mapping[str, str]) -> dict[str, object]:
    parsers = {
        key: _PARSERS.get(type(value), json.loads)
        for key, value in _get_default_params(job).items()
    }
    if unknown := sorted(set(raw_params) - set(parsers)):
        raise ValueError(f"{job.__name__} has no parameter {', '.join(unknown)}")
    return {key: parsers[key](text) for key, text in raw_params.items()}


def _build_parser(name: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        name,
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("--log-file", help="also log to this file, which is rotated")
    _add_key_value_option(parser, "--conf", "a Spark setting")
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, option: str, help_text: str
) -> None:
    """Add a repeatable KEY=VALUE option."""

    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        option,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _run_command(
    name: str, args: argparse.Namespace, command: Callable[[SparkSession], None]
) -> int:
    """Set up logging, run ``command`` and return the exit code."""
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(
            RotatingFileHandler(args.log_file, "a", _LOG_FILE_BYTES, _LOG_FILES_KEPT)
        )
    for handler in handlers:
        handler.setFormatter(logging.Formatter(_LOG_FORMAT))
        log.addHandler(handler)
    log.setLevel(logging.INFO)
    try:
        log.info("Start: %s", name)
        command(build_session(name, dict(args.conf)))
        log.info("End: %s", name)
        return 0
    except Exception as error:
        log.error(
            "Stopped: %s", error, exc_info=not isinstance(error, FileNotFoundError)
        )
        return 1
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
