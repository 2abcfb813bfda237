"""End-to-end batch job that reads the three CSV datasets and writes one folder per report."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.plans.reports import delivery
from dialbook.plans.reports.addresses import address_list
from dialbook.plans.reports.bonus import bonus_advice, bonus_candidates
from dialbook.plans.reports.delivery import ReportSpec
from dialbook.plans.reports.departments import breakdown, value_of_a_success
from dialbook.plans.reports.performers import (
    SUCCESS_RATIO_COLUMN,
    SUCCESS_THRESHOLD,
    top_performers,
)
from dialbook.plans.reports.sales import country_champions, product_shares, top_products
from dialbook.plans.reports.top_sellers import top_sellers
from dialbook.session import run_concurrently
from dialbook.sources import schemas
from dialbook.sources.csv_input import read_by_name, read_by_position
from dialbook.sources.csv_output import read_csv
from dialbook.sources.files import Folder
from dialbook.sources.landing import land_tables
from dialbook.sources.tables import read_employees, table_path
from dialbook.workspace import output_root, stage

log = logging.getLogger(__name__)


class Inputs(NamedTuple):
    """Typed input datasets. The main reports don't require ``sales``."""

    calls: DataFrame
    personal: DataFrame
    sales: DataFrame | None = None


class Options(NamedTuple):
    """Configurable report parameters.

    :param area: the area whose top sellers ``it_data`` lists, up to ``limit`` rows.
    :param threshold: exclusive lower bound on the success ratio in the three bonus reports.
    :param country: the country in which each department's products are ranked.
    """

    area: str = "IT"
    limit: int = 100
    threshold: float = SUCCESS_THRESHOLD
    country: str = "Netherlands"


# Each report's transformation, with the names of the inputs and options that it takes.
_BUILDERS: Mapping[ReportSpec, tuple[Callable[..., DataFrame], str]] = {
    delivery.IT_DATA: (top_sellers, "calls personal area limit"),
    delivery.MARKETING_ADDRESSES: (address_list, "calls personal"),
    delivery.DEPARTMENT_BREAKDOWN: (breakdown, "calls personal"),
    delivery.BEST_PERFORMERS: (top_performers, "calls personal threshold"),
    delivery.BONUS_CANDIDATES: (bonus_candidates, "calls personal threshold"),
    delivery.BONUS_ADVICE: (bonus_advice, "calls personal sales threshold"),
    delivery.TOP_PRODUCTS: (top_products, "sales calls country"),
    delivery.BEST_SALESPERSON: (country_champions, "sales personal"),
    delivery.SALES_PER_SUCCESS: (value_of_a_success, "calls personal"),
    delivery.PRODUCT_SHARES: (product_shares, "sales"),
}
ALL_REPORTS = tuple(_BUILDERS)
MAIN_REPORTS = ALL_REPORTS[:4]

# The (label, value) expressions for each main report in the sales_data_job summary.
_DIGEST_COLUMNS = {
    delivery.IT_DATA: ("id", "sales_amount"),
    delivery.MARKETING_ADDRESSES: ("zip_code", "null"),
    delivery.DEPARTMENT_BREAKDOWN: ("area", "total_sales_amount"),
    delivery.BEST_PERFORMERS: ("id", SUCCESS_RATIO_COLUMN),
}
# The (section, label) columns for each sales report in the management_pack_job summary.
_PACK_DIGEST_COLUMNS = {
    delivery.TOP_PRODUCTS: ("area", "product_sold"),
    delivery.BEST_SALESPERSON: ("country", "caller_id"),
    delivery.PRODUCT_SHARES: ("country", "product_sold"),
}


@contextmanager
def _log_step(step: str) -> Iterator[None]:
    log.info("Start: %s", step)
    try:
        yield
    except Exception as error:
        log.error("Failed: %s: %s", step, error)
        raise
    log.info("End: %s", step)


def check_inputs(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Validate that every input path exists.

    :raises FileNotFoundError: if any input is missing. The message lists all missing inputs.
    """
    with _log_step("check inputs"):
        missing = [
            f"{name} ({path})"
            for name, path in paths.items()
            if not Folder(spark, path).exists()
        ]
        if missing:
            raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def extract(
    spark: SparkSession,
    calls_path: str,
    personal_path: str,
    sales_path: str,
    keep_sales: bool = False,
) -> Inputs:
    """Check that all three CSV inputs exist, then read them with their declared schemas.

    The employee data is shared across reports, so it is parsed once and staged as Parquet.

    :param keep_sales: also stage the sales data. Otherwise it is read lazily, only when used.
    """
    check_inputs(
        spark,
        {"calls": calls_path, "personal data": personal_path, "sales": sales_path},
    )
    with _log_step("extract"):
        read_sales = partial(read_by_name, spark, sales_path, schemas.SALES)
        readers = [
            lambda: stage(read_by_position(spark.read, calls_path, schemas.CALLS)),
            lambda: stage(
                read_by_position(spark.read, personal_path, schemas.PERSONAL)
            ),
            lambda: stage(read_sales()) if keep_sales else read_sales(),
        ]
        return Inputs(*run_concurrently(spark, readers))


def build_report(
    inputs: Inputs, report: ReportSpec, options: Options = Options()
) -> DataFrame:
    """Build the DataFrame for one of :data:`ALL_REPORTS` without writing the report."""
    (builder, arg_names), available_args = (
        _BUILDERS[report],
        inputs._asdict() | options._asdict(),
    )
    return builder(**{name: available_args[name] for name in arg_names.split()})


def write_reports(
    inputs: Inputs,
    output_dir: str,
    reports: Sequence[ReportSpec] = MAIN_REPORTS,
    run_id: str | None = None,
    options: Options = Options(),
) -> dict[ReportSpec, DataFrame]:
    """Build and write ``reports`` concurrently, and return those written by this call.

    :param run_id: makes the run resumable. A completion marker is added to ``_runs/<run_id>``
        after each report is written, and later calls with the same id skip completed reports.
    """
    spark = inputs.calls.sparkSession
    markers = Folder(spark, f"{output_dir}/_runs/{run_id}") if run_id else None

    def write_report(report: ReportSpec) -> DataFrame:
        with _log_step(f"report {report.folder}"):
            report_df = report.write(build_report(inputs, report, options), output_dir)
            if markers:
                markers.write(report.folder)
        return report_df

    pending = [
        report for report in reports if not (markers and markers.holds(report.folder))
    ]
    with _log_step(f"deliver {len(pending)} of {len(reports)} reports"):
        written = run_concurrently(
            spark, [partial(write_report, report) for report in pending]
        )
    return dict(zip(pending, written))


def _land_raw_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the three archived datasets to CSV files and return their folder paths."""
    check_inputs(
        spark, {name: table_path(data_dir, name) for name in schemas.RAW_RECORD_SCHEMAS}
    )
    with _log_step("land raw files"):
        return land_tables(spark, data_dir, *schemas.RAW_RECORD_SCHEMAS)


def sales_data_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch job on the archived raw files and return a summary of its output.

    The summary has one row per row of the four main reports: the ``report``, the id, zip code or
    area as ``label``, and the sales amount or success ratio as ``value``.
    """
    inputs = extract(spark, *_land_raw_inputs(spark, data_dir))
    written = write_reports(inputs, output_root(spark, output_dir))
    summaries = [
        written[report].selectExpr(
            f"'{report.folder}' AS report",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )
        for report, (label, value) in _DIGEST_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def management_pack_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = Options().area,
    limit: int = Options().limit,
    threshold: float = Options().threshold,
    country: str = Options().country,
) -> DataFrame:
    """Write all ten reports from the archived raw files, as ``sales-data --all`` does.

    Return a summary with one row per row of the three reports on quantities sold: the
    ``report``, the area or country as ``section``, and the product or caller as ``label``.
    """
    inputs = extract(spark, *_land_raw_inputs(spark, data_dir), keep_sales=True)
    options = Options(area, limit, threshold, country)
    written = write_reports(
        inputs, output_root(spark, output_dir), ALL_REPORTS, options=options
    )
    summaries = [
        written[report].select(
            F.lit(report.folder).alias("report"),
            F.col(section).alias("section"),
            F.col(label).cast("string").alias("label"),
            "total_quantity",
        )
        for report, (section, label) in _PACK_DIGEST_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def resume_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Stop and resume a run of the four main reports, and return their row counts.

    This exercises restart recovery: the ``row_count`` read back from each report's folder must
    match that of an uninterrupted run.
    """
    inputs = Inputs(*read_employees(spark, data_dir))
    output_dir, run_id = output_root(spark, output_dir), uuid.uuid4().hex
    written = write_reports(inputs, output_dir, MAIN_REPORTS[:stop_after], run_id)
    written |= write_reports(inputs, output_dir, MAIN_REPORTS, run_id)
    row_counts = [
        read_csv(spark, f"{output_dir}/{report.folder}", report_df.schema).agg(
            F.lit(report.folder).alias("report"), F.count("*").alias("row_count")
        )
        for report, report_df in written.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
