"""Output location and sort order of each report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.sources.csv_output import write_single_csv
from dialbook.workspace import output_root


@dataclass(frozen=True)
class ReportSpec:
    """Output settings for a report, written to its own folder as a single CSV file with a header.

    :param folder: folder name, relative to the output directory.
    :param order: sort columns; a leading '-' means descending. Nulls sort last.
        Empty for reports whose size grows with the number of employees.
    :param file_name: output file name; defaults to ``<folder>.csv``.
    """

    folder: str
    order: tuple[str, ...] = ()
    file_name: str | None = None

    def write(self, report: DataFrame, output_dir: str | None) -> DataFrame:
        """Write ``report``, overwriting any previous output, and return its rows."""
        path = f"{output_root(report.sparkSession, output_dir)}/{self.folder}"
        order = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.order
        ]
        return write_single_csv(
            report, path, self.file_name or f"{self.folder}.csv", order
        )


IT_DATA = ReportSpec(
    "it_data",
    (
        "-sales_amount",
        "id",
        "area",
        "calls_made",
        "calls_successful",
        "name",
        "address",
    ),
)
MARKETING_ADDRESSES = ReportSpec(
    "marketing_address_info", file_name="marketing_data.csv"
)
DEPARTMENT_BREAKDOWN = ReportSpec("department_breakdown", ("area",))
BEST_PERFORMERS = ReportSpec("best_performers")
BONUS_CANDIDATES = ReportSpec("top_3", ("area", "position"))
BONUS_ADVICE = ReportSpec("bonus_recommendation", ("area", "position"))
TOP_PRODUCTS = ReportSpec(
    "top_3_most_sold_per_department_netherlands", ("area", "rank", "product_sold")
)
BEST_SALESPERSON = ReportSpec("best_salesperson", ("country",))
SALES_PER_SUCCESS = ReportSpec("extra_insight_one", ("area",))
PRODUCT_SHARES = ReportSpec(
    "extra_insight_two", ("country", "-total_quantity", "product_sold")
)
