"""Upserts into the sales table from a feed of new and restated sales."""

from pyspark.sql import DataFrame, SparkSession

from dialbook.plans.incremental.merge import FeedMerge, merge_with_restart
from dialbook.sources import schemas
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import KeyedTable, id_bucket
from dialbook.workspace import output_root


class SalesMerge(FeedMerge):
    """Replaces all rows for a sale id with its feed message.

    A row's ``origin`` is 'kept' if the feed never updated it, 'restated' if the id existed in the
    initial snapshot, and 'new' otherwise.
    """

    def __init__(self, sales: DataFrame, path: str) -> None:
        self._sales, self.path = sales, path
        schema = f"{schemas.SALES.toDDL()}, sold_at timestamp, origin string"
        self.table = KeyedTable(
            sales.sparkSession, path, schema, ["id"], part=id_bucket("id")
        )

    def create(self, version: int) -> None:
        initial_snapshot = self._sales.selectExpr(
            "*", "null AS sold_at", "'kept' AS origin"
        )
        self.table.replace(version, initial_snapshot)

    def merge(self, batch: DataFrame, base_version: int, version: int) -> DataFrame:
        restated_ids = (
            self.table.read(
                base_version,
                keys=batch.select("id"),
                columns=["id"],
                where="origin != 'new'",
            )
            .selectExpr("id", "'restated' AS origin")
            .distinct()
        )
        updates = batch.distinct().join(restated_ids, "id", "left")
        return self.table.upsert(version, updates.fillna({"origin": "new"}))


def sales_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales from the feed into the ``current_sales`` table.

    See :class:`SalesMerge` for the meaning of the ``origin`` column.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    merge = SalesMerge(sales, f"{output_root(spark, output_dir)}/current_sales")
    return merge_with_restart(merge, read_table(spark, data_dir, "sales_feed"))
