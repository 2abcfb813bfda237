"""Sales star schema: a fact table and four dimensions with stable surrogate keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import total
from dialbook.operators.joins import join_lookup
from dialbook.operators.running import running_sum, with_running_aggregates
from dialbook.plans.incremental.merge import FeedMerge
from dialbook.session import run_concurrently
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import BatchLog, KeyedTable, id_bucket
from dialbook.workspace import output_root, stage

# Maps each dimension to the sales column that holds its natural key.
DIMENSIONS = {
    "caller": "caller_id",
    "company": "company",
    "country": "country",
    "product": "product_sold",
}
_STORED_SALES, _FEED = 1, 2


class SalesWarehouse(FeedMerge):
    """Loads the stored sales, then upserts each feed message into the fact table by id.

    A load only appends dimension members, using the next available surrogate keys, and writes its
    facts last. An interrupted load is therefore safe to retry.
    """

    def __init__(self, sales: DataFrame, calls: DataFrame, path: str) -> None:
        self._spark = sales.sparkSession
        self._sales = sales
        self._calls = calls
        self.path = path
        dimension_schema = (
            "member string, member_key bigint, first_load int, area string"
        )
        self.dimensions = {
            name: BatchLog(self._spark, f"{path}/{name}", dimension_schema)
            for name in DIMENSIONS
        }
        keys_ddl = ", ".join(f"{name}_key bigint" for name in DIMENSIONS)
        fact_schema = f"id bigint, {keys_ddl}, quantity bigint"
        self.table = KeyedTable(
            self._spark, f"{path}/facts", fact_schema, ["id"], part=id_bucket("id")
        )

    def create(self, version: int) -> None:
        self.table.replace(version, self._facts(self._sales, version, _STORED_SALES))

    def merge(self, batch: DataFrame, base_version: int, version: int) -> DataFrame:
        sales = stage(batch.select("id", *DIMENSIONS.values(), "quantity").distinct())
        return self.table.upsert(version, self._facts(sales, version, _FEED))

    def result(self) -> DataFrame:
        """Return every dimension member with its sale count and total quantity.

        :raises RuntimeError: if a fact's foreign key does not match exactly one member.
        """
        stack_args = ", ".join(f"'{name}', {name}_key" for name in DIMENSIONS)
        unpivoted = self.table.read().selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_key)",
            "quantity",
        )
        totals = unpivoted.groupBy("dimension", "member_key").agg(
            F.count("*").alias("sale_count"), total("quantity").alias("total_quantity")
        )
        members = [
            log.read().withColumn("dimension", F.lit(name))
            for name, log in self.dimensions.items()
        ]
        joined = reduce(DataFrame.union, members).join(
            totals, ["dimension", "member_key"], "full"
        )
        result = stage(joined.fillna(0, ["sale_count", "total_quantity"]))
        match_counts = result.groupBy("dimension", "member_key").agg(
            F.count("first_load").alias("found")
        )
        if violation := match_counts.filter("found != 1").first():
            raise RuntimeError(
                f"A key must have exactly one member: {violation.asDict()}"
            )
        return result.select(
            "dimension", *members[0].columns[:-1], "sale_count", "total_quantity"
        )

    def _facts(self, sales: DataFrame, version: int, load_source: int) -> DataFrame:
        """Store new dimension members and replace natural keys in ``sales`` with surrogate keys."""
        member_cols = [
            F.col(column).cast("string").alias(name)
            for name, column in DIMENSIONS.items()
        ]
        facts = source_df = sales.select("id", "quantity", *member_cols)
        tasks = [
            partial(self._extended, name, source_df, version, load_source)
            for name in DIMENSIONS
        ]
        for name, lookup in zip(DIMENSIONS, run_concurrently(self._spark, tasks)):
            lookup = lookup.toDF(name, f"{name}_key")
            facts = join_lookup(
                facts, lookup, [name], "left", null_safe=True, keys_from=source_df
            )
            facts = facts.drop(name)
        return facts

    def _extended(
        self, name: str, sales: DataFrame, version: int, load_source: int
    ) -> DataFrame:
        """Append new dimension members, assigning keys in sort order, and return all its keys."""
        log = self.dimensions[name]
        existing = log.read(log.versions(up_to=version - 1))
        incoming = sales.select(F.col(name).alias("member")).distinct()
        inserts = incoming.subtract(existing.select("member"))
        if name == "caller":
            by_member = self._calls.groupBy(F.col("id").cast("string").alias("member"))
            inserts = inserts.join(
                by_member.agg(F.min("area").alias("area")), "member", "left"
            )
        else:
            inserts = inserts.withColumn("area", F.lit(None).cast("string"))
        numbered = with_running_aggregates(
            inserts, [], ["member"], {"before": running_sum(F.lit(1))}
        )
        generated_cols = {
            "member_key": F.col("before") + existing.count() + 1,
            "first_load": F.lit(load_source),
        }
        appended = log.write(version, numbered.withColumns(generated_cols))
        return existing.union(appended).select("member", "member_key")


def sales_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all sales into the ``sales_warehouse`` star schema and return totals per member.

    ``first_load`` is 1 for a dimension member first seen in the stored sales and 2 for one first
    seen in the feed. Null is a valid member, and members are retained even if restatements leave
    them with no facts. A caller's ``area`` is their home area. A rerun loads only new messages and
    preserves all surrogate keys.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("employee_sales", "employee_calls")
    ]
    warehouse = SalesWarehouse(
        *tables, f"{output_root(spark, output_dir)}/sales_warehouse"
    )
    warehouse.run(read_table(spark, data_dir, "sales_feed"), batches=1)
    return warehouse.result()
