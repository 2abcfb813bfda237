"""Stored totals that are updated incrementally from each batch's delta, with no full recompute."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import (
    MONEY_TYPE,
    overflow_amount,
    to_money,
    rounded_amount,
    total,
)
from dialbook.operators.skew import preaggregate_hot_keys
from dialbook.plans.employees import amounts_per_id, area_totals
from dialbook.plans.incremental.merge import FeedMerge, merge_with_restart
from dialbook.plans.incremental.personal import PersonalMerge
from dialbook.session import fits_broadcast
from dialbook.sources import schemas
from dialbook.sources.tables import read_employees, read_table
from dialbook.sources.versioned import KeyedTable, id_bucket
from dialbook.workspace import persist_by_key, output_root, stage, stage_if_large


def _sum_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by ``key_cols`` and sum every other column, treating nulls as zero."""
    return df.groupBy(*key_cols).agg(
        *[total(c).alias(c) for c in df.columns if c not in key_cols]
    )


class CallTotalsMerge(FeedMerge):
    """Deduplicates shift reports and adds them to the call totals per id and area."""

    def __init__(self, calls: DataFrame, path: str) -> None:
        self._calls, self.path = calls, path
        schema = f"{schemas.CALLS.toDDL()}, reports bigint"
        key_cols = ["id", "area"]
        self.table = KeyedTable(
            calls.sparkSession, path, schema, key_cols, part=id_bucket("id")
        )

    def create(self, version: int) -> None:
        valid_calls = self._calls.filter("id IS NOT NULL").withColumn(
            "reports", F.lit(0)
        )
        self.table.replace(version, _sum_by_key(valid_calls, "id", "area"))

    def merge(self, batch: DataFrame, base_version: int, version: int) -> DataFrame:
        reports = batch.filter("id IS NOT NULL").select(
            "report_id", *schemas.CALLS.names
        )
        existing = self.table.read(base_version, keys=reports.select("id", "area"))
        deltas = reports.distinct().select(
            *schemas.CALLS.names, F.lit(1).alias("reports")
        )
        return self.table.upsert(
            version, _sum_by_key(existing.unionByName(deltas), "id", "area")
        )


class _IdLookups(NamedTuple):
    """Lookup tables that :class:`BreakdownRefresh` joins each batch to, partitioned by id.

    :param areas: the areas of each id, with their ``call_rows`` count.
    :param originals: the amounts of the ids that have not changed yet. Each is valid until its
        id's first change.
    """

    areas: DataFrame
    originals: DataFrame


class BreakdownRefresh(FeedMerge):
    """Applies each batch of personal data changes as a delta to per-area pair counts and amounts.

    The personal data is merged first and the totals last, so a failure between the two writes only
    causes the batch to be reprocessed.

    The initial totals, and any batch too large to broadcast, need the calls and the original
    amounts partitioned by id. These are partitioned and persisted once, so later batches shuffle
    only their own rows. Call :meth:`close` after the last run to unpersist them.
    """

    def __init__(self, calls: DataFrame, personal: DataFrame, path: str) -> None:
        self._calls, self.path = calls, path
        self._personal = PersonalMerge(personal, f"{path}/personal")
        schema = f"area string, pairs bigint, amount {MONEY_TYPE}, excess double"
        self.table = KeyedTable(calls.sparkSession, f"{path}/totals", schema, ["area"])
        self._by_id: _IdLookups | None = None

    def create(self, version: int) -> None:
        self._personal.create(version)
        self._partition_by_id(version)
        self.table.replace(
            version, _sum_by_key(self._per_area(self._by_id.originals), "area")
        )

    def merge(self, batch: DataFrame, base_version: int, version: int) -> DataFrame:
        ids = batch.select("id").filter("id IS NOT NULL")
        if not fits_broadcast(ids):
            self._partition_by_id(base_version)
        predicate = "change_id IS NOT NULL" if self._by_id else "true"
        existing = stage(
            self._personal.table.read(base_version, keys=ids, where=predicate)
        )
        updated = self._personal.merge(batch, base_version, version, existing)
        additions, retractions = (
            df.filter("NOT has_left").select(
                "id",
                F.lit(sign).alias("personal_rows"),
                to_money(F.col("sales_amount") * sign).alias("amount"),
                overflow_amount(F.col("sales_amount") * sign).alias("excess"),
            )
            for df, sign in ((updated, 1), (existing, -1))
        )
        if self._by_id:
            first_changes = updated.join(existing, "id", "left_anti")
            originals = self._by_id.originals.join(first_changes, "id", "left_semi")
            negated = originals.selectExpr("id", "-personal_rows", "-amount", "-excess")
            retractions = retractions.union(negated)
        deltas = self._per_area(
            stage_if_large(_sum_by_key(additions.union(retractions), "id"))
        )
        totals = _sum_by_key(self.table.read(base_version).unionByName(deltas), "area")
        return self.table.replace(version, totals.filter("pairs > 0"))

    def result(self) -> DataFrame:
        amount = rounded_amount(F.col("amount"), F.col("excess")).alias(
            "total_sales_amount"
        )
        return self.table.read().select(
            "area", F.col("pairs").alias("employees"), amount
        )

    def close(self) -> None:
        """Unpersist the lookups cached between batches. A later run rebuilds them if needed."""
        for df in self._by_id or ():
            df.unpersist()
        self._by_id = None

    def _partition_by_id(self, version: int) -> None:
        if self._by_id:
            return
        calls = self._calls.filter("id IS NOT NULL").selectExpr(
            "id", "area", "1L AS call_rows"
        )
        unchanged = self._personal.table.read(
            version,
            columns=["id", "sales_amount"],
            where="id IS NOT NULL AND change_id IS NULL",
        )
        self._by_id = _IdLookups(
            areas=persist_by_key(
                preaggregate_hot_keys(calls, ["id"], ["call_rows"]), "id"
            ),
            originals=persist_by_key(amounts_per_id(unchanged), "id"),
        )

    def _per_area(self, amounts: DataFrame) -> DataFrame:
        calls, weight_col = (
            (self._by_id.areas, "call_rows") if self._by_id else (self._calls, None)
        )
        return area_totals(calls, amounts, weight_col).select(
            "area", "pairs", "amount", "excess"
        )


def call_totals_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the shift reports into the stored call counts.

    The ``call_totals`` table has one row per id and area, with the number of ``reports`` merged.
    Each report is counted once, even if the report or its batch is redelivered.
    """
    calls = read_table(spark, data_dir, "employee_calls")
    merge = CallTotalsMerge(calls, f"{output_root(spark, output_dir)}/call_totals")
    return merge_with_restart(merge, read_table(spark, data_dir, "calls_feed"))


def department_breakdown_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh sales amounts per department as employees join, change and leave.

    Each batch of the personal feed is applied to ``department_totals`` as a delta, and the result
    matches a full recompute. ``employees`` counts joined pairs of call and personal rows.
    """
    path = f"{output_root(spark, output_dir)}/department_totals"
    merge = BreakdownRefresh(*read_employees(spark, data_dir), path)
    with closing(merge):
        return merge_with_restart(merge, read_table(spark, data_dir, "personal_feed"))
