"""Upserts into the personal data table from a feed of new, updated and departed employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.plans.incremental.merge import FeedMerge, merge_with_restart
from dialbook.sources import schemas
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import KeyedTable, id_bucket
from dialbook.workspace import output_root

# These columns determine which change is the latest, regardless of when it was sent.
_RECENCY_COLUMNS = ["changed_at", "change_id"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each non-null id. Supports batch and streaming input."""
    change = F.struct(*_RECENCY_COLUMNS, "has_left", "name", "address", "sales_amount")
    grouped = changes.filter(F.col("id").isNotNull()).groupBy("id")
    return grouped.agg(F.max(change).alias("change")).select("id", "change.*")


class PersonalMerge(FeedMerge):
    """Replaces all rows for an id with its latest change.

    A departure is kept as a tombstone so that an older, late-arriving change doesn't
    restore the employee.
    """

    def __init__(self, personal: DataFrame, path: str) -> None:
        self._personal, self.path = personal, path
        cdc_fields = "changed_at timestamp, change_id bigint, has_left boolean"
        schema = f"{schemas.PERSONAL.toDDL()}, {cdc_fields}"
        self.table = KeyedTable(
            personal.sparkSession, path, schema, ["id"], part=id_bucket("id")
        )

    def create(self, version: int) -> None:
        cdc_defaults = ["null AS changed_at", "null AS change_id", "false AS has_left"]
        self.table.replace(version, self._personal.selectExpr("*", *cdc_defaults))

    def merge(
        self,
        batch: DataFrame,
        base_version: int,
        version: int,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a batch, reusing the ``stored`` rows for its ids if the caller has read them."""
        was_changed = "changed_at IS NOT NULL"
        if stored is None:
            applied_changes = self.table.read(
                base_version, keys=batch.select("id"), where=was_changed
            )
        else:
            applied_changes = stored.filter(was_changed)
        changes = batch.select(applied_changes.columns).union(applied_changes)
        return self.table.upsert(version, get_latest_changes(changes))

    def result(self) -> DataFrame:
        return self.table.read(where="NOT has_left").select(
            *schemas.PERSONAL.names, "changed_at"
        )


def personal_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new hires, updates and departures to the ``current_personal`` table.

    An id's latest change by ``changed_at`` replaces all of its rows. Rows with no change in the
    feed are left as they are, with a null ``changed_at``.
    """
    personal = read_table(spark, data_dir, "employee_personal")
    merge = PersonalMerge(
        personal, f"{output_root(spark, output_dir)}/current_personal"
    )
    return merge_with_restart(merge, read_table(spark, data_dir, "personal_feed"))
