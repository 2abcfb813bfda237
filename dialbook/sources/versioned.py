"""Fault-tolerant, versioned Parquet tables that are written one batch at a time.

Each batch is written to its own ``version=<n>`` directory and becomes visible only once Spark has
written the success marker. Partial writes are never read, and a retried batch overwrites its own
directory. Large tables are also partitioned by ``part=<n>``, so that reads can prune partitions.
This module does no cleanup: directories superseded by a snapshot are left to a retention policy.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialbook.operators.joins import join_lookup
from dialbook.operators.ranking import first_row_per_group
from dialbook.session import fits_broadcast
from dialbook.sources.files import Folder
from dialbook.sources.tables import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS
from dialbook.workspace import stage

IDS_PER_RUN, BUCKETS = 2**20, 256


def id_bucket(column: str) -> Column:
    """Bucket ids by contiguous range, so that new ids touch few partitions."""
    return F.expr(f"pmod(zeroifnull(`{column}`) div {IDS_PER_RUN}, {BUCKETS})")


class BatchLog:
    """An append-only table.

    :param schema: the table schema as a DDL string.
    :param part: the partition expression; a non-null, low-cardinality integer such as a day.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ) -> None:
        self._spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._part = part

    def versions(
        self, after: float = -math.inf, up_to: float = math.inf
    ) -> Iterator[int]:
        """Yield the committed versions in the range ``(after, up_to]``, newest first."""
        for version in sorted(
            _list_partition_values(self._folder, "version"), reverse=True
        ):
            if after < version <= up_to:
                if self._folder.holds(f"version={version}/{SUCCESS_MARKER}"):
                    yield version

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` and return a DataFrame that reads the written files."""
        df, partition_columns = df.to(self._schema), []
        if self._part is not None:
            df = df.withColumn("part", self._part)
            partition_columns = ["part"]
            df = df.hint("rebalance", "part")
        writer = df.write.mode("overwrite").partitionBy(partition_columns)
        options = {**SUCCESS_MARKER_OPTIONS, "partitionOverwriteMode": "static"}
        writer.options(**options).parquet(f"{self.path}/version={version}")
        return self.read([version])

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next version, starting at 1."""
        self.write(next(self.versions(), 0) + 1, df)

    def read(
        self,
        versions: Iterable[int] | None = None,
        parts: Collection[int] | None = None,
        numbered: bool = False,
        each_part_once: bool = False,
    ) -> DataFrame:
        """Read the given versions and partitions (all by default), scanning no other directories.

        :param numbered: whether to add a ``version`` column.
        :param each_part_once: read each partition only from the first of ``versions`` that has it.
        """
        paths = {}
        for version in self.versions() if versions is None else versions:
            for partition, path in self._folders(version).items():
                if parts is None or partition in parts:
                    paths.setdefault(partition if each_part_once else path, path)
        schema = (
            StructType(list(self._schema)).add("version", "long")
            if numbered
            else self._schema
        )
        options = {"basePath": self.path} if paths and numbered else {}
        reader = self._spark.read.schema(schema).options(**options)
        return reader.parquet(*paths.values()).select(schema.names)

    def _folders(self, version: int) -> dict[int | None, str]:
        path = f"{self.path}/version={version}"
        if self._part is None:
            return {None: path}
        return {
            n: f"{path}/part={n}"
            for n in _list_partition_values(Folder(self._spark, path), "part")
        }


class KeyedTable:
    """A merge-on-read table that upserts or deletes rows by key, writing only the changed rows.

    Reads merge the latest snapshot with the change batches written since. Once ``max_changes``
    batches have accumulated, the affected partitions are compacted into a new snapshot.

    :param key: the key columns, compared with null-safe equality. If empty, batches only append.
    :param part: see :class:`BatchLog`; rows with the same key must be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 32,
        part: Column | None = None,
    ) -> None:
        self._key = list(key)
        self._max_changes = max_changes
        self._part = part
        self._columns = StructType.fromDDL(schema).names
        self._snapshots = BatchLog(
            spark, f"{path}/snapshots", f"{schema}, deleted boolean", part
        )
        self._changes = BatchLog(
            spark, f"{path}/changes", f"{schema}, deleted boolean", part
        )

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table is new."""
        snapshot_versions, change_versions = self._versions(math.inf)
        return max(snapshot_versions + change_versions, default=None)

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. Duplicate keys are allowed.

        In a partitioned table, only the partitions present in ``df`` are overwritten.
        """
        written_df = self._snapshots.write(
            version, df.withColumn("deleted", F.lit(False))
        )
        return written_df.select(self._columns)

    def upsert(
        self, version: int, df: DataFrame, deleted: Column | bool = False
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for each key, and return the written rows.

        :param df: must have at most one row per key.
        :param deleted: true for rows that delete their key instead.
        """
        written_df = self._changes.write(
            version, df.withColumn("deleted", F.lit(deleted))
        )
        if len(self._versions(version)[1]) >= self._max_changes:
            self.compact(version)
        return written_df

    def compact(self, as_of: float = math.inf) -> None:
        """Merge pending changes into a snapshot of their partitions, so that reads are plain scans.

        The latest tombstones are retained, so that an emptied partition still gets a directory.
        """
        _, change_versions = self._versions(as_of)
        if change_versions:
            delta_df = self._changes.read(change_versions)
            live_df = self.read(as_of, self.parts_of(delta_df)).withColumn(
                "deleted", F.lit(False)
            )
            self._snapshots.write(
                max(change_versions), live_df.union(delta_df.filter("deleted"))
            )

    def parts_of(self, df: DataFrame) -> set[int] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if self._part is None:
            return None
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def read(
        self,
        as_of: float = math.inf,
        parts: Collection[int] | None = None,
        keys: DataFrame | None = None,
        columns: Sequence[str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the table as of a version, pushing filters and column pruning below any join.

        :param parts: the partitions to read; defaults to those of ``keys`` if given, otherwise all.
        :param keys: lookup values for a subset of the columns; only matching rows are returned.
        :param columns: the columns to select; must include the key columns and those of ``keys``.
        :param where: a SQL predicate on the current version of each row.
        """
        columns = list(columns or self._columns)
        snapshot_versions, change_versions = self._versions(as_of)
        is_lookup = keys is not None and bool(snapshot_versions or change_versions)
        if is_lookup and parts is None:
            parts = self.parts_of(keys)
        predicate = f"NOT deleted AND ({where})"
        base_df = self._snapshots.read(snapshot_versions, parts, each_part_once=True)
        base_df = base_df.filter(predicate).select(columns)
        delta_df = self._changes.read(change_versions, parts, numbered=True)
        delta_df = delta_df.select(
            *columns, "version", F.expr(predicate).alias("is_wanted")
        )
        delta_keys = delta_df.select(self._key)
        needs_dedup = bool(self._key and change_versions[1:])
        if not needs_dedup:
            delta_df = delta_df.filter("is_wanted")

        if is_lookup:
            keys = keys if fits_broadcast(keys) else stage(keys.distinct())
            base_df, delta_df = (
                join_lookup(df, keys, keys.columns, "left_semi", null_safe=True)
                for df in (base_df, delta_df)
            )
        if not change_versions:
            return base_df
        if needs_dedup:
            delta_df = first_row_per_group(delta_df, self._key, [F.desc("version")])
        if self._key and snapshot_versions:
            base_df = join_lookup(
                base_df, delta_keys, self._key, "left_anti", null_safe=True
            )
        upserts_df = delta_df.filter("is_wanted").select(columns)
        return base_df.union(upserts_df) if snapshot_versions else upserts_df

    def _versions(self, as_of: float) -> tuple[list[int], list[int]]:
        """Return the snapshot versions to read, newest first, and the later change versions."""
        snapshots = []
        for version in self._snapshots.versions(up_to=as_of):
            snapshots.append(version)
            if self._part is None:
                break
        return snapshots, list(
            self._changes.versions(max(snapshots, default=-math.inf), as_of)
        )


def _list_partition_values(folder: Folder, column: str) -> list[int]:
    """Return the integer values of the ``<column>=<value>`` entries in ``folder``."""
    entries = [name.partition("=") for name in folder.names()]
    return [int(value) for name, _, value in entries if name == column]
