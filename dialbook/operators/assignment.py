"""Greedy assignment of each item to one holder, in descending order of candidate strength."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.workspace import restage, stage

_CANDIDATE_COLUMNS = ["item", "holder", "strength"]


def assign_greedily(candidates: DataFrame, capacity: int) -> DataFrame:
    """Return the candidates that a sequential greedy scan would select, with their ``position``.

    The scan is ordered by descending ``strength``, then ``holder`` and ``item``. It selects a
    candidate if its item is unassigned and its holder is below ``capacity``. Here the candidates
    are range-partitioned and scanned in parallel. A task makes only the decisions that no earlier
    partition can affect and defers the rest to the next pass. Each pass resolves the entire first
    partition and every candidate that ranks first for both its item and its holder.

    :param candidates: one row per item and holder, without nulls.
    """
    remaining = stage(
        candidates.select(*_CANDIDATE_COLUMNS, F.lit(0).alias("position"))
    )
    assignments = [remaining.limit(0)]
    while capacity > 0 and not remaining.isEmpty():
        assignments.append(stage(_select_safe_assignments(remaining, capacity)))
        holder_counts = (
            assignments[-1].groupBy("holder").agg(F.max("position").alias("filled"))
        )
        unassigned = join_lookup(
            remaining, assignments[-1].select("item"), ["item"], "left_anti"
        )
        eligible = (
            join_lookup(
                unassigned, holder_counts, ["holder"], "left", keys_from=remaining
            )
            .select(
                *_CANDIDATE_COLUMNS, F.coalesce("filled", "position").alias("position")
            )
            .filter(F.col("position") < capacity)
        )
        remaining = restage(remaining, eligible)
    return reduce(DataFrame.unionByName, assignments)


def _select_safe_assignments(remaining: DataFrame, capacity: int) -> DataFrame:
    """Run one assignment pass. On input, ``position`` is the holder's current item count."""
    sort_key = F.struct((-F.col("strength")).alias("weakness"), "holder", "item")
    flagged = remaining
    for side in ("item", "holder"):
        first_candidates = remaining.groupBy(side).agg(F.min(sort_key).alias("first"))
        flagged = join_lookup(flagged, first_candidates, [side], keys_from=remaining)
        flagged = flagged.withColumn(f"opens_{side}", sort_key == F.col("first")).drop(
            "first"
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Assignment count per item or holder, tracked while all its earlier candidates are decided.
        item_counts, holder_counts = {}, {}
        for batch in batches:
            positions = []
            for item, holder, _, initial_count, is_item_first, is_holder_first in zip(
                *batch.to_pydict().values()
            ):
                if is_item_first:
                    item_counts[item] = 0
                if is_holder_first:
                    holder_counts[holder] = initial_count
                is_eligible = (
                    item_counts.get(item) != 1 and holder_counts.get(holder) != capacity
                )
                is_selected = (
                    is_eligible and item in item_counts and holder in holder_counts
                )
                if is_selected:
                    item_counts[item], holder_counts[holder] = (
                        1,
                        holder_counts[holder] + 1,
                    )
                elif is_eligible:
                    item_counts.pop(item, None)
                    holder_counts.pop(holder, None)
                positions.append(holder_counts[holder] if is_selected else None)
            position = pa.array(positions, pa.int32())
            yield batch.select(_CANDIDATE_COLUMNS).append_column(
                "position", position
            ).drop_null()

    order_by = [F.desc("strength"), "holder", "item"]
    partitioned = flagged.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.mapInArrow(assign_partition, remaining.schema)
