"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
import os
import re
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialbook.sources import schemas
from dialbook.sources.versioned import BatchLog

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def sample_tables_dir():
    """Return the sample data directory, or None if TEST_DATA_DIR is not set."""
    return (
        f"{os.environ['TEST_DATA_DIR']}/sf0.01"
        if "TEST_DATA_DIR" in os.environ
        else None
    )


def utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate(spark, expression, rows, schema):
    """Evaluate a column expression on ``rows`` and return the values in input order."""
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def make_employee_dfs(spark, rows):
    """Build both employee tables from (area, calls, successes, amount) rows, with IDs from 0."""
    calls = [
        (n, area, calls_made, calls_successful)
        for n, (area, calls_made, calls_successful, _) in enumerate(rows)
    ]
    personal = [(n, f"Person {n}", None, amount) for n, (*_, amount) in enumerate(rows)]
    return make_df(spark, calls, schemas.CALLS), make_df(
        spark, personal, schemas.PERSONAL
    )


def make_sales_df(spark, columns, rows, schema=schemas.SALES):
    """Create a sales DataFrame with values in ``columns`` and nulls in all other columns."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return make_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def make_raw_rows(files):
    """Build raw table rows from a mapping of file names to lines. None marks a missing line."""
    records = [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
        if line is not None
    ]
    return [(line_id, *record) for line_id, record in enumerate(records)]


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet. Tables not passed in are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_csv_records(folder):
    """Read the header and records of a report's single CSV file with Python's csv module."""
    (path,) = [entry for entry in folder.iterdir() if entry.name[0] not in "._"]
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def collect_sorted(result):
    """Collect the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    return sort_rows(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def sort_rows(rows):
    def sort_key(row):
        values = [
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for float error from summation order."""
    actual = collect_sorted(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def assert_matches_sql(result, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB result, which must be non-empty."""
    actual = _to_arrow(result)
    expected = run_duckdb_query(data_dir, sql)
    assert expected.num_rows > 0
    assert _columns(actual) == _columns(expected)
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if not actual.sort_by(sort_keys).equals(
        expected.cast(actual.schema).sort_by(sort_keys)
    ):
        assert_same_rows(actual, collect_sorted(expected))


def track_partitions_read(monkeypatch):
    """Patch ``BatchLog.read`` and return a set that records the partitions read from any table."""
    partitions_read = set()
    original_read = BatchLog.read

    def tracked_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        partitions_read.update(
            map(int, re.findall(r"/part=(-?\d+)/", " ".join(df.inputFiles())))
        )
        return df

    monkeypatch.setattr(BatchLog, "read", tracked_read)
    return partitions_read


def measure_io_bytes(spark, log_dir, action):
    """Return the total bytes shuffled, spilled and written by ``action``.

    Metrics come from a Spark event log written to ``log_dir``, which must be empty.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for event in events
        if (metrics := event.get("Task Metrics"))
    )


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def _columns(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]
