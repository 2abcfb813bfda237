"""Tests for landing, reading and writing CSV files. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from dialbook.plans import ingest, reports
from dialbook.session import overridden
from dialbook.sources import schemas
from dialbook.sources.csv_input import read_by_name, read_by_position
from dialbook.sources.csv_output import (
    SINGLE_WRITER_PARTITIONS,
    read_csv,
    write_single_csv,
)
from dialbook.sources.files import Draft
from dialbook.sources.landing import land_lines
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    make_df,
    make_raw_rows,
    write_tables,
)


@pytest.fixture
def long_report(spark):
    """Return a report with too many partitions for a single writer. The first one is empty."""
    df = spark.range(0, 400, 1, SINGLE_WRITER_PARTITIONS + 4).filter("id * id >= 900")
    return df.withColumn("note", F.lit('two\n"lines"'))


def test_landing_splits_large_file_into_parts_with_headers(spark, tmp_path):
    records = [f"{i},IT,2,1" for i in range(7)]
    lines_df = make_df(
        spark, make_raw_rows({"a.csv": ["id,area", *records]})[::-1], schemas.LINES
    )
    land_lines(lines_df, str(tmp_path / "landed"), lines_per_piece=3)
    parts = [file.read_text().splitlines() for file in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == ["id,area"] * 3
    assert [line for part in parts for line in part[1:]] == records


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        "id,name,address,sales_amount",
        '07,"Bos, ""An""", Zoë\\ ,12.50',
        "  ",
        'x,,"cut, off',
        '8,A,B,"12,50",surplus',
        '9,"',
        "\t",
        '10,""""',
        '11,Mid"dle,"a,b"',
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [
        (7, 'Bos, "An"', " Zoë\\ ", 12.5),
        (None, None, "cut, off", None),
        (8, "A", "B", None),
        (9, None, None, None),
        (None, None, None, None),
        (10, '"', None, None),
        (11, 'Mid"dle', "a,b", None),
    ]
    assert_same_rows(
        read_by_position(spark.read, str(tmp_path), schemas.PERSONAL), expected
    )


def test_load_audit_and_quarantine_record_counts_match(spark, tmp_path):
    lines = [
        "id,name,address,sales_amount",
        "\t",
        "  ",
        '1,""""',
        '2,Mid"dle,x,1',
        "3,A,B,1.5",
    ]
    files = {"a.csv": lines, "invisible header.csv": ["\t", "4,A,B,2"]}
    data_dir = write_tables(tmp_path / "data", personal_csv=make_raw_rows(files))
    rejected_df = ingest.csv_quarantine(spark, data_dir, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted" / "personal_csv"))
    assert (
        sum(row.records for row in ingest.csv_header_audit(spark, data_dir).collect())
        == 5
    )
    assert ingest.load_personal_csv(spark, data_dir).count() == 5
    assert (accepted_df.count(), rejected_df.count()) == (1, 4)


def test_sum_includes_amount_that_overflows_decimal(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        calls_csv=make_raw_rows(
            {"a.csv": ["id", "1,HR,1,0", "2,HR,1,0", "3,Travel,1,0"]}
        ),
        personal_csv=make_raw_rows(
            {"a.csv": ["id", f"1,A,,{'4' * 33}", "2,B,,0.1", "3,C,,0.1"]}
        ),
    )
    summary_df = reports.sales_data_job(spark, data_dir).select("label", "value")
    assert_same_rows(summary_df, [("HR", float("4" * 33)), ("Travel", 0.1)])


def test_columns_are_resolved_by_name_across_file_splits(spark, tmp_path):
    ids = range(200)
    (tmp_path / "a b.csv").write_text("id,area\n" + "".join(f"{n},IT\n" for n in ids))
    header = "\N{BYTE ORDER MARK}CALLS_MADE,channel,id,id\n"
    (tmp_path / "c.csv").write_text(
        header + "".join(f"5,x,{n},0\n" for n in ids), "utf-8"
    )
    expected = [row for n in ids for row in ((n, "IT", None, None), (n, None, 5, None))]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(read_by_name(spark, str(tmp_path), schemas.CALLS), expected)


def test_report_is_written_as_standard_csv(spark, tmp_path):
    rows = [(2, ' say "hi", Zoë\\', 13444401.05), (1, "", None), (3, None, 0.5)]
    report_df = make_df(spark, rows, "id int, note string, amount double")
    write_single_csv(report_df, str(tmp_path / "out"), "report.csv", ["id"])
    content = (tmp_path / "out" / "report.csv").read_bytes().decode("utf-8")
    assert (
        content == 'id,note,amount\n1,,\n2," say ""hi"", Zoë\\",13444401.05\n3,,0.5\n'
    )


def test_empty_report_includes_header(spark, tmp_path):
    write_single_csv(
        make_df(spark, [], "id int, note string"), str(tmp_path / "out"), "report.csv"
    )
    assert read_csv_records(tmp_path / "out") == [["id", "note"]]


@pytest.mark.parametrize("store_joins_files", [True, False])
def test_large_report_overwrites_small_report_as_single_sorted_file(
    spark, as_if_large, tmp_path, monkeypatch, long_report, store_joins_files
):
    if not store_joins_files:
        monkeypatch.setattr(Draft, "can_join", lambda draft: False)
    output_dir = tmp_path / "out"
    write_single_csv(long_report.limit(1), str(output_dir), "report.csv")
    write_single_csv(long_report, str(output_dir), "report.csv", [F.desc("id")])

    records = [[str(i), 'two\n"lines"'] for i in range(399, 29, -1)]
    assert read_csv_records(output_dir) == [["id", "note"], *records]
    assert_same_rows(
        read_csv(spark, str(output_dir), long_report.schema), long_report.collect()
    )
    assert list(tmp_path.iterdir()) == [output_dir]


def test_part_files_on_mounted_disk_are_concatenated_in_parallel(spark, tmp_path):
    contents = {str(i): f"é{i}\n" * (i % 4) for i in range(20, 0, -1)}
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    with Draft(spark, f"{tmp_path}/a b%20c") as draft:
        for name, text in contents.items():
            draft.write(name, text)
        sc.setJobGroup("joining", "")
        draft.join(list(contents), "whole")
        sc.setLocalProperty("spark.jobGroup.id", None)
        draft.publish("whole", "joined")
    assert (tmp_path / "a b%20c" / "joined").read_text("utf-8") == "".join(
        contents.values()
    )
    (job_id,) = tracker.getJobIdsForGroup("joining")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == min(15, sc.defaultParallelism)


def test_large_report_is_written_in_parallel(tmp_path, monkeypatch, long_report):
    concatenated_parts, original_join = [], Draft.join

    def spy_join(draft, parts, name):
        concatenated_parts.extend(parts)
        original_join(draft, parts, name)

    monkeypatch.setattr(Draft, "join", spy_join)
    write_single_csv(long_report, str(tmp_path / "out"), "report.csv")
    assert len(concatenated_parts) > SINGLE_WRITER_PARTITIONS
    assert len(read_csv_records(tmp_path / "out")) == 1 + 370


@pytest.mark.parametrize("partitions", [2, SINGLE_WRITER_PARTITIONS])
def test_small_unsorted_report_is_written_with_one_task_per_partition(
    spark, tmp_path, monkeypatch, partitions
):
    part_counts, original_publish = [], Draft.publish

    def spy_publish(draft, name, final_name):
        part_counts.append(sum(entry.startswith("part-") for entry in draft.names()))
        original_publish(draft, name, final_name)

    monkeypatch.setattr(Draft, "publish", spy_publish)
    report_df = spark.range(0, 64, 1, partitions).withColumn(
        'a "note", if any', F.lit("two\nlines")
    )
    write_single_csv(report_df, str(tmp_path / "joined"), "report.csv")
    monkeypatch.setattr(Draft, "can_join", lambda draft: False)
    write_single_csv(report_df, str(tmp_path / "streamed"), "report.csv")

    assert part_counts == [partitions, 1]
    expected = [report_df.columns, *([str(i), "two\nlines"] for i in range(64))]
    assert read_csv_records(tmp_path / "joined") == expected
    assert sorted(read_csv_records(tmp_path / "streamed")) == sorted(expected)
