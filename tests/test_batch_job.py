"""End-to-end tests for the batch job and CLI. All personal data is synthetic."""

import pytest

from dialbook import cli
from dialbook.plans.reports import delivery, sales_data_job
from dialbook.plans.reports.job import ALL_REPORTS, MAIN_REPORTS, write_reports, extract
from dialbook.sources.files import Draft
from tests.helpers import assert_same_rows, read_csv_records

FILES = {
    "calls.csv": "id,area,calls_made,calls_successful\n1,IT,10,9\n2,Marketing,10,5\n",
    "personal.csv": 'id,name,address,sales_amount\n1,An,,20.5\n2,Bo,"Kade 8, 1234 AB, Dorp",7\n',
    "sales.csv": "quantity,caller_id,country,product_sold\n3,1,Netherlands,Pens\n",
}


@pytest.fixture
def paths(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in FILES]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Prevent CLI commands from applying their settings to the shared test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_cli_writes_every_report_and_logs_every_stage(paths, tmp_path):
    output_dir = tmp_path / "out"
    log_file = tmp_path / "job.log"
    assert (
        cli.sales_data([*paths, str(output_dir), "--all", "--log-file", str(log_file)])
        == 0
    )

    reports = {
        folder.name: read_csv_records(folder)[1:] for folder in output_dir.iterdir()
    }
    (recommendation,) = reports.pop("bonus_recommendation")
    assert recommendation[:4] == ["IT", "1", "1", "An"] and recommendation[
        -1
    ].startswith("Deserves the bonus")
    assert reports == {
        "it_data": [["1", "IT", "10", "9", "An", "", "20.5"]],
        "marketing_address_info": [["Kade 8Dorp", "1234 AB"]],
        "department_breakdown": [
            ["IT", "20.5", "9.0", "10.0", "90.0%"],
            ["Marketing", "7.0", "5.0", "10.0", "50.0%"],
        ],
        "best_performers": [["1", "IT", "10", "9", "An", "", "20.5", "0.9", "1"]],
        "top_3": [["IT", "1", "1", "An", "0.9", "20.5"]],
        "top_3_most_sold_per_department_netherlands": [["IT", "Pens", "3", "1"]],
        "best_salesperson": [["Netherlands", "1", "An", "3"]],
        "extra_insight_one": [
            ["IT", "20.5", "9", str(20.5 / 9)],
            ["Marketing", "7.0", "5", "1.4"],
        ],
        "extra_insight_two": [["Netherlands", "Pens", "3", "1.0"]],
    }
    log_text = log_file.read_text()
    for step in [
        "check inputs",
        "extract",
        *[f"report {report.folder}" for report in ALL_REPORTS],
    ]:
        assert log_text.index(f"Start: {step}\n") < log_text.index(f"End: {step}\n")


def test_cli_passes_options_to_reports(paths, tmp_path):
    (tmp_path / "calls.csv").write_text(FILES["calls.csv"] + "1,Marketing,10,1\n")
    (tmp_path / "sales.csv").write_text(FILES["sales.csv"] + "4,2,Belgium,Ink\n")
    options = [
        "--area",
        "Marketing",
        "--limit",
        "1",
        "--threshold",
        "0.4",
        "--country",
        "Belgium",
    ]
    assert cli.sales_data([*paths, str(tmp_path), "--all", *options]) == 0

    def read_column(report, name):
        header, *records = read_csv_records(tmp_path / report.folder)
        return sorted(record[header.index(name)] for record in records)

    assert read_column(delivery.IT_DATA, "area") == ["Marketing"]
    assert read_column(delivery.TOP_PRODUCTS, "product_sold") == ["Ink"]
    for report in (
        delivery.BEST_PERFORMERS,
        delivery.BONUS_CANDIDATES,
        delivery.BONUS_ADVICE,
    ):
        assert read_column(report, "id") == ["1", "2"]
    assert "above 40%" in read_column(delivery.BONUS_ADVICE, "reason")[0]


def test_cli_logs_missing_input_and_writes_nothing(paths, tmp_path, caplog):
    missing_path = str(tmp_path / "absent.csv")
    assert cli.sales_data([*paths[:2], missing_path, str(tmp_path / "out")]) == 1
    assert any(
        missing_path in record.message
        for record in caplog.records
        if record.levelname == "ERROR"
    )
    assert not (tmp_path / "out").exists()


def test_job_reports_missing_raw_tables_before_ingestion(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="calls_csv.*personal_csv.*sales_csv"):
        sales_data_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert "Missing input" in caplog.text
    assert not any(tmp_path.iterdir())


def test_resumed_run_retries_only_failed_report(spark, paths, tmp_path, monkeypatch):
    inputs = extract(spark, *paths)
    output_dir = tmp_path / "out"
    original_publish = Draft.publish
    (output_dir / "best_performers").mkdir(parents=True)
    (output_dir / "best_performers" / "best_performers.csv").write_text("last week\n")

    def fail_for_one_report(draft, name, final_name):
        if final_name == "best_performers.csv":
            raise OSError("storage went away")
        original_publish(draft, name, final_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Draft, "publish", fail_for_one_report)
        # Simulate a killed process, which cannot clean up its staging directories.
        patch.setattr(Draft, "__exit__", lambda draft, *exc_info: None)
        write_reports(inputs, str(output_dir), run_id="monday")
    assert list(output_dir.glob("_draft-*/part-*"))
    assert read_csv_records(output_dir / "best_performers") == [["last week"]]

    assert list(write_reports(inputs, str(output_dir), run_id="monday")) == [
        delivery.BEST_PERFORMERS
    ]
    assert [
        len(read_csv_records(output_dir / report.folder)) for report in MAIN_REPORTS
    ] == [2, 2, 3, 2]
    assert not write_reports(inputs, str(output_dir), run_id="monday")
    assert (
        tuple(write_reports(inputs, str(output_dir), run_id="tuesday")) == MAIN_REPORTS
    )


@pytest.mark.parametrize(
    "job, options, tables",
    [
        ("id_coverage", [], ["results/id_coverage"]),
        ("employee_table", [], ["employees"]),
        ("employee_table", ["--store-result"], ["employees", "results/employee_table"]),
    ],
)
def test_result_is_written_once_unless_store_result_is_set(
    odd_dir, tmp_path, job, options, tables
):
    assert cli.run_job([job, odd_dir, str(tmp_path), *options]) == 0
    assert sorted(tmp_path.rglob("_SUCCESS")) == [
        tmp_path / table / "_SUCCESS" for table in tables
    ]


def test_cli_passes_numeric_and_string_parameters(odd_dir, tmp_path):
    options = ["--set", "area=Marketing", "--set", "limit=2"]
    assert cli.run_job(["it_data", odd_dir, str(tmp_path), *options]) == 0
    assert [record[1] for record in read_csv_records(tmp_path / "it_data")[1:]] == [
        "Marketing"
    ] * 2


def test_cli_passes_list_and_dict_parameters(spark, odd_dir, tmp_path):
    options = [
        "--set",
        'countries=["NL", "France"]',
        "--set",
        'renaming={"country": "land"}',
    ]
    assert (
        cli.run_job(["renamed_country_extract", odd_dir, str(tmp_path), *options]) == 0
    )
    output_df = spark.read.parquet(
        str(tmp_path / "results" / "renamed_country_extract")
    )
    assert_same_rows(output_df.select("land").distinct(), [("NL",), ("France",)])


@pytest.mark.parametrize("setting", ["colour=red", "limit=many", "limit"])
def test_cli_rejects_invalid_parameter_before_running_job(tmp_path, setting):
    with pytest.raises(SystemExit, match="2"):
        cli.run_job(["it_data", str(tmp_path), str(tmp_path), "--set", setting])


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.run_job(["--help"])
    assert (
        "it_data [area] [limit]\n      Deliver the 100 IT employees"
        in capsys.readouterr().out
    )
