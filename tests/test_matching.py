"""Tests for golden records and sales territories. All company names are synthetic."""

from collections import Counter, defaultdict

import pytest

from dialbook.plans.matching import company_golden_records, sales_territories
from dialbook.plans.matching.callers import territories
from dialbook.sources.tables import read_table
from tests.helpers import run_duckdb_query, collect_sorted, write_tables

# Canonical company name -> list of (spelling, country, number of sales).
COMPANIES = {
    "Proefbedrijf Crèmerie B.V.": [
        ("Proefbedrijf Crèmerie B.V.", "Belgium", 20),
        ("PROEFBEDRIJF CREMERIE BV ", "belgium", 3),
        ("Proefbedrijf Crèmerie B.V. " + "(buying office) " * 90, None, 1),
        ("Proefbedrjf Crèmerie B.V.", "Belgium", 2),
        ("Proefbedrjf Crèmerje B.V.", None, 1),
        ("Proefbedrijf Crèmerie B..", "Belgium ", 1),
    ],
    "Proefbedrijf Crèmerie N.V.": [("Proefbedrijf Crèmerie N.V.", "Belgium", 1)],
    "Proefbedrijk Crèmerie B.V.": [("Proefbedrijk Crèmerie B.V.", "Spain", 1)],
    "Testfirma Aa": [("Testfirma Aa", "France", 12), ("Testfirma A", "France", 1)],
    "Testfirma Ab": [("Testfirma Ab", "France", 9)],
    "Filiaal 12": [("Filiaal 12", "France", 9)],
    "Filiaal 13": [("Filiaal 13", "France", 1)],
    "Abc": [("Abc", "France", 9)],
    "Abd": [("Abd", "France", 1)],
    None: [(None, "France", 2), ("", None, 1), (" ., ", None, 1)],
}


def test_golden_records_merge_spelling_variants_but_not_similar_companies(
    spark, tmp_path
):
    sales = [
        (None, 1, spelling, None, None, country, None, 1)
        for spellings in COMPANIES.values()
        for spelling, country, count in spellings
        for _ in range(count)
    ]
    data_dir = write_tables(tmp_path / "data", employee_sales=sales)
    spelling_counts = defaultdict(Counter)
    for sale in company_golden_records(spark, data_dir, str(tmp_path)).collect():
        spelling_counts[sale.golden_name][sale.company] += 1
    assert spelling_counts == {
        name: {spelling: count for spelling, _, count in spellings}
        for name, spellings in COMPANIES.items()
    }

    golden_records = collect_sorted(
        spark.read.parquet(str(tmp_path / "companies")).drop("company_id")
    )
    assert len(golden_records) == len(COMPANIES) - 1
    assert ("Proefbedrijf Crèmerie B.V.", "Belgium", 6, 28) in golden_records


@pytest.mark.parametrize(
    "tables, least_modularity", [("supplied_dir", 0.75), ("odd_dir", 0.0)]
)
def test_territories_cover_all_members_and_meet_minimum_modularity(
    request, spark, tables, least_modularity
):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT caller_id::VARCHAR, company FROM employee_sales"
    sales = [
        sale
        for sale in collect_sorted(run_duckdb_query(data_dir, sql))
        if None not in sale
    ]
    sales_per_member = Counter(
        member for sale in sales for member in zip(("caller", "company"), sale)
    )
    result = collect_sorted(sales_territories(spark, data_dir))
    assert [(row[:2], row[2]) for row in result] == sorted(sales_per_member.items())

    labels = {row[:2]: row[3] for row in result}
    label_pairs = [
        (labels["caller", caller], labels["company", company])
        for caller, company in sales
    ]
    caller_degrees, company_degrees = (Counter(side) for side in zip(*label_pairs))
    expected_internal = sum(
        caller_degrees[label] * company_degrees[label] for label in caller_degrees
    ) / len(label_pairs)
    assert (sum(a == b for a, b in label_pairs) - expected_internal) / len(
        label_pairs
    ) >= least_modularity


def test_territories_are_independent_of_row_order(spark, odd_dir):
    sales_df = read_table(spark, odd_dir, "employee_sales")
    assert collect_sorted(territories(sales_df)) == collect_sorted(
        territories(sales_df.repartition(5, "age"))
    )
