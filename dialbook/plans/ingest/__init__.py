"""Ingestion and export: validate and load raw files, and store or export joined datasets."""

from dialbook.plans.ingest.audit import csv_header_audit
from dialbook.plans.ingest.extracts import (
    employee_csv_export,
    employee_table,
    renamed_country_extract,
    sales_with_employees,
)
from dialbook.plans.ingest.loads import (
    load_calls_csv,
    load_personal_csv,
    load_sales_csv,
)
from dialbook.plans.ingest.quarantine import csv_quarantine

__all__ = [
    "csv_header_audit",
    "csv_quarantine",
    "employee_csv_export",
    "employee_table",
    "load_calls_csv",
    "load_personal_csv",
    "load_sales_csv",
    "renamed_country_extract",
    "sales_with_employees",
]
