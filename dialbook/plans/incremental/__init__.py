"""Scheduled batch jobs that incrementally update stored tables from the feeds."""

from dialbook.plans.incremental.erasure import erase_departed_employees
from dialbook.plans.incremental.history import address_history, it_data_changes
from dialbook.plans.incremental.personal import personal_upsert
from dialbook.plans.incremental.sales import sales_merge
from dialbook.plans.incremental.totals import (
    call_totals_merge,
    department_breakdown_refresh,
)
from dialbook.plans.incremental.warehouse import sales_warehouse_load

__all__ = [
    "address_history",
    "call_totals_merge",
    "department_breakdown_refresh",
    "erase_departed_employees",
    "it_data_changes",
    "personal_upsert",
    "sales_merge",
    "sales_warehouse_load",
]
