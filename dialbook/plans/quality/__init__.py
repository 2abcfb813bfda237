"""Detect and quarantine invalid data in the typed tables and feeds."""

from dialbook.plans.quality.clean_breakdown import clean_department_breakdown
from dialbook.plans.quality.coverage import id_coverage
from dialbook.plans.quality.feeds import feed_delays, overlapping_shifts
from dialbook.plans.quality.profile import column_profile
from dialbook.plans.quality.repeated_sales import dedupe_sales
from dialbook.plans.quality.validation import validate_employees
from dialbook.plans.quality.variants import spelling_variants

__all__ = [
    "clean_department_breakdown",
    "column_profile",
    "dedupe_sales",
    "feed_delays",
    "id_coverage",
    "overlapping_shifts",
    "spelling_variants",
    "validate_employees",
]
