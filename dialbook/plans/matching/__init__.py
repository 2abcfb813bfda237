"""Entity resolution and matching for people, households, companies and customer portfolios."""

from dialbook.plans.matching.call_lists import call_list_assignment
from dialbook.plans.matching.callers import sales_territories, similar_callers
from dialbook.plans.matching.companies import (
    company_golden_records,
    company_spelling_pairs,
)
from dialbook.plans.matching.people import duplicate_employees, shared_address_groups

__all__ = [
    "call_list_assignment",
    "company_golden_records",
    "company_spelling_pairs",
    "duplicate_employees",
    "sales_territories",
    "shared_address_groups",
    "similar_callers",
]
