"""Estimates from mergeable sketches: tasks shuffle one bounded sketch per group, not raw rows."""

from dialbook.plans.estimates.amounts import approx_sales_quantiles
from dialbook.plans.estimates.customers import (
    approx_customer_reach,
    approx_frequent_companies,
    approx_rolling_companies,
)

__all__ = [
    "approx_customer_reach",
    "approx_frequent_companies",
    "approx_rolling_companies",
    "approx_sales_quantiles",
]
