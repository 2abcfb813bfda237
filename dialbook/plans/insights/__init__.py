"""Exact analytics on staff, products, accounts and trends over time."""

from dialbook.plans.insights.accounts import (
    account_owners,
    company_abc_classes,
    company_retention,
)
from dialbook.plans.insights.baskets import frequent_product_sets, product_pair_affinity
from dialbook.plans.insights.mailing import mailing_addresses, postal_region_breakdown
from dialbook.plans.insights.products import (
    age_band_top_products,
    product_country_pivot,
    quantity_outliers,
    sales_cube,
)
from dialbook.plans.insights.staff import (
    employee_scorecard,
    employee_success_ratio,
    sales_amount_distribution,
    sales_leaderboard,
)
from dialbook.plans.insights.staffing import hourly_staffing, staff_turnover
from dialbook.plans.insights.trends import (
    sales_by_area_at_sale_time,
    weekly_success_trend,
)

__all__ = [
    "account_owners",
    "age_band_top_products",
    "company_abc_classes",
    "company_retention",
    "employee_scorecard",
    "employee_success_ratio",
    "frequent_product_sets",
    "hourly_staffing",
    "mailing_addresses",
    "postal_region_breakdown",
    "product_country_pivot",
    "product_pair_affinity",
    "quantity_outliers",
    "sales_amount_distribution",
    "sales_by_area_at_sale_time",
    "sales_cube",
    "sales_leaderboard",
    "staff_turnover",
    "weekly_success_trend",
]
