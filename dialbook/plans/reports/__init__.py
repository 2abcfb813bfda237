"""Management reports and the batch job that writes them as CSV files."""

from dialbook.plans.reports.addresses import marketing_address_info
from dialbook.plans.reports.bonus import bonus_recommendation, top_3_bonus_candidates
from dialbook.plans.reports.departments import (
    department_breakdown,
    department_breakdown_readable,
    sales_per_successful_call,
)
from dialbook.plans.reports.job import (
    management_pack_job,
    resume_report_run,
    sales_data_job,
)
from dialbook.plans.reports.performers import best_performers, best_performers_loose
from dialbook.plans.reports.sales import (
    best_salesperson,
    product_share_by_country,
    top_3_most_sold_per_department_netherlands,
)
from dialbook.plans.reports.top_sellers import (
    it_data,
    it_data_text_order,
    top_100_per_area,
)

__all__ = [
    "best_performers",
    "best_performers_loose",
    "best_salesperson",
    "bonus_recommendation",
    "department_breakdown",
    "department_breakdown_readable",
    "it_data",
    "it_data_text_order",
    "management_pack_job",
    "marketing_address_info",
    "product_share_by_country",
    "resume_report_run",
    "sales_data_job",
    "sales_per_successful_call",
    "top_100_per_area",
    "top_3_bonus_candidates",
    "top_3_most_sold_per_department_netherlands",
]
