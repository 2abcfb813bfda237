"""Models fitted without sampling, using Spark to aggregate training statistics and score rows."""

from dialbook.plans.models.areas import predict_missing_area
from dialbook.plans.models.forecast import daily_sales_forecast
from dialbook.plans.models.propensity import repeat_purchase_propensity
from dialbook.plans.models.ratings import adjusted_seller_ratings
from dialbook.plans.models.recommendations import product_recommendations
from dialbook.plans.models.segments import employee_segments

__all__ = [
    "adjusted_seller_ratings",
    "daily_sales_forecast",
    "employee_segments",
    "predict_missing_area",
    "product_recommendations",
    "repeat_purchase_propensity",
]
