"""Repeat purchase propensity model for companies."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.dates import utc_date
from dialbook.functions.nulls import all_not_null
from dialbook.sources.tables import read_table
from dialbook.workspace import materialize

CUTOFF_DATE = date(2025, 3, 31)
HORIZON_DAYS = 28

_FEATURES = ("pace", "silence")
# A small ridge penalty keeps the coefficients finite when there is little or no training data.
_PENALTY, _NEWTON_STEPS = 0.5, 25


def purchase_propensity(
    sales: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate the repeat purchase probability of each company with a sale before ``cutoff`` (UTC).

    A logistic regression is trained on features from one horizon earlier, so all training labels
    predate the cutoff. The returned ``bought_again`` is the actual outcome in the horizon starting
    at the cutoff, and is never used for training.
    """
    daily_sales = materialize(
        sales.filter(all_not_null(["company", "sold_at"]))
        .groupBy("company", utc_date("sold_at").alias("day"))
        .agg(F.count_distinct("id").alias("sales"))
    )
    training = _build_company_features(
        daily_sales, cutoff - timedelta(days=horizon_days), horizon_days
    )
    intercept, *coefs = _fit_logistic(training)
    log_odds = intercept + sum(
        F.col(name) * coef for name, coef in zip(_FEATURES, coefs)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    features = _build_company_features(daily_sales, cutoff, horizon_days)
    return features.select("company", "earlier_sales", probability, "bought_again")


def _build_company_features(
    daily_sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build company features from sales before ``cutoff``, and the label from the next horizon.

    ``pace`` is the log-scaled number of purchase days per horizon. It is normalized using the
    purchase days of all companies, so a longer history doesn't inflate it. ``silence`` is the time
    since the last sale, in horizons. Both are discretized to at most a few hundred values.
    """
    age = F.datediff(F.lit(cutoff), "day")
    recent_share = F.try_divide(
        F.count_if(age.between(1, horizon_days)), F.count_if(age > 0)
    )
    horizon_scale = daily_sales.select(recent_share).first()[0] or 0.0
    recency_days = F.least(F.min(F.when(age > 0, age)), F.lit(3 * horizon_days))
    return (
        daily_sales.groupBy("company")
        .agg(
            F.sum(F.when(age > 0, F.col("sales"))).alias("earlier_sales"),
            F.round(F.log1p(F.count_if(age > 0) * horizon_scale), 2).alias("pace"),
            F.round(recency_days / horizon_days, 2).alias("silence"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter("earlier_sales > 0")
    )


def _fit_logistic(training: DataFrame) -> list[float]:
    """Fit the intercept and coefficients by Newton's method on grouped feature and label counts.

    This takes a single pass over the data, whereas Spark's estimator takes one per iteration. The
    integer counts also make the fit independent of partitioning.
    """
    grouped = training.groupBy(*_FEATURES, "bought_again").count().collect()
    grouped = np.array(sorted(grouped), dtype=float).reshape(-1, len(_FEATURES) + 2)
    features = np.column_stack([np.ones(len(grouped)), grouped[:, :-2]])
    labels, counts = grouped[:, -2], grouped[:, -1]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (labels - fitted)) - _PENALTY * weights
        hessian = (features.T * counts * fitted * (1 - fitted)) @ features
        weights += np.linalg.solve(hessian + _PENALTY * np.eye(len(weights)), gradient)
    return weights.tolist()


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Score each company's probability of buying in the next four weeks, to prioritize calls.

    :param cutoff: the as-of date for scoring; only earlier sales are used for training.
    """
    return purchase_propensity(read_table(spark, data_dir, "sales_feed"), cutoff)
