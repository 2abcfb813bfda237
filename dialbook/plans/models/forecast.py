"""Daily sale count forecasts per country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.dates import utc_date
from dialbook.functions.nulls import all_not_null
from dialbook.functions.numbers import total
from dialbook.sources.tables import read_table
from dialbook.workspace import materialize

FIRST_DAY = date(2025, 4, 14)

# Exponential decay factor per week. Sales are bursty, so faster decay would overreact to spikes.
WEEKLY_DECAY = 0.9
# A new country's sales are averaged over at least this many weeks.
MIN_WEEKS = 4
# The recent sale count at which country and global weekday seasonality are weighted equally.
SEASONALITY_PRIOR = 1_000


def sales_forecast(
    sales: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual sale counts per country and UTC day, starting at ``first_day``.

    The forecast is the country's smoothed weekly level times the weekday's share of weekly sales,
    both estimated from earlier sales only. Weekday shares of low-volume countries are shrunk
    towards the global shares.
    """
    day = F.col("day")
    daily_sales = materialize(
        sales.filter(all_not_null(["country", "sold_at"]))
        .groupBy("country", utc_date("sold_at").alias("day"))
        .agg(F.count_distinct("id").alias("actual"))
    )
    history = daily_sales.filter(day < first_day)
    weeks_back = F.floor((F.datediff(F.lit(first_day), day) - 1) / 7)
    weighted_sales = F.pow(WEEKLY_DECAY, weeks_back) * F.col("actual")
    by_weekday = F.array(
        [total(F.when(F.weekday(day) == i, weighted_sales)) for i in range(7)]
    )

    global_totals = history.select(by_weekday).first()[0]
    global_shares = F.lit(
        [day_total / (sum(global_totals) or 1.0) for day_total in global_totals]
    )
    num_weeks = F.greatest(F.max(weeks_back) + 1, F.lit(MIN_WEEKS))
    country_stats = history.groupBy("country").agg(
        by_weekday.alias("by_weekday"),
        F.sum(weighted_sales).alias("recent"),
        ((1 - F.pow(WEEKLY_DECAY, num_weeks)) / (1 - WEEKLY_DECAY)).alias(
            "recent_weeks"
        ),
    )

    weekday = F.weekday(day)
    recent_sales = F.col("recent")
    smoothed = F.col("by_weekday")[weekday] + global_shares[weekday] * SEASONALITY_PRIOR
    forecast = (
        recent_sales
        / F.col("recent_weeks")
        * smoothed
        / (recent_sales + SEASONALITY_PRIOR)
    )
    forecast_dates = F.lit(
        [first_day + timedelta(days=offset) for offset in range(horizon_days)]
    )
    return (
        country_stats.withColumn("day", F.explode(forecast_dates))
        .join(daily_sales, ["country", "day"], "left")
        .select(
            "country",
            day,
            forecast.alias("forecast"),
            F.zeroifnull("actual").alias("actual"),
        )
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Forecast two weeks of daily sales per country for shift planning.

    :param first_day: the first day to forecast; only earlier sales are used for training.
    """
    return sales_forecast(read_table(spark, data_dir, "sales_feed"), first_day)
