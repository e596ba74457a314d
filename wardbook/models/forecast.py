"""Forecast each department's revenue over the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import ratio
from wardbook.functions.money import total
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital

_LEVEL_WEEKS = 4
_PROFILE_WEEKS = 52


def forecast_department_revenue(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 2, 11),
    days: int = 28,
) -> DataFrame:
    """Forecast each department's daily net revenue starting at ``first_day``, and return it with the actuals.

    The forecast is the department's trailing four-week average of weekly revenue, allocated by each weekday's
    share of the last year's revenue. The short window lets the level track seasonality, but is too noisy for the
    day-of-week profile. Revenue billed on or after ``first_day`` does not leak into the forecast.
    """
    last_day = first_day + timedelta(days=days - 1)
    day = F.col("billing_date")

    def sum_trailing_net(weeks: int) -> Column:
        return F.sum(
            F.when(
                (day >= first_day - timedelta(weeks=weeks)) & (day < first_day),
                F.col("actual_net"),
            )
        )

    department_window = Window.partitionBy("section_id")
    weekday_window = Window.partitionBy("section_id", F.weekday(day))
    weekday_share = ratio(
        sum_trailing_net(_PROFILE_WEEKS).over(weekday_window),
        sum_trailing_net(_PROFILE_WEEKS).over(department_window),
    )
    forecast = (
        sum_trailing_net(_LEVEL_WEEKS).over(department_window)
        / _LEVEL_WEEKS
        * weekday_share
    )

    # Explode each department's earliest row into an extra empty row per forecast date, to fill any date gaps.
    forecast_dates = F.sequence(F.lit(first_day), F.lit(last_day))
    expanded_dates = F.when(
        day == F.col("opened"), F.array_append(forecast_dates, day)
    ).otherwise(F.array(day))
    return (
        facts.get_revenue_lines(open_hospital(spark, source))
        .filter(day <= last_day)
        .groupBy("section_id", "billing_date")
        .agg(total("net_amount").alias("net"))
        .withColumn("opened", F.min(day).over(department_window))
        .filter(F.col("opened") < first_day)
        .withColumn("listed_on", F.explode(expanded_dates))
        .groupBy("section_id", "listed_on")
        .agg(total("net", day == F.col("listed_on")).alias("actual_net"))
        .withColumnRenamed("listed_on", "billing_date")
        .withColumn("forecast_net", F.coalesce(forecast, F.lit(0.0)))
        .filter(day >= first_day)
    )
