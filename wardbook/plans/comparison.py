"""Reports for the comparison page: revenue compared with the prior year.

Windows run over a department's daily or monthly aggregates, so partition size is bounded by the date range,
regardless of the number of bill lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import decode, ratio
from wardbook.functions.dates import month_start, year_start
from wardbook.functions.money import cast_to_total, total
from wardbook.plans import facts
from wardbook.sources.hospital import Source, open_hospital


def revenue_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each department's monthly and yearly net revenue with the same period of the prior year.

    If that period had no revenue lines, the comparison columns are null; there is no fallback to another period.
    """
    monthly_df = (
        facts.get_revenue_lines(open_hospital(spark, source))
        .groupBy("section_id", month_start("billing_date").alias("month"))
        .agg(total("net_amount").alias("net"))
    )
    periods_df = (
        monthly_df.withColumn("year", year_start("month"))
        .unpivot(["section_id", "net"], ["month", "year"], "grain", "period_start")
        .groupBy("grain", "period_start", "section_id")
        .agg(total("net").alias("net"))
    )
    same_period_window = Window.partitionBy(
        "grain", "section_id", F.month("period_start")
    )
    prior_year_window = same_period_window.orderBy(F.year("period_start")).rangeBetween(
        -1, -1
    )
    variance = cast_to_total(F.col("net") - F.col("prior_net"))
    return periods_df.withColumn(
        "prior_net", F.max("net").over(prior_year_window)
    ).withColumns(
        {
            "variance": variance,
            "variance_ratio": ratio(variance, "prior_net"),
            "direction": decode(F.signum(variance), {1: "up", -1: "down", 0: "flat"}),
        }
    )


def revenue_year_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each department's year-to-date net revenue with the same date of the prior year.

    February 29 is compared with February 28.
    """

    def build_as_of_struct(as_of_date: Column, is_prior: bool) -> Column:
        return F.struct(as_of_date.alias("read_on"), F.lit(is_prior).alias("prior"))

    daily_df = (
        facts.get_revenue_lines(open_hospital(spark, source))
        .groupBy("section_id", "billing_date")
        .agg(total("net_amount").alias("net"))
    )
    # Evaluate the running total twice per day: as of that date and as of a year earlier, which may have no row.
    as_of_dates = F.array(
        build_as_of_struct(F.col("billing_date"), False),
        build_as_of_struct(F.add_months("billing_date", -12), True),
    )
    is_prior = F.col("prior")
    ytd_window = Window.partitionBy("section_id", F.year("read_on")).orderBy("read_on")
    return (
        daily_df.select("*", F.inline(as_of_dates))
        .withColumn("running", F.sum(F.when(~is_prior, F.col("net"))).over(ytd_window))
        .groupBy("section_id", "billing_date", "net")
        .agg(
            total("running", ~is_prior).alias("ytd_net"),
            total("running", is_prior).alias("prior_ytd_net"),
        )
        .withColumn(
            "variance", cast_to_total(F.col("ytd_net") - F.col("prior_ytd_net"))
        )
    )
