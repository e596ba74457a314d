"""Anomaly detection on daily cashier activity, using each cashier's other days as the baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.columns import first_match
from wardbook.functions.dates import to_day
from wardbook.functions.money import total
from wardbook.plans.lookups import with_cashier
from wardbook.sources.hospital import Source, open_hospital

# The normal CDF at one standard deviation above the mean.
_ONE_SIGMA_QUANTILE = 0.8413
# Assume takings vary by at least about 25%, so that a few similar days don't turn all others into outliers.
_MIN_LOG_STDDEV = 0.25


def flag_unusual_cashier_days(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Rank cashier days (``priority``) by how far takings, refunds or voided receipts deviate from the baseline.

    Takings score high on a high total or on unusually large or small receipts; low volume alone is not flagged.
    Refunds, including negative payments, are scored on count and size, and voided receipts on count. Each signal
    is measured in standard deviations from a baseline that the day itself cannot skew. The largest signal gives
    the day's ``score`` and ``reason``. Transactions with an unknown cashier are scored as one group.
    """
    hospital = open_hospital(spark, source)
    return _rank_cashier_days(
        with_cashier(hospital.statement_transactions, hospital), threshold
    )


def flag_unusual_counter_days(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Apply the ``flag_unusual_cashier_days`` ranking to the journal of counter sales, which have no statement."""
    return _rank_cashier_days(open_hospital(spark, source).counter_sales, threshold)


def _rank_cashier_days(transactions: DataFrame, threshold: float) -> DataFrame:
    signals = {
        "takings": F.greatest(
            _score_daily_total(), F.abs(_score_transaction_size("taken")), F.lit(0.0)
        ),
        "refunds": F.greatest(
            _score_transaction_share("refunds"), _score_transaction_size("paid_out")
        ),
        "voided": _score_transaction_share("voided"),
    }
    scores = {f"{name}_score": F.round(signal, 6) for name, signal in signals.items()}
    score = F.col("score")
    # The unpartitioned window sorts only one row per cashier and day, regardless of transaction volume.
    return (
        _aggregate_cashier_days(transactions)
        .withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumns(
            {
                "reason": first_match(
                    (F.col(f"{name}_score") == score, name) for name in signals
                ),
                "unusual": score >= threshold,
                "priority": F.row_number().over(
                    Window.orderBy(score.desc(), "date_key", "staff_id")
                ),
            }
        )
        .drop("taken", "paid_out")
    )


def _aggregate_cashier_days(transactions: DataFrame) -> DataFrame:
    receipt_amount = F.when(rules.is_receipt(), rules.signed_amount())

    def log_moments(amount: Column) -> Column:
        log_amount = F.when(amount > 0, F.log1p(amount))
        return F.struct(
            F.count(log_amount).alias("n"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount * log_amount).alias("squares"),
        )

    return transactions.groupBy(
        "staff_id", to_day("created_date").alias("date_key")
    ).agg(
        F.count("*").alias("transactions"),
        total(receipt_amount, receipt_amount > 0).alias("takings"),
        F.count_if(receipt_amount < 0).alias("refunds"),
        total(-receipt_amount, receipt_amount < 0).alias("refunded"),
        F.count_if(~rules.is_valid_posting()).alias("voided"),
        log_moments(receipt_amount).alias("taken"),
        log_moments(-receipt_amount).alias("paid_out"),
    )


def _over_cashier_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("staff_id"))


def _sum_over_other_days(col_name: str) -> Column:
    return _over_cashier_window(F.sum(col_name)) - F.col(col_name)


def _score_daily_total() -> Column:
    """Return a robust z-score of the day's log takings against the cashier's median; null without takings."""
    log_takings = F.when(F.col("takings") > 0, F.log1p("takings"))
    median, upper_quantile = (
        _over_cashier_window(F.percentile(log_takings, q))
        for q in (0.5, _ONE_SIGMA_QUANTILE)
    )
    return (log_takings - median) / F.greatest(
        upper_quantile - median, F.lit(_MIN_LOG_STDDEV)
    )


def _score_transaction_size(moments_col: str) -> Column:
    """Return how many standard errors the day's mean log amount is above other days'; null without amounts."""
    count, log_sum, sum_squares = (
        _sum_over_other_days(f"{moments_col}.{field}")
        for field in ("n", "sum", "squares")
    )
    baseline_mean = F.try_divide(log_sum, count)
    # Add a pseudo-observation with a deviation of 1 to regularize the variance for small samples.
    variance = F.try_divide(sum_squares - log_sum * baseline_mean + 1, count)
    day_moments = F.col(moments_col)
    return (
        F.try_divide(day_moments["sum"], day_moments["n"]) - baseline_mean
    ) * F.sqrt(day_moments["n"] / variance)


def _score_transaction_share(count_col: str) -> Column:
    """Return the square root of the binomial deviance of the day's count, or 0 if it is no higher than expected."""
    events = F.col(count_col)
    trials = F.col("transactions")
    baseline_rate = (_sum_over_other_days(count_col) + 0.5) / (
        _sum_over_other_days("transactions") + 1
    )

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    deviance = 2 * (
        deviance_term(events, trials * baseline_rate)
        + deviance_term(trials - events, trials * (1 - baseline_rate))
    )
    return F.when(
        events > trials * baseline_rate, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)
