"""Build report pages for a date range using only the stored snapshot.

A page is a set of *breakdowns*, each grouped by one dimension column. ``member`` holds the dimension value as a string.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.functions.columns import sum_counts, first_match, ratio
from wardbook.functions.dates import subtract_one_year
from wardbook.functions.measures import admission_measures, appointment_measures
from wardbook.functions.money import cast_to_total, total
from wardbook.operators.relational import union_all
from wardbook.operators.skew import lookup
from wardbook.plans import views
from wardbook.refresh.snapshot import read_period, ensure_snapshot_tables
from wardbook.sources.hospital import Source
from wardbook.sources.schemas import BEDS
from wardbook.sources.store import Target, StoreVersion, open_store

FIRST_DAY = date(2023, 11, 15)
LAST_DAY = date(2024, 2, 14)

_TOTAL = "total"
_KEY_COLUMNS = ["page", "breakdown", "member"]


def serve_finance_pages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the revenue, comparison and collections pages for a period.

    The source is read only if the snapshot does not exist.
    """
    required_tables = [
        views.REVENUE,
        views.TO_COLLECT,
        views.COLLECTIONS,
        views.ONE_CASHIER,
    ]
    return finance_pages(
        ensure_snapshot_tables(
            open_store(spark, target, "snapshot"), source, required_tables
        ),
        first_day,
        last_day,
    )


def serve_operations_pages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    today: date = TODAY,
) -> DataFrame:
    """Return the visits, admissions, appointments and patients pages for a period.

    ``source`` and ``today`` are used only if the snapshot does not exist.
    """
    required_tables = [
        views.VISITS,
        views.ADMISSIONS,
        views.APPOINTMENTS,
        views.PATIENTS,
        BEDS.name,
    ]
    snapshot = ensure_snapshot_tables(
        open_store(spark, target, "snapshot"), source, required_tables, today
    )
    return operations_pages(snapshot, first_day, last_day)


def finance_pages(snapshot: StoreVersion, first_day: date, last_day: date) -> DataFrame:
    """Aggregate net revenue and cash collected from ``first_day`` to ``last_day``, in total and by dimension.

    ``prior_amount`` covers the same dates one year earlier, and is null if there are no rows for them. ``balance`` is
    the period's patient charges minus collections. Only the month partitions of the two periods are read.
    """

    def build_page(
        page_name: str,
        view_name: str,
        breakdowns: Sequence[str],
        amount: Column,
        **extra_measures: Column
    ) -> DataFrame:
        current_df = read_period(snapshot, view_name, first_day, last_day)
        prior_df = read_period(
            snapshot,
            view_name,
            subtract_one_year(first_day),
            subtract_one_year(last_day),
        )
        measures = {"row_count": F.lit(1), "amount": amount, **extra_measures}
        dimensions = [column for column in breakdowns if column != _TOTAL]
        period_dfs = [
            current_df.withColumns(measures).select(*dimensions, *measures),
            prior_df.select(*dimensions, amount.alias("prior_amount")),
        ]
        aggregations = (
            F.sum(measure).alias(measure) for measure in [*measures, "prior_amount"]
        )
        return _aggregate_breakdowns(
            union_all(period_dfs), page_name, breakdowns, *aggregations
        )

    revenue_breakdowns = [_TOTAL, "revenue_type", "section_id", "staff_id", "payer_id"]
    price_measures = {"gross": F.col("gross_amount"), "discount": F.col("discount_amt")}
    to_collect = read_period(snapshot, views.TO_COLLECT, first_day, last_day)
    total_charged = to_collect.agg(total("total_to_collect").alias("charged"))
    page_dfs = [
        build_page(
            "revenue",
            views.REVENUE,
            revenue_breakdowns,
            F.col("net_amount"),
            **price_measures,
        ),
        build_page(
            "collections",
            views.COLLECTIONS,
            [_TOTAL, "fund_id", "payment_method_label"],
            rules.signed_amount(),
        ),
        build_page(
            "collections", views.ONE_CASHIER, ["staff_id"], rules.signed_amount()
        ),
        total_charged.withColumns(
            {
                "page": F.explode(F.lit(["revenue", "collections"])),
                "breakdown": F.lit(_TOTAL),
            }
        ),
    ]
    is_revenue = F.col("page") == "revenue"
    is_total = F.col("breakdown") == _TOTAL
    return (
        union_all(page_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            sum_counts("row_count").alias("row_count"),
            total("amount").alias("amount"),
            *(
                F.when(is_revenue, total(measure)).alias(measure)
                for measure in price_measures
            ),
            cast_to_total(F.sum("prior_amount")).alias("prior_amount"),
            F.when(
                is_total & ~is_revenue,
                cast_to_total(total("charged") - total("amount")),
            ).alias("balance"),
        )
        .filter(is_total | (F.col("row_count") > 0))
    )


def operations_pages(
    snapshot: StoreVersion, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate activity from ``first_day`` to ``last_day`` by dimension, with one ``measure`` per page.

    The measures are the share of new visits, the average length of stay, the no-show rate and the share of the period's
    patients. Earlier month partitions are read only to identify returning patients.
    """

    def read_view(view_name: str) -> DataFrame:
        return read_period(snapshot, view_name, first_day, last_day)

    row_count = F.count("*").alias("row_count")
    bookings = _aggregate_breakdowns(
        read_view(views.APPOINTMENTS),
        "appointments",
        ["resource_id"],
        *appointment_measures(),
    )
    patient_breakdowns = ["age_group", "gender", "nationality_label", "source_label"]
    patients = _aggregate_breakdowns(
        read_view(views.PATIENTS), "patients", patient_breakdowns, row_count
    )
    earlier_visits = read_period(
        snapshot, views.VISITS, None, first_day - timedelta(days=1)
    )
    page_dfs = [
        _build_visits_page(read_view(views.VISITS), earlier_visits),
        _build_admissions_page(read_view(views.ADMISSIONS), snapshot.read(BEDS.name)),
        bookings.withColumnsRenamed(
            {"bookings": "row_count", "no_show_rate": "measure"}
        ),
        patients.withColumn(
            "measure",
            ratio(
                "row_count", F.sum("row_count").over(Window.partitionBy("breakdown"))
            ),
        ),
    ]
    return union_all(
        page.select(*_KEY_COLUMNS, "row_count", "measure") for page in page_dfs
    )


def _build_visits_page(visits: DataFrame, earlier_visits: DataFrame) -> DataFrame:
    dimensions = ["section_id", "doctor_id"]
    first_visits = visits.groupBy("patient_id").agg(
        F.min(F.struct("date_key", "id", *dimensions)).alias("first")
    )
    new_visits = first_visits.join(
        earlier_visits.select("patient_id").distinct(), "patient_id", "left_anti"
    ).select("first.*")
    combined_df = union_all(
        [
            visits.select(*dimensions, "id"),
            new_visits.select(*dimensions, F.col("id").alias("new_id")),
        ]
    )
    new_visit_share = ratio(F.count("new_id"), F.count("id"))
    return _aggregate_breakdowns(
        combined_df,
        "visits",
        dimensions,
        F.count("id").alias("row_count"),
        new_visit_share.alias("measure"),
    )


def _build_admissions_page(admissions: DataFrame, beds: DataFrame) -> DataFrame:
    with_bed_class = lookup(
        admissions, beds.select(F.col("id").alias("bed_id"), "class_id"), ["bed_id"]
    )
    page = _aggregate_breakdowns(
        with_bed_class,
        "admissions",
        ["class_id"],
        F.count("*").alias("row_count"),
        *admission_measures(),
    )
    return page.withColumnRenamed("average_stay", "measure")


def _aggregate_breakdowns(
    df: DataFrame, page_name: str, breakdowns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate all breakdowns in a single pass using grouping sets."""
    dimensions = [column for column in breakdowns if column != _TOTAL]
    breakdown = first_match(
        ((F.grouping(column) == 0, column) for column in dimensions), _TOTAL
    ).alias("breakdown")
    grouped = df.groupingSets(
        [[] if column == _TOTAL else [column] for column in breakdowns], *dimensions
    )
    member = F.coalesce(*(F.col(column).cast("string") for column in dimensions))
    return (
        grouped.agg(breakdown, *aggregations)
        .withColumns({"page": F.lit(page_name), "member": member})
        .drop(*dimensions)
    )
