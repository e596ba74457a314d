"""Reports for the revenue page: revenue by type, department, doctor, payer and service.

Names are joined after aggregation. Windows run only over aggregated rows, such as one row per department or doctor.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import CodeGroup
from wardbook.functions.columns import decode, ratio
from wardbook.functions.dates import month_start
from wardbook.functions.measures import revenue_measures, revenue_split_measures
from wardbook.functions.money import round_to_cents, total
from wardbook.operators.relational import top_n_per_group
from wardbook.plans import facts
from wardbook.plans.lookups import get_code_list, with_staff_name, with_title
from wardbook.sources.hospital import Source, open_hospital

_MEASURES = ("line_count", "gross", "discount", "net")


def revenue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross, discount and net revenue per billing month and revenue type (cash, credit or copayment)."""
    revenue_df = facts.sum_typed_revenue_per_statement(open_hospital(spark, source))
    return revenue_df.groupBy(
        month_start("billing_date").alias("month"), "revenue_type"
    ).agg(*revenue_measures("line_count"))


def revenue_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cash, credit and copayment shares of net revenue as separate columns, per month and patient type."""
    revenue_df = facts.sum_typed_revenue_per_statement(open_hospital(spark, source))
    patient_type = rules.revenue_patient_type().alias("patient_type_label")
    return revenue_df.groupBy(
        month_start("billing_date").alias("month"), patient_type
    ).agg(*revenue_split_measures())


def revenue_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by the department that provided the service, with its average line amount and share of the total."""
    hospital = open_hospital(spark, source)
    titles_df = get_code_list(hospital, CodeGroup.SECTION).select(
        F.col("id").alias("section_id"), "title", "foreign_title"
    )
    department_totals_df = (
        facts.get_revenue_lines(hospital).groupBy("section_id").agg(*revenue_measures())
    )
    return department_totals_df.join(titles_df, "section_id", "left").select(
        *titles_df.columns,
        *_MEASURES,
        round_to_cents(F.col("net") / F.col("line_count")).alias("average_line"),
        ratio("net", F.sum("net").over(Window.partitionBy())).alias("net_share"),
    )


def revenue_by_doctor(spark: SparkSession, source: Source) -> DataFrame:
    """Rank doctors by net revenue, with a cumulative share that shows how concentrated revenue is."""
    hospital = open_hospital(spark, source)
    doctor_totals_df = (
        facts.sum_revenue_per_statement(hospital, "staff_id")
        .groupBy("staff_id")
        .agg(*revenue_measures("line_count"))
    )
    cumulative_net = F.sum("net").over(
        Window.orderBy(F.desc("net"), F.asc_nulls_last("staff_id"))
    )
    return with_staff_name(
        doctor_totals_df, hospital, "staff_id", "doctor_name"
    ).select(
        "staff_id",
        "doctor_name",
        *_MEASURES,
        F.rank().over(Window.orderBy(F.desc("net"))).alias("net_rank"),
        ratio(cumulative_net, F.sum("net").over(Window.partitionBy())).alias(
            "cumulative_share"
        ),
    )


def revenue_by_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, patient count and discount rate per insurer. Patient-paid revenue is labeled 'Self-pay'."""
    hospital = open_hospital(spark, source)
    payer_totals_df = (
        facts.sum_revenue_per_statement(hospital, "payer_id", "patient_id")
        .groupBy("payer_id")
        .agg(
            *revenue_measures("line_count"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    return with_title(
        payer_totals_df, get_code_list(hospital, CodeGroup.PAYER), "payer_id", "title"
    ).select(
        "payer_id",
        F.when(rules.is_patient_paid(), "Self-pay")
        .otherwise(F.col("title"))
        .alias("payer_name"),
        *_MEASURES,
        "patients",
        ratio("discount", "gross").alias("discount_rate"),
    )


def revenue_slicer_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals and distinct statement counts for all 16 combinations of year, department, payer and patient type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order), which distinguishes
    subtotals from real nulls. A distinct count in the cube would expand every row 16 times. Instead, the first row
    of each statement is flagged, overall and within each department and payer. The flags are additive, so only the
    finest-grain aggregates need to be expanded.
    """
    dimensions = ["billing_year", "section_id", "payer_id", "patient_type_label"]
    section_window, payer_window = (
        Window.partitionBy("statement_id").orderBy(name)
        for name in ("section_id", "payer_id")
    )
    # Flags that count each statement once, keyed by a bitmask of the rolled-up dimensions: department (2), payer (1).
    first_row_flags = {
        0: F.lit(True),
        1: F.row_number().over(section_window) == F.rank().over(section_window),
        2: F.row_number().over(payer_window) == F.rank().over(payer_window),
        3: F.row_number().over(payer_window) == 1,
    }
    count_columns = {
        rollup_mask: f"statements_{rollup_mask}" for rollup_mask in first_row_flags
    }
    finest_grain_df = (
        facts.sum_revenue_per_statement(
            open_hospital(spark, source), "section_id", "payer_id"
        )
        .withColumns(
            {
                "billing_year": F.year("billing_date"),
                "patient_type_label": rules.revenue_patient_type(),
            }
        )
        .withColumns(
            {
                count_columns[rollup_mask]: flag
                for rollup_mask, flag in first_row_flags.items()
            }
        )
        .groupBy(dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "net_amount", "discount_amt")
            ),
            *(F.count_if(name).alias(name) for name in count_columns.values()),
        )
    )
    statement_count = decode(
        F.grouping("section_id") * 2 + F.grouping("payer_id"),
        {rollup_mask: F.sum(name) for rollup_mask, name in count_columns.items()},
    )
    totals_df = finest_grain_df.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *revenue_measures("line_count"),
        statement_count.alias("statements"),
    )
    return totals_df.select("rolled_up", *dimensions, *_MEASURES, "statements")


def top_services_per_department(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Return the top ``size`` services by net revenue per department and year, with their share of the department total."""
    group_keys = ["billing_year", "section_id"]
    services_df = (
        facts.get_revenue_lines(open_hospital(spark, source))
        .groupBy(
            F.year("billing_date").alias("billing_year"), "section_id", "action_id"
        )
        .agg(*revenue_measures())
    )
    # Rank the department subtotal together with its services. No service can exceed it, and its null
    # action_id breaks ties in its favor, so it always ranks first and is kept by the top-N filter.
    with_subtotals_df = services_df.groupingSets(
        [[*group_keys, "action_id"], group_keys], *group_keys, "action_id"
    ).agg(F.sum("line_count").alias("line_count"), total("net").alias("net"))
    return (
        top_n_per_group(
            with_subtotals_df,
            group_keys,
            [F.desc("net"), F.asc_nulls_first("action_id")],
            size + 1,
        )
        .withColumn(
            "net_share",
            ratio("net", F.max("net").over(Window.partitionBy(*group_keys))),
        )
        .filter(F.col("place") > 1)
        .select(
            *group_keys,
            (F.col("place") - 1).alias("place"),
            "action_id",
            "line_count",
            "net",
            "net_share",
        )
    )
