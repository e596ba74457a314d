"""Register the views as temporary views and query them with Spark SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.clock import TODAY
from wardbook.plans.views import build_all_views
from wardbook.sources.hospital import Source

# Aggregate each view to one row per patient before joining, so join fan-out cannot inflate the totals.
PATIENT_OVERVIEW = """
WITH visited AS (
    SELECT patient_id, count(*) AS visits FROM view_visits GROUP BY patient_id
), admitted AS (
    SELECT patient_id, count(*) AS admissions, sum(length_of_stay) AS stay_days
    FROM view_admissions GROUP BY patient_id
), missed AS (
    SELECT patient_id, count(*) AS no_shows
    FROM view_appointments WHERE appointment_status = 'No Show' GROUP BY patient_id
), billed AS (
    SELECT patient_id, sum(net_amount) AS net_revenue FROM view_revenue_lines GROUP BY patient_id
), owing AS (
    SELECT patient_id, sum(total_to_collect) AS to_collect FROM view_amount_to_collect GROUP BY patient_id
), paid AS (
    SELECT patient_id, sum(if(payment_code_label = 'Refund', -amount, amount)) AS collected
    FROM view_collections GROUP BY patient_id
)
SELECT
    patient_id,
    age_group,
    coalesce(visits, 0) AS visits,
    coalesce(admissions, 0) AS admissions,
    coalesce(stay_days, 0) AS stay_days,
    coalesce(no_shows, 0) AS no_shows,
    coalesce(net_revenue, 0) AS net_revenue,
    coalesce(to_collect, 0) AS to_collect,
    coalesce(collected, 0) AS collected
FROM (SELECT id AS patient_id, age_group FROM view_patients)
LEFT JOIN visited USING (patient_id)
LEFT JOIN admitted USING (patient_id)
LEFT JOIN missed USING (patient_id)
LEFT JOIN billed USING (patient_id)
LEFT JOIN owing USING (patient_id)
LEFT JOIN paid USING (patient_id)
"""


def register_views(spark: SparkSession, source: Source, today: date = TODAY) -> None:
    """Register the seven reporting views as temporary views for ``spark.sql``. No data is persisted."""
    for name, view_df in build_all_views(spark, source, today).items():
        view_df.createOrReplaceTempView(name)


def publish_view_layer(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    sql: str = PATIENT_OVERVIEW,
) -> DataFrame:
    """Register the seven reporting views and run ``sql`` against them. Defaults to the patient overview query."""
    register_views(spark, source, today)
    return spark.sql(sql)
