"""Booking outcome reports for the appointments page."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions.measures import appointment_measures
from wardbook.plans.lookups import with_staff_name
from wardbook.plans.views import view_appointments
from wardbook.sources.hospital import Source, open_hospital


def appointment_rates(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return completion, cancellation and no-show rates per booked doctor."""
    hospital = open_hospital(spark, source)
    doctor_rates = (
        view_appointments(spark, hospital, today)
        .groupBy("resource_id")
        .agg(*appointment_measures())
    )
    enriched = with_staff_name(doctor_rates, hospital, "resource_id", "doctor_name")
    return enriched.select("resource_id", "doctor_name", *doctor_rates.columns[1:])


def appointment_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per raw status, including unknown codes, sorted by status. Useful as a post-load sanity check."""
    appointments = open_hospital(spark, source).appointments
    return (
        appointments.groupBy("status")
        .agg(F.count("*").alias("bookings"))
        .orderBy("status")
    )
