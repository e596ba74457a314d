"""Shared business rules, defined as column expressions over the source table columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.codes import (
    AGE_GROUPS,
    OLDEST_AGE_GROUP,
    AdmissionStatus,
    BookingStatus,
    Gender,
    PatientType,
    PaymentCode,
    PostingStatus,
    RevenueType,
    StatementStatus,
    VisitStatus,
)
from wardbook.functions.columns import ColumnOrName, column, decode, first_match
from wardbook.functions.dates import (
    Day,
    calendar_days_between,
    calendar_years_between,
    to_day,
)


def is_valid_posting() -> Column:
    """Match bill lines and transactions that were not voided."""
    return F.col("status") == PostingStatus.VALID


def is_billable() -> Column:
    """Match valid bill lines with a service ID. Negative lines are excluded, not netted; zero lines are included."""
    return (
        is_valid_posting() & (F.col("net_amount") >= 0) & F.col("action_id").isNotNull()
    )


def is_insurer_paid() -> Column:
    """Match lines charged to an insurer. Evaluates to null if ``payer_id`` is null."""
    return F.col("payer_id") > 0


def is_patient_paid() -> Column:
    """Match lines charged to the patient. A ``payer_id`` of 0 or less is neither the patient nor an insurer."""
    return F.col("payer_id").isNull()


def billing_date() -> Column:
    """Return the posting date for a statement's lines: its issue date, falling back to its creation date."""
    return to_day(F.coalesce("issue_date", "created_date"))


def gross_amount() -> Column:
    """Return the line amount before discount."""
    return F.col("net_amount") + F.col("discount_amt")


def revenue_type(is_insured_encounter: ColumnOrName) -> Column:
    """Classify a line as Credit if an insurer pays it, else Copayment if the encounter is insured, else Cash."""
    return first_match(
        [
            (is_insurer_paid(), RevenueType.CREDIT),
            (column(is_insured_encounter), RevenueType.COPAYMENT),
        ],
        RevenueType.CASH,
    )


def revenue_patient_type() -> Column:
    """Return the patient type label for revenue: 'IPD' for inpatients and 'OPD' for everything else."""
    return decode("patient_type_id", {PatientType.INPATIENT: "IPD"}, "OPD")


def receipt_patient_type() -> Column:
    """Return the patient type label for collections, using 'Other' if the statement or type is unknown."""
    return decode(
        "patient_type_id",
        {PatientType.INPATIENT: "IPD", PatientType.OUTPATIENT: "OPD"},
        "Other",
    )


def is_receipt() -> Column:
    """Match valid payments, refunds and down payments."""
    return is_valid_posting() & F.col("payment_code").isin(*PaymentCode.LABELS)


def signed_amount() -> Column:
    """Return the receipt amount with refunds negated, since they are stored as positive amounts."""
    return F.when(
        F.col("payment_code") == PaymentCode.REFUND, -F.col("amount")
    ).otherwise(F.col("amount"))


def expected_statement_status() -> Column:
    """Derive a statement's status from its encounter: issued if ended, canceled if canceled, otherwise open."""
    visit_mapping = {VisitStatus.CLOSED: StatementStatus.ISSUED}
    admission_mapping = {
        AdmissionStatus.FINAL_DISCHARGE: StatementStatus.ISSUED,
        AdmissionStatus.CANCELED: StatementStatus.CANCELED,
    }
    status_by_patient_type = {
        PatientType.OUTPATIENT: decode("status", visit_mapping, StatementStatus.OPEN),
        PatientType.INPATIENT: decode(
            "status", admission_mapping, StatementStatus.OPEN
        ),
    }
    return decode("patient_type_id", status_by_patient_type)


def is_canceled_admission() -> Column:
    """Match canceled admissions. The comparison is null-safe, so a null status evaluates to false."""
    return F.col("status").eqNullSafe(AdmissionStatus.CANCELED)


def is_in_house() -> Column:
    """Match admissions where the patient still occupies a bed, based on status and regardless of dates."""
    return F.col("status").isin(*AdmissionStatus.IN_HOUSE)


def length_of_stay(today: Day) -> Column:
    """Return the days in hospital: 0 if canceled, null without an admission date, and at least 1 if discharged.

    An open stay is measured up to ``today`` and counts as one day on the admission date. A future-dated open stay
    remains negative so that the data error is visible in reports.
    """
    days = calendar_days_between(
        "admission_date", F.coalesce(to_day("discharge_date"), F.lit(today))
    )
    counts_as_one_day = (days == 0) | ((days < 0) & F.col("discharge_date").isNotNull())
    return first_match([(is_canceled_admission(), 0), (counts_as_one_day, 1)], days)


def is_attended_booking() -> Column:
    """Match bookings that the patient attended."""
    return F.col("status").isin(*BookingStatus.KEPT)


def is_no_show(today: Day) -> Column:
    """Match bookings marked as no-shows or still pending after their date. Those earlier today remain pending."""
    is_overdue = F.col("status").isin(*BookingStatus.PENDING) & (
        to_day("appointment_date") < today
    )
    return (F.col("status") == BookingStatus.NO_SHOW) | is_overdue


def appointment_status(today: Day) -> Column:
    """Return a booking's status label for reports, or null if the status is unknown."""
    labels = BookingStatus.LABELS
    return F.when(is_no_show(today), labels[BookingStatus.NO_SHOW]).otherwise(
        decode("status", labels)
    )


def age(today: Day) -> Column:
    """Return the year of ``today`` minus the birth year, whether or not the birthday has passed."""
    return calendar_years_between("birth_date", F.lit(today))


def age_group(today: Day) -> Column:
    """Bucket ``age`` into an age group. Patients with a null birth date fall into the oldest group."""
    years = age(today)
    return first_match(
        ((years < upper_bound, label) for upper_bound, label in AGE_GROUPS.items()),
        OLDEST_AGE_GROUP,
    )


def gender_label() -> Column:
    """Map ``gender_id`` to 'Male' or 'Female', defaulting to '-'."""
    return decode("gender_id", Gender.LABELS, "-")
