"""Code sets from the hospital information system and their display labels."""


class PatientType:
    """Whether a statement bills an admission (IPD) or a visit (OPD)."""

    INPATIENT = 1
    OUTPATIENT = 2


class DealingType:
    """Who is expected to pay for an encounter."""

    INSURED = 1
    CASH = 2


class Gender:
    """Values of ``gender_id`` for patients and bookings."""

    MALE = 1
    FEMALE = 2
    LABELS = {MALE: "Male", FEMALE: "Female"}


class VisitStatus:
    """Values of ``patient_visits.status``."""

    OPEN = 1
    CLOSED = 2


class AdmissionStatus:
    """Values of ``admissions.status``. The patient occupies a bed until final discharge."""

    IN_HOSPITAL = 1
    RELEASE_PERMISSION = 2
    DRUG_CARD_CLOSED = 3
    FINANCE_SETTLED = 4
    FINAL_DISCHARGE = 5
    CANCELED = 6
    IN_HOUSE = (IN_HOSPITAL, RELEASE_PERMISSION, DRUG_CARD_CLOSED, FINANCE_SETTLED)
    LABELS = {
        IN_HOSPITAL: "In-Hospital",
        RELEASE_PERMISSION: "Release Permission",
        DRUG_CARD_CLOSED: "Drug Card Closed",
        FINANCE_SETTLED: "Finance Settled",
        FINAL_DISCHARGE: "Final Discharge",
        CANCELED: "Canceled",
    }


class BedStatus:
    """Values of ``beds.status``."""

    VACANT = 1
    OCCUPIED = 2


class StatementStatus:
    """Values of ``patient_statement.status``."""

    OPEN = 1
    ISSUED = 3
    CANCELED = 4


class PostingStatus:
    """Values of ``status`` for bill lines and transactions. Any other value means the posting was voided."""

    VALID = 1


class PaymentCode:
    """Values of ``statement_transactions.payment_code``. Refunds are stored as positive amounts."""

    PAYMENT = 1
    REFUND = 2
    DOWN_PAYMENT = 4
    LABELS = {PAYMENT: "Payment", REFUND: "Refund", DOWN_PAYMENT: "Down Payment"}


class PaymentMethod:
    """Values of ``statement_transactions.payment_type``."""

    CASH = 1
    CHEQUE = 2
    CREDIT_CARD = 3
    BANK_TRANSFER = 4
    LABELS = {
        CASH: "Cash",
        CHEQUE: "Cheque",
        CREDIT_CARD: "Credit Card",
        BANK_TRANSFER: "Bank Transfer",
    }


class BookingStatus:
    """Values of ``appointments.status``."""

    BOOKED = 1
    CONFIRMED = 2
    COMPLETED = 3
    CANCELLED = 4
    NO_SHOW = 5
    SEEN = 6
    PENDING = (BOOKED, CONFIRMED)
    KEPT = (COMPLETED, SEEN)
    LABELS = {
        BOOKED: "Booked",
        CONFIRMED: "Confirmed",
        COMPLETED: "Completed",
        CANCELLED: "Cancelled",
        NO_SHOW: "No Show",
        SEEN: "Completed",
    }


class RevenueType:
    """Who pays a revenue line: an insurer, an insured patient, or an uninsured patient."""

    CREDIT = "Credit"
    COPAYMENT = "Copayment"
    CASH = "Cash"


class CodeGroup:
    """Values of ``codes.group_code``, which identifies the lookup list an entry belongs to."""

    SECTION = "SECTION"
    COUNTRY = "COUNTRY"
    SOURCE = "HEAR_US"
    PAYER = "PAYER"
    FUND = "FUND"
    WARD_CLASS = "CLASS"


class StaffType:
    """Values of ``staff.staff_type``."""

    DOCTOR = "Doctor"
    CASHIER = "Cashier"


class ChangeOp:
    """Values of ``change_feed.op``."""

    INSERT = "I"
    UPDATE = "U"
    DELETE = "D"
    ALL = (INSERT, UPDATE, DELETE)


# Age group labels, keyed by exclusive upper bound.
AGE_GROUPS = {18: "0 - 17", 35: "18 - 34", 50: "35 - 49", 65: "50 - 64"}
OLDEST_AGE_GROUP = "65+"

# Placeholders for null keys and labels, so that report filters don't drop the row.
UNKNOWN_KEY = -1
NOT_SPECIFIED = "Not Specified"


def get_code_values(code_set: type) -> list[int]:
    """Return all codes defined in a numeric code set."""
    return [
        code
        for name, code in vars(code_set).items()
        if name.isupper() and isinstance(code, int)
    ]
