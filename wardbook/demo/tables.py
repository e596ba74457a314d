"""Synthetic hospital tables, generated as column expressions over id ranges.

The same seed produces the same rows on any cluster. Ids are contiguous from 1, so foreign keys are sampled from
the referenced table's id range, and attributes derived from an id, such as a doctor's clinic, need no join.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.demo.lookups import CLINICS, OFFICES, WARDS, get_code_ids
from wardbook.demo.profile import HospitalProfile
from wardbook.functions.codes import (
    AdmissionStatus,
    BookingStatus,
    CodeGroup,
    DealingType,
    Gender,
    PatientType,
    PaymentCode,
    PaymentMethod,
    StaffType,
    VisitStatus,
)
from wardbook.functions.columns import decode, first_match
from wardbook.functions.dates import to_day
from wardbook.functions.draws import RandomColumnGenerator
from wardbook.functions.money import round_to_cents
from wardbook.functions.text import format_padded_code
from wardbook.loads.billing import patient_owed_per_statement, build_statement_details
from wardbook.sources.hospital import Hospital

# Distribution parameters shared by all hospital profiles.
HISTORY_DAYS = 540
AGE_RANGES = {(1, 17): 20, (18, 34): 30, (35, 49): 25, (50, 64): 15, (65, 90): 10}
HOME_COUNTRY_SHARE = 0.70
BUSY_DOCTORS, BUSY_DOCTORS_OWN_VISITS = 0.20, 0.60
ROOMS_PER_CLASS = (4, 8, 10, 8)
BEDS_PER_ROOM = 2
STAY_DAYS = (1, 14)
DAYS_SINCE_FINISHED_STAY = (30, 549)
DAYS_SINCE_OPEN_STAY = (0, 11)
PATIENT_TYPE_LINE_WEIGHTS = {PatientType.OUTPATIENT: 55, PatientType.INPATIENT: 45}
LINE_PRICE_RANGES = {PatientType.OUTPATIENT: (5, 150), PatientType.INPATIENT: (20, 400)}
INSURER_PAID_SHARE = 0.80
DISCOUNT_RATE = Decimal("0.10")
PAID_WITHOUT_CHARGES = 40
PAYMENT_METHOD_WEIGHTS = {
    PaymentMethod.CASH: 55,
    PaymentMethod.CHEQUE: 15,
    PaymentMethod.CREDIT_CARD: 15,
    PaymentMethod.BANK_TRANSFER: 15,
}
BOOKABLE_DOCTORS = 20
BOOKING_DAYS = (-180, 29)
UPCOMING_STATUS_WEIGHTS = {BookingStatus.BOOKED: 60, BookingStatus.CONFIRMED: 40}
PAST_STATUS_WEIGHTS = {
    BookingStatus.COMPLETED: 62,
    BookingStatus.CANCELLED: 13,
    BookingStatus.NO_SHOW: 12,
    BookingStatus.SEEN: 13,
}


@dataclass(frozen=True)
class DemoTables:
    """Generators for each table's columns that have no schema default. Some depend on previously written tables."""

    spark: SparkSession
    profile: HospitalProfile
    seed: int
    today: date

    def staff(self) -> DataFrame:
        """Generate doctors, assigned to clinics round-robin, followed by cashiers."""
        is_doctor = F.col("id") <= self.profile.doctors
        (office_id,) = get_code_ids(CodeGroup.SECTION, OFFICES)
        return self._rows(
            self.profile.doctors + self.profile.cashiers,
            full_name=format_padded_code("Staff ", "id"),
            section_id=F.when(is_doctor, _assign_clinic(F.col("id"))).otherwise(
                office_id
            ),
            staff_type=F.when(is_doctor, StaffType.DOCTOR).otherwise(StaffType.CASHIER),
        )

    def beds(self) -> DataFrame:
        """Generate vacant beds, two per room. Room classes repeat in a fixed cycle."""
        room_id = _assign_room(F.col("id"))
        class_cycle = [
            class_id
            for class_id, num_rooms in zip(
                get_code_ids(CodeGroup.WARD_CLASS), ROOMS_PER_CLASS
            )
            for _ in range(num_rooms)
        ]
        return self._rows(
            self.profile.beds,
            section_id=_assign_ward(F.col("id")),
            room_id=room_id,
            code=format_padded_code("B", "id"),
            room_code=format_padded_code("R", room_id),
            class_id=_round_robin(class_cycle, room_id),
        )

    def patients(self) -> DataFrame:
        """Generate patients of all ages, mostly from the home country, registered in the last 18 months."""
        rng = RandomColumnGenerator(self.seed, "patients")
        home_country_id, *foreign_country_ids = get_code_ids(CodeGroup.COUNTRY)
        age_band = rng.weighted("age_band", dict(enumerate(AGE_RANGES.values())))
        age = decode(
            age_band,
            {
                index: rng.between("age", *bounds)
                for index, bounds in enumerate(AGE_RANGES)
            },
        )
        last_birthday = F.date_sub(
            F.lit(self.today), rng.between("birthday", 0, 364).cast("int")
        )
        has_source = ~rng.chance("no_source", self.profile.no_source_share)
        return self._rows(
            self.profile.patients,
            full_name=format_padded_code("Patient ", "id"),
            gender_id=_if_else(
                rng.chance("female", self.profile.female_share),
                Gender.FEMALE,
                Gender.MALE,
            ),
            birth_date=F.add_months(last_birthday, (age * -12).cast("int")),
            nationality_id=_if_else(
                rng.chance("home", HOME_COUNTRY_SHARE),
                home_country_id,
                rng.one_of("country", foreign_country_ids),
            ),
            hear_us=F.when(
                has_source, rng.one_of("source", get_code_ids(CodeGroup.SOURCE))
            ),
            created_date=self._opening_hours(
                rng, rng.between("day", 1 - HISTORY_DAYS, 0)
            ),
        )

    def visits(self) -> DataFrame:
        """Generate visits during opening hours, skewed so that a few busy doctors handle most of them."""
        rng = RandomColumnGenerator(self.seed, "visits")
        profile = self.profile
        busy_doctor_id = rng.between(
            "doctor", 1, max(int(profile.doctors * BUSY_DOCTORS), 1)
        )
        doctor_id = _if_else(
            rng.chance("busy", BUSY_DOCTORS_OWN_VISITS),
            busy_doctor_id,
            rng.between("doctor", 1, profile.doctors),
        )
        return self._rows(
            profile.visits,
            patient_id=rng.between("patient", 1, profile.patients),
            section_id=_assign_clinic(doctor_id),
            doctor_id=doctor_id,
            dealing_type=_random_dealing_type(rng, profile.insured_visit_share),
            status=_if_else(
                rng.chance("closed", profile.closed_visit_share),
                VisitStatus.CLOSED,
                VisitStatus.OPEN,
            ),
            visit_date=self._opening_hours(
                rng, rng.between("day", 1 - HISTORY_DAYS, 0)
            ),
        )

    def admissions(self) -> DataFrame:
        """Generate past discharged or canceled admissions, and recent ones in every in-house status."""
        rng = RandomColumnGenerator(self.seed, "admissions")
        profile = self.profile
        discharged = AdmissionStatus.FINAL_DISCHARGE
        canceled = AdmissionStatus.CANCELED
        finished_weights = {
            discharged: profile.discharged_share,
            canceled: profile.canceled_admission_share,
        }
        in_house_weights = dict.fromkeys(
            AdmissionStatus.IN_HOUSE,
            (1 - sum(finished_weights.values())) / len(AdmissionStatus.IN_HOUSE),
        )
        days_ago = _if_else(
            F.col("status").isin(*finished_weights),
            rng.between("day", *DAYS_SINCE_FINISHED_STAY),
            rng.between("day", *DAYS_SINCE_OPEN_STAY),
        )
        stay_days = decode(
            "status", {discharged: rng.between("stay", *STAY_DAYS), canceled: 0}
        )
        admitted_at = self._opening_hours(rng, -days_ago)
        bed_id = rng.between("bed", 1, profile.beds)
        return self._rows(
            profile.admissions,
            status=rng.weighted("status", finished_weights | in_house_weights),
        ).withColumns(
            {
                "patient_id": rng.between("patient", 1, profile.patients),
                "section_id": _assign_ward(bed_id),
                "bed_id": bed_id,
                "admission_doctor": rng.between("doctor", 1, profile.doctors),
                "dealing_type": _random_dealing_type(
                    rng, profile.insured_admission_share
                ),
                "admission_date": admitted_at,
                "discharge_date": admitted_at
                + F.make_dt_interval(stay_days.cast("int")),
            }
        )

    def appointments(self, hospital: Hospital) -> DataFrame:
        """Generate resolved appointments for the last six months and pending ones for the next month.

        Requires the patients table.
        """
        rng = RandomColumnGenerator(self.seed, "appointments")
        scheduled_at = self._opening_hours(
            rng, rng.between("day", *BOOKING_DAYS), last_hour=16
        )
        appointments_df = self._rows(
            self.profile.appointments,
            patient_id=rng.between("patient", 1, self.profile.patients),
            resource_id=rng.between(
                "doctor", 1, min(self.profile.doctors, BOOKABLE_DOCTORS)
            ),
            status=_if_else(
                to_day(scheduled_at) < self.today,
                rng.weighted("status", PAST_STATUS_WEIGHTS),
                rng.weighted("status", UPCOMING_STATUS_WEIGHTS),
            ),
            appointment_date=scheduled_at,
        )
        return appointments_df.join(
            hospital.patients.select(F.col("id").alias("patient_id"), "gender_id"),
            "patient_id",
        )

    def bill_lines(self, hospital: Hospital) -> DataFrame:
        """Generate bill lines for random encounters. Insurers pay most lines on insured encounters.

        Requires the statements table.
        """
        rng = RandomColumnGenerator(self.seed, "bill_lines")
        profile = self.profile

        def sample_by_patient_type(
            name: str, ranges: dict[int, tuple[int, int]]
        ) -> Column:
            return decode(
                "patient_type_id",
                {
                    patient_type: rng.between(name, *bounds)
                    for patient_type, bounds in ranges.items()
                },
            )

        encounter_id_ranges = {
            PatientType.OUTPATIENT: (1, profile.visits),
            PatientType.INPATIENT: (1, profile.admissions),
        }
        encounter_id = sample_by_patient_type("encounter", encounter_id_ranges)
        price = sample_by_patient_type("price", LINE_PRICE_RANGES)
        is_covered = (F.col("dealing_type") == DealingType.INSURED) & rng.chance(
            "covered", INSURER_PAID_SHARE
        )
        is_discounted = rng.chance("discounted", profile.discounted_line_share)
        return (
            self._rows(
                profile.bill_lines,
                patient_type_id=rng.weighted("patient_type", PATIENT_TYPE_LINE_WEIGHTS),
            )
            .withColumn("encounter_id", encounter_id)
            .join(
                build_statement_details(hospital).drop("status"),
                ["encounter_id", "patient_type_id"],
            )
            .withColumns(
                {
                    "action_id": F.col("id"),
                    "payer_id": F.when(
                        is_covered, rng.one_of("payer", get_code_ids(CodeGroup.PAYER))
                    ),
                    "net_amount": price,
                    "discount_amt": _if_else(
                        is_discounted, round_to_cents(price * DISCOUNT_RATE), 0
                    ),
                }
            )
        )

    def cashier_rows(self) -> DataFrame:
        """Generate exactly one cashier row per transaction, with the same id. Each cashier uses a single fund."""
        cashier_number, fund_id = self._cashier_and_fund()
        staff_id = self.profile.doctors + cashier_number
        return self._rows(
            self.profile.transactions,
            fund_id=fund_id,
            staff_id=staff_id,
            receipt_id=F.col("id"),
        )

    def transactions(self, hospital: Hospital) -> DataFrame:
        """Generate receipts for 50-100% of the amount a patient owes for a visit, dated two hours after it.

        Requires the bill lines table.
        """
        rng = RandomColumnGenerator(self.seed, "transactions")
        profile = self.profile
        other_code_weights = {
            PaymentCode.REFUND: profile.refund_share,
            PaymentCode.DOWN_PAYMENT: profile.down_payment_share,
        }
        receipts_df = self._rows(
            profile.transactions,
            patient_statement_id=rng.between("visit", 1, profile.visits),
            payment_code=rng.weighted(
                "code",
                {
                    PaymentCode.PAYMENT: 1 - sum(other_code_weights.values()),
                    **other_code_weights,
                },
            ),
            payment_type=rng.weighted("method", PAYMENT_METHOD_WEIGHTS),
            fund_id=self._cashier_and_fund()[1],
            cashier_id=F.col("id"),
        )
        statement_dates_df = hospital.patient_statement.select(
            F.col("id").alias("statement_id"), "created_date"
        )
        owed_df = (
            patient_owed_per_statement(self.spark, hospital)
            .drop("status")
            .join(statement_dates_df, "statement_id")
        )
        amount_due = F.coalesce("patient_owed", F.lit(PAID_WITHOUT_CHARGES))
        return receipts_df.join(
            owed_df, F.col("patient_statement_id") == F.col("statement_id")
        ).withColumns(
            {
                "amount": round_to_cents(
                    amount_due * rng.between("tenths", 5, 10).cast("int") / 10
                ),
                "created_date": F.col("created_date")
                + F.make_dt_interval(hours=F.lit(2)),
            }
        )

    def _rows(self, num_rows: int, **columns: Column) -> DataFrame:
        return self.spark.range(1, num_rows + 1).withColumns(columns)

    def _opening_hours(
        self, rng: RandomColumnGenerator, day_offset: Column, last_hour: int = 17
    ) -> Column:
        interval_parts = (
            day_offset,
            rng.between("hour", 8, last_hour),
            rng.between("minute", 0, 59),
        )
        return F.lit(self.today).cast("timestamp_ntz") + F.make_dt_interval(
            *(part.cast("int") for part in interval_parts)
        )

    def _cashier_and_fund(self) -> tuple[Column, Column]:
        cashier_number = RandomColumnGenerator(self.seed, "transactions").between(
            "cashier", 1, self.profile.cashiers
        )
        return cashier_number, _round_robin(
            get_code_ids(CodeGroup.FUND), cashier_number
        )


def _if_else(condition: Column, if_true: object, if_false: object) -> Column:
    return first_match([(condition, if_true)], if_false)


def _round_robin(values: list[int], position: Column) -> Column:
    return F.get(F.lit(values), ((position - 1) % len(values)).cast("int"))


def _random_dealing_type(rng: RandomColumnGenerator, insured_share: float) -> Column:
    return _if_else(
        rng.chance("insured", insured_share), DealingType.INSURED, DealingType.CASH
    )


def _assign_clinic(doctor_id: Column) -> Column:
    return _round_robin(get_code_ids(CodeGroup.SECTION, CLINICS), doctor_id)


def _assign_room(bed_id: Column) -> Column:
    return F.ceil(bed_id / BEDS_PER_ROOM)


def _assign_ward(bed_id: Column) -> Column:
    return _round_robin(get_code_ids(CodeGroup.SECTION, WARDS), _assign_room(bed_id))
