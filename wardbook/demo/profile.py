"""Table sizes and value distributions for the synthetic hospital."""

from __future__ import annotations

from dataclasses import dataclass, replace

_SCALED_FIELDS = (
    "beds",
    "patients",
    "visits",
    "admissions",
    "bill_lines",
    "transactions",
    "appointments",
)


@dataclass(frozen=True)
class HospitalProfile:
    """Row counts and proportions used to generate data. The defaults describe a small hospital."""

    doctors: int = 40
    cashiers: int = 5
    beds: int = 60
    patients: int = 2_500
    visits: int = 3_000
    admissions: int = 600
    bill_lines: int = 12_000
    transactions: int = 3_000
    appointments: int = 2_000

    female_share: float = 0.52
    no_source_share: float = 0.30
    insured_visit_share: float = 0.55
    closed_visit_share: float = 0.95
    insured_admission_share: float = 0.45
    discharged_share: float = 0.80
    canceled_admission_share: float = 0.05
    discounted_line_share: float = 0.12
    refund_share: float = 0.05
    down_payment_share: float = 0.10

    def scaled(self, factor: float) -> HospitalProfile:
        """Return a copy with bed, patient and activity counts scaled by ``factor``. Staff counts are unchanged."""
        return replace(
            self,
            **{
                name: max(int(getattr(self, name) * factor), 1)
                for name in _SCALED_FIELDS
            },
        )
