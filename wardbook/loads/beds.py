"""Sync bed occupancy in the beds table with admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import BedStatus
from wardbook.operators.relational import update_from
from wardbook.sources.hospital import Source, open_hospital
from wardbook.sources.schemas import BEDS
from wardbook.sources.store import Target, open_store


def mark_occupied_beds(
    spark: SparkSession, source: Source, target: Target = None, consistent: bool = False
) -> DataFrame:
    """Mark every bed referenced by an in-house admission as occupied, in a stored copy of the beds table.

    Other beds are left unchanged, even if their occupant has left. See ``with_occupants`` for ``consistent``.
    """
    hospital = open_hospital(spark, source)
    store = open_store(spark, target, "beds")
    store.start_with(BEDS.name, hospital.beds)
    with store.publishing() as draft:
        draft.replace(
            BEDS.name,
            with_occupants(draft.read(BEDS.name), hospital.admissions, consistent),
        )
    return store.read(BEDS.name).drop("room_code", "class_id")


def with_occupants(
    beds: DataFrame, admissions: DataFrame, consistent: bool = False
) -> DataFrame:
    """Return ``beds`` with the status, patient ID and admission ID updated from in-house admissions.

    If several admissions share a bed, the maximum admission ID and the maximum patient ID are selected
    independently. With ``consistent``, the patient ID comes from the selected admission instead.
    """
    occupants_df = (
        admissions.filter(rules.is_in_house())
        .groupBy("bed_id")
        .agg(
            F.lit(BedStatus.OCCUPIED).alias("status"),
            (F.max_by("patient_id", "id") if consistent else F.max("patient_id")).alias(
                "patient_id"
            ),
            F.max("id").alias("admission_id"),
        )
    )
    return update_from(beds, occupants_df.withColumnRenamed("bed_id", "id"), ["id"])
