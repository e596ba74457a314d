"""Refresh date-dependent values, which change over time even when the source rows do not."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.clock import TODAY
from wardbook.functions import rules
from wardbook.operators.relational import last_per_key, union_all
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.keyed import KeyedTable
from wardbook.sources.store import Target, open_store

CLOCK_VALUES = KeyedTable(
    "clock_values",
    ["id", "field"],
    lambda df: last_per_key(df, ["id", "field"], "refresh"),
)

# Maps each date-dependent field to its source table and the rule that computes it.
_DATE_DEPENDENT_FIELDS: dict[str, tuple[str, Callable[[date], Column]]] = {
    "length_of_stay": ("admissions", rules.length_of_stay),
    "appointment_status": ("appointments", rules.appointment_status),
    "age_group": ("patients", rules.age_group),
}


def refresh_clock_changes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    previous: date = date(2023, 12, 31),
    today: date = TODAY,
) -> DataFrame:
    """Update the stored lengths of stay, appointment statuses and age groups from ``previous`` to ``today``.

    Only changed values are upserted and returned. If the store has no snapshot for either date, one is first loaded
    as of ``previous``. Changes to the source rows themselves require a full refresh.
    """
    values = _compute_old_and_new_values(open_hospital(spark, source), previous, today)
    changes = values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    store = open_store(spark, target, CLOCK_VALUES.name)

    def publish(
        write_fn: Callable, df: DataFrame, value_column: str, as_of_date: date
    ) -> None:
        with store.publishing() as draft:
            refresh_number = draft.notes.get("clock_refreshes", 0) + 1
            write_fn(
                draft,
                df.select(
                    "id",
                    "field",
                    F.col(value_column).alias("value"),
                    F.lit(refresh_number).alias("refresh"),
                ),
            )
            draft.notes.update(
                clock_refreshes=refresh_number, clock_date=as_of_date.isoformat()
            )

    stored_date = store.current().notes.get("clock_date")
    if stored_date != today.isoformat():
        if stored_date != previous.isoformat():
            publish(CLOCK_VALUES.load, values, "old_value", previous)
        publish(CLOCK_VALUES.upsert, changes, "new_value", today)
    return changes


def _compute_old_and_new_values(
    hospital: Hospital, previous: date, today: date
) -> DataFrame:
    return union_all(
        hospital.table(table).select(
            F.lit(field).alias("field"),
            "id",
            rule(previous).cast("string").alias("old_value"),
            rule(today).cast("string").alias("new_value"),
        )
        for field, (table, rule) in _DATE_DEPENDENT_FIELDS.items()
    )
