"""Billing load jobs: derive statements from encounters, enrich bill lines, and compute patient-owed amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rules
from wardbook.functions.codes import PatientType, StatementStatus
from wardbook.functions.columns import any_of
from wardbook.operators.checks import find_duplicate_keys, require_no_violations
from wardbook.operators.skew import lookup
from wardbook.plans import facts
from wardbook.sources.hospital import Hospital, Source, open_hospital
from wardbook.sources.schemas import BILL_LINES, STATEMENTS
from wardbook.sources.store import Target, open_store

QUARANTINE = "quarantine"

# Minimum offset added to an admission id to derive its statement id.
_MIN_INPATIENT_ID_OFFSET = 10_000
# Columns that a bill line inherits from its statement and that statement's encounter.
_INHERITED_COLUMNS = ("encounter_id", "patient_id", "staff_id", "section_id")


def derive_statements(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and store one statement per visit and admission, validating that the ids are unique.

    Statements of undated encounters are quarantined, and included in the result with ``loadable`` set to false.
    """
    statements = build_encounter_statements(open_hospital(spark, source))
    is_loadable = F.col("created_date").isNotNull()
    with open_store(spark, target, "statements").publishing() as draft:
        destination = F.when(is_loadable, STATEMENTS.name).otherwise(QUARANTINE)
        draft.route(
            statements,
            destination,
            {STATEMENTS.name: STATEMENTS.columns, QUARANTINE: STATEMENTS.columns},
        )
        stored_df = draft.read(STATEMENTS.name).unionByName(draft.read(QUARANTINE))
        require_no_violations(
            find_duplicate_keys(stored_df, ["id"]), "Statement ids are not unique"
        )
    return stored_df.withColumn("loadable", is_loadable)


def complete_bill_lines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Enrich bill lines with their statement's encounter, patient, doctor and department, and store them.

    ``changed`` flags lines whose original values differed. Lines without a statement are quarantined unchanged.
    """
    hospital = open_hospital(spark, source)
    details = build_statement_details(hospital).select(
        "statement_id", F.struct(*_INHERITED_COLUMNS).alias("implied")
    )
    inherited = F.col("implied")
    is_changed = any_of(
        ~inherited[name].eqNullSafe(F.col(name)) for name in _INHERITED_COLUMNS
    )
    lines = lookup(hospital.bill_services, details, ["statement_id"]).withColumns(
        {
            **{
                name: F.when(inherited.isNotNull(), inherited[name]).otherwise(
                    F.col(name)
                )
                for name in _INHERITED_COLUMNS
            },
            "changed": F.when(inherited.isNotNull(), is_changed),
        }
    )
    with open_store(spark, target, "bill_lines").publishing() as draft:
        destination = F.when(F.col("changed").isNotNull(), BILL_LINES.name).otherwise(
            QUARANTINE
        )
        columns_by_table = {
            BILL_LINES.name: [*BILL_LINES.columns, "changed"],
            QUARANTINE: BILL_LINES.columns,
        }
        draft.route(lines.drop("implied"), destination, columns_by_table)
    return draft.read(BILL_LINES.name).select(
        "id", "statement_id", *_INHERITED_COLUMNS, "net_amount", "changed"
    )


def patient_owed_per_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient-owed amount of each statement: null, not 0, if it has no self-pay lines.

    Unlike the amount to collect, this sums lines as posted, including voided and negative ones.
    """
    hospital = open_hospital(spark, source)
    self_pay_lines = hospital.bill_services.filter(rules.is_patient_paid())
    owed_amounts = self_pay_lines.groupBy("statement_id").agg(
        F.sum("net_amount").alias("patient_owed")
    )
    statements = hospital.patient_statement.select(
        F.col("id").alias("statement_id"), "patient_id", "status"
    )
    return statements.join(owed_amounts, "statement_id", "left")


def build_encounter_statements(hospital: Hospital) -> DataFrame:
    """Build one statement per encounter, created at the encounter's start and issued at its end.

    Visit statements reuse the visit id. Admission statement ids are offset by at least the maximum visit id.
    """
    id_offset = hospital.patient_visits.select(
        F.greatest(F.max("id"), F.lit(_MIN_INPATIENT_ID_OFFSET))
    ).scalar()
    is_inpatient = F.col("patient_type_id") == PatientType.INPATIENT
    status = rules.expected_statement_status()
    end_date = F.when(is_inpatient, F.col("discharge_date")).otherwise(F.col("started"))
    derived_columns = {
        "id": F.col("encounter_id") + F.when(is_inpatient, id_offset).otherwise(0),
        "status": status,
        "issue_date": F.when(status == StatementStatus.ISSUED, end_date),
        "created_date": F.col("started"),
    }
    return (
        facts.get_encounters(hospital)
        .withColumns(derived_columns)
        .select(STATEMENTS.columns)
    )


def build_statement_details(hospital: Hospital) -> DataFrame:
    """Left-join statements to their encounter's doctor, department and dealing type."""
    join_keys = ["encounter_id", "patient_type_id"]
    encounters = facts.get_encounters(hospital).select(
        *join_keys, "staff_id", "section_id", "dealing_type"
    )
    return lookup(hospital.patient_statement, encounters, join_keys).withColumnRenamed(
        "id", "statement_id"
    )
