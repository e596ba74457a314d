"""Tests for loading source tables from files, JDBC and DataFrames."""

import pytest

from tests.building import build_change_row, build_hospital
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from wardbook import CheckFailed, Hospital
from wardbook.plans import facts
from wardbook.plans.inpatients import bed_occupancy
from wardbook.plans.views import view_patients
from wardbook.sources.formats import FORMAT_OPTIONS
from wardbook.sources.normalized import from_normalized
from wardbook.sources.schemas import BILL_LINES


def test_conform_applies_defaults_to_missing_columns_and_preserves_nulls(spark):
    input_df = spark.sql(
        "SELECT 7 AS ID, '1.5' AS Net_Amount, NULL AS status, 'x' AS other"
    )
    conformed_df = BILL_LINES.conform(input_df)
    assert conformed_df.schema.simpleString() == BILL_LINES.schema.simpleString()
    assert collect_sorted_rows(
        conformed_df, "id", "net_amount", "discount_amt", "status", "payer_id"
    ) == [(7, 1.5, 0, None, None)]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_tables_round_trip_in_every_file_format(
    spark, small_source, tmp_path, file_format
):
    original = Hospital.from_folder(spark, small_source)
    for name in ("codes", "bill_services"):
        writer = original.table(name).write.options(**FORMAT_OPTIONS[file_format])
        writer.save(f"{tmp_path}/{name}.{file_format}", file_format)
        assert_same_rows(
            Hospital.from_folder(spark, tmp_path, file_format).table(name),
            original.table(name),
        )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_files_may_omit_only_columns_with_defaults(spark, tmp_path, file_format):
    lines_df = build_hospital(spark, bill_services=[{"action_id": 1}]).bill_services

    def build_source_without(column: str) -> Hospital:
        folder = tmp_path / f"no {column}"
        writer = (
            lines_df.drop(column)
            .coalesce(1)
            .write.options(**FORMAT_OPTIONS[file_format])
        )
        writer.save(f"{folder}/bill_services.{file_format}", file_format)
        return Hospital.from_folder(spark, folder, file_format)

    assert_same_rows(build_source_without("status").bill_services, lines_df)
    with pytest.raises(CheckFailed, match="lacks the columns net_amount"):
        build_source_without("net_amount").table("bill_services")


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    feed_df = build_hospital(
        spark, change_feed=[build_change_row(1, "admissions", "I", 1)]
    ).change_feed
    feed_df.write.parquet(
        str(tmp_path / "change_feed.parquet"), partitionBy="extract_date"
    )
    assert_same_rows(Hospital.from_folder(spark, tmp_path).change_feed, feed_df)


@pytest.mark.parametrize(
    "text",
    [
        "id,fund_id,staff_id,receipt_id\n1,one,1,1",
        "id,staff_id,fund_id,receipt_id\n1,1,1,1",
    ],
)
def test_csv_with_malformed_value_or_swapped_columns_is_rejected(spark, tmp_path, text):
    (tmp_path / "cashier_funds.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Hospital.from_folder(spark, tmp_path, "csv").cashier_funds.collect()


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark):
    # Derby is bundled with Spark. In this mode it runs embedded and in memory, and opens no port.
    url = "jdbc:derby:memory:hospital;create=true"
    original = build_hospital(
        spark, bill_services=[{"action_id": 1, "status": i % 2} for i in range(40)]
    )
    columns = [name.upper() for name in BILL_LINES.columns]
    original.bill_services.toDF(*columns).write.jdbc(url, "his_billing.bill_services")

    jdbc_source = Hospital.from_jdbc(spark, url, connections=4)
    assert_same_rows(jdbc_source.bill_services, original.bill_services)
    plan = get_physical_plan(facts.get_billable_lines(jdbc_source).select("id"))
    assert all(
        fragment in plan
        for fragment in (
            "numPartitions=4",
            "EqualTo(STATUS,1)",
            "ReadSchema: struct<ID:bigint>",
        )
    )


def test_from_normalized_accepts_separate_lookup_and_room_tables(spark):
    hospital = from_normalized(
        spark,
        codes=spark.sql("SELECT 1 AS ID, 'HEAR_US' AS GROUP_CODE, 'Radio' AS TITLE"),
        countries=spark.sql("SELECT 1 AS ID, 'Northland' AS TITLE"),
        classes=spark.sql("SELECT 1 AS ID, 'Shared' AS TITLE"),
        patients=spark.sql("SELECT 1 AS ID, 1 AS NATIONALITY_ID, 1 AS HearUs"),
        rooms=spark.sql("SELECT 4 AS ID, 1 AS CLASS_ID, 'R004' AS CODE"),
        beds=spark.sql("SELECT 1 AS ID, 4 AS ROOM_ID, 'B001' AS CODE"),
    )
    assert collect_sorted_rows(
        view_patients(spark, hospital), "nationality_label", "source_label"
    ) == [("Northland", "Radio")]
    assert collect_sorted_rows(
        bed_occupancy(spark, hospital), "class_name", "beds", "occupied"
    ) == [("Shared", 1, 0)]
