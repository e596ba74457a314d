"""Tests that a hot key holding a third of all rows is distributed across tasks without changing the result."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan
from wardbook import Hospital
from wardbook.operators.skew import broadcast_if_small, lookup
from wardbook.plans import facts, views

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def fixed_partitions(settings):
    """Disable adaptive query execution so that any skew mitigation comes from the library itself."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def build_skewed_key(hot_value):
    return F.when(F.col("id") % 3 == 0, F.lit(hot_value).cast("bigint")).otherwise(
        F.col("id")
    )


def get_max_partition_share(df) -> float:
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / ROW_COUNT
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_value", [4, -1, None], ids=["matched", "unmatched", "null"]
)
def test_salted_lookup_matches_plain_join(spark, how, hot_value):
    skewed_df = spark.range(ROW_COUNT).withColumn("key", build_skewed_key(hot_value))
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr(
        "int(id) AS key", "id * 7 AS value"
    )
    result_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(result_df, skewed_df.join(lookup_df, "key", how))
    assert get_max_partition_share(result_df) < 0.1


def test_lookup_skips_salting_without_hot_key_or_with_small_table(spark):
    uniform_df = spark.range(ROW_COUNT).withColumn("key", F.col("id"))
    assert "_slice" not in get_physical_plan(
        lookup(uniform_df, spark.range(ROW_COUNT).toDF("key"), ["key"])
    )
    assert "_slice" not in get_physical_plan(
        lookup(
            uniform_df.withColumn("key", build_skewed_key(1)),
            spark.range(5).toDF("key"),
            ["key"],
        )
    )


def test_broadcast_hint_is_applied_only_to_small_tables(spark):
    def is_broadcast(num_rows: int) -> bool:
        return "Broadcast" in get_physical_plan(
            spark.range(ROW_COUNT).join(broadcast_if_small(spark.range(num_rows)), "id")
        )

    assert is_broadcast(10_000) and not is_broadcast(1_000_000)


@pytest.mark.parametrize(
    "view",
    [
        views.view_visits,
        views.view_revenue_lines,
        views.view_amount_to_collect,
        views.view_collections,
    ],
)
def test_views_handle_skewed_patient_statement_and_encounter_keys(spark, view):
    def build_df(**constants):
        return spark.range(ROW_COUNT).withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )

    foreign_keys = [
        "patient_id",
        "statement_id",
        "encounter_id",
        "patient_statement_id",
        "cashier_id",
    ]
    hot_keys = dict.fromkeys(foreign_keys, build_skewed_key(0))
    hospital = Hospital.from_frames(
        spark,
        patients=build_df(gender_id=1),
        patient_visits=build_df(dealing_type=1).withColumns(hot_keys),
        patient_statement=build_df(status=3, patient_type_id=2),
        bill_services=build_df(action_id=1, net_amount=1).withColumns(hot_keys),
        statement_transactions=build_df(payment_code=1).withColumns(hot_keys),
        cashier_funds=build_df(staff_id=1),
    )
    result_df = view(spark, hospital)
    assert result_df.count() == ROW_COUNT
    assert get_max_partition_share(result_df) < 0.1


def test_hot_statement_with_many_patients_is_distributed_after_aggregation(spark):
    line_columns = {
        "statement_id": build_skewed_key(0),
        "patient_id": F.col("id"),
        "action_id": F.lit(1),
        "net_amount": F.lit(1),
    }
    hospital = Hospital.from_frames(
        spark,
        patient_statement=spark.range(ROW_COUNT).withColumn("status", F.lit(3)),
        bill_services=spark.range(ROW_COUNT).withColumns(line_columns),
    )
    totals_df = facts.sum_revenue_per_statement(hospital, "patient_id")
    assert totals_df.count() == ROW_COUNT and get_max_partition_share(totals_df) < 0.1
