"""Tests for physical plan properties that determine whether a job scales to large tables."""

import inspect
import re

import pytest

from tests.comparing import get_physical_plan
from wardbook.jobs import get_source_jobs
from wardbook.plans import revenue, views
from wardbook.quality.sampling import sample_receipts_for_audit

READ_ONLY_JOBS = [
    name
    for name, job in get_source_jobs().items()
    if "target" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_forced_large_table_broadcast(
    spark, settings, small_source, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(get_source_jobs()[name](spark, small_source))
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas|InArrow", plan)
    broadcast_tables = re.findall(
        r"BroadcastExchange.*?(\w+)\.parquet", plan, re.DOTALL
    )
    assert len(broadcast_tables) == plan.count("BroadcastExchange") and set(
        broadcast_tables
    ) <= {"codes", "staff"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_physical_plan(revenue.revenue_summary(spark, small_source))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "bill_services" in line
    )
    assert "EqualTo(status,1)" in scan and "GreaterThanOrEqual(net_amount,0.00)" in scan
    assert not re.search("created_date|patient_id|staff_id|section_id", scan)


@pytest.mark.parametrize(
    "view", [views.view_admissions, views.view_appointments, views.view_patients]
)
def test_views_over_one_large_table_do_not_shuffle(spark, small_source, view):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        view(spark, small_source)
    )


@pytest.mark.parametrize(
    "job", [revenue.top_services_per_department, sample_receipts_for_audit]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_source, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, small_source))
    )
