"""Tests for business rules against hand-computed results. Columns prefixed with ``=`` hold expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import build_hospital, parse_rows
from tests.comparing import assert_same_rows, collect_sorted_rows
from wardbook.functions.measures import (
    appointment_measures,
    collection_measures,
    revenue_measures,
    revenue_split_measures,
)
from wardbook.plans import views
from wardbook.plans.accounts import collections_balance_by_patient
from wardbook.plans.comparison import revenue_year_over_year
from wardbook.plans.outpatients import new_vs_returning_visits
from wardbook.plans.sql_layer import publish_view_layer

CODES = """
    id,group_code,title,is_active
    1,COUNTRY,Northland,true
    2,COUNTRY,Southland,false
    3,HEAR_US,Radio,true
    4,HEAR_US,Leaflet,false
    5,hear_us ,Poster,true
"""
PATIENTS = """
    id,gender_id,birth_date,nationality_id,hear_us,=age,=age_group,=gender,=nationality_label,=source_label
    1,1,2007-01-01,1,3,17,0 - 17,Male,Northland,Radio
    2,2,2006-12-31,2,,18,18 - 34,Female,Southland,Not Specified
    3,,,,4,,65+,-,Not Specified,Not Specified
    4,3,1990-06-01,99,5,34,18 - 34,-,Not Specified,Not Specified
    5,1,1989-12-31,3,1,35,35 - 49,Male,Not Specified,Not Specified
    6,2,1975-01-01,1,3,49,35 - 49,Female,Northland,Radio
    7,1,1974-12-31,1,3,50,50 - 64,Male,Northland,Radio
    8,2,1960-02-29,1,3,64,50 - 64,Female,Northland,Radio
    9,1,1959-12-31,1,3,65,65+,Male,Northland,Radio
"""
VISITS = """
    id,patient_id,dealing_type,status,visit_date,=date_key,=gender
    1,1,1,2,2024-01-05 09:00,2024-01-05,Male
    2,1,2,2,2024-02-01 10:00,2024-02-01,Male
    3,2,1,1,2024-03-01 23:59,2024-03-01,Female
    4,99,,2,2023-01-20 00:00,2023-01-20,-
"""
ADMISSIONS = """
    id,patient_id,dealing_type,status,admission_date,discharge_date,=length_of_stay,=admission_status
    1,2,2,5,2024-01-01 23:00,2024-01-03 01:00,2,Final Discharge
    2,3,1,6,2024-01-10 00:00,2024-01-10 00:00,0,Canceled
    3,4,1,5,2024-02-01 08:00,2024-02-01 18:00,1,Final Discharge
    4,5,2,5,2024-02-05 00:00,2024-02-03 00:00,1,Final Discharge
    5,9,1,1,2024-03-10 01:00,,1,In-Hospital
    6,6,2,2,2024-03-05 23:00,,5,Release Permission
    7,7,2,3,2024-03-12 00:00,,-2,Drug Card Closed
    8,8,2,4,,,,Finance Settled
    9,1,2,,2024-03-01 00:00,,9,None
"""
STATEMENTS = """
    id,patient_id,patient_type_id,encounter_id,status,issue_date,created_date
    1,1,2,1,3,2024-01-05 09:00,2024-01-05 09:00
    2,1,2,2,3,2024-02-01 10:00,2024-02-01 10:00
    3,2,2,3,1,,2024-03-01 11:00
    4,99,2,4,3,2023-01-20 08:00,2023-01-20 08:00
    10001,2,1,1,3,2024-01-03 01:00,2024-01-01 23:00
    10002,3,1,2,4,,2024-01-10 00:00
    10003,4,1,3,3,2024-02-01 18:00,2024-02-01 08:00
    20001,5,3,1,3,,2024-02-15 10:00
"""
# Line 4 belongs to uninsured admission 1, which shares its encounter id with insured visit 1.
# Lines without an expected revenue type are excluded from revenue.
LINES = """
    id,statement_id,encounter_id,action_id,payer_id,net_amount,discount_amt,status,=revenue_type,=billing_date
    1,1,1,1,3,80.00,8.00,1,Credit,2024-01-05
    2,1,1,2,,20.00,0.00,1,Copayment,2024-01-05
    3,2,2,3,,50.00,5.00,1,Cash,2024-02-01
    4,10001,1,4,,300.00,0.00,1,Cash,2024-01-03
    5,3,3,5,,30.00,0.00,1,,
    6,10002,2,6,,70.00,0.00,1,,
    7,2,2,7,,-10.00,0.00,1,,
    8,2,2,,,15.00,0.00,1,,
    9,2,2,9,,25.00,0.00,2,,
    10,2,2,10,0,12.00,0.00,1,Cash,2024-02-01
    11,4,4,11,,100.00,0.00,1,Cash,2023-01-20
    12,2,2,12,,0.00,0.00,1,Cash,2024-02-01
    13,20001,1,13,,40.00,0.00,1,Cash,2024-02-15
    14,10003,3,14,,60.00,0.00,1,Copayment,2024-02-01
    15,2,2,15,5,10.00,0.00,1,Credit,2024-02-01
    16,777,1,16,,9.00,0.00,1,,
"""
TRANSACTIONS = """
    id,patient_statement_id,amount,payment_code,payment_type,cashier_id,status,=payment_method_label,=cashier_name
    1,1,20.00,1,1,1,1,Cash,Second Clerk
    2,2,50.00,1,3,2,1,Credit Card,First Clerk
    3,2,10.00,2,1,2,1,Cash,First Clerk
    4,10001,100.00,4,4,9,1,Bank Transfer,
    5,2,5.00,3,1,1,1,,
    6,2,5.00,1,1,1,2,,
    7,777,7.00,1,9,1,1,,Second Clerk
    8,20001,15.00,1,2,9,1,Cheque,
"""
APPOINTMENTS = """
    id,patient_id,status,appointment_date,=patient_id,=appointment_status
    1,1,1,2024-03-09 23:59,1,No Show
    2,1,2,2024-03-01 09:00,1,No Show
    3,2,1,2024-03-10 08:00,2,Booked
    4,2,2,2024-03-11 09:00,2,Confirmed
    5,3,3,2024-02-01 09:00,3,Completed
    6,4,6,2024-02-02 09:00,4,Completed
    7,5,4,2024-02-03 09:00,5,Cancelled
    8,6,5,2024-02-04 09:00,6,No Show
    9,,7,2024-02-05 09:00,-1,
"""


@pytest.fixture(scope="module")
def hospital(spark):
    return build_hospital(
        spark,
        codes=CODES,
        staff=[{"full_name": "First Clerk"}, {"full_name": "Second Clerk"}],
        cashier_funds=[{"staff_id": 2}, {"staff_id": 1}],
        patients=PATIENTS,
        patient_visits=VISITS,
        admissions=ADMISSIONS,
        patient_statement=STATEMENTS,
        bill_services=LINES,
        statement_transactions=TRANSACTIONS,
        appointments=APPOINTMENTS,
    )


@pytest.mark.parametrize(
    "view, rows",
    [
        pytest.param(views.view_patients, PATIENTS, id="patients"),
        pytest.param(views.view_visits, VISITS, id="visits"),
        pytest.param(views.view_admissions, ADMISSIONS, id="admissions"),
        pytest.param(views.view_revenue_lines, LINES, id="revenue"),
        pytest.param(views.view_collections, TRANSACTIONS, id="collections"),
        pytest.param(views.view_appointments, APPOINTMENTS, id="appointments"),
    ],
)
def test_view_returns_expected_values_and_filters_excluded_rows(
    spark, hospital, view, rows
):
    expected = {
        int(row["id"]): {name[1:]: row[name] for name in row if name[0] == "="}
        for row in parse_rows(rows)
    }
    actual = {
        row.id: {
            name: None if row[name] is None else str(row[name])
            for name in expected[row.id]
        }
        for row in view(spark, hospital).collect()
    }
    assert actual == {
        row_id: values for row_id, values in expected.items() if any(values.values())
    }


def test_amount_to_collect_includes_open_statements_and_excludes_payer_lines(
    spark, hospital
):
    amounts_owed = collect_sorted_rows(
        views.view_amount_to_collect(spark, hospital), "total_to_collect"
    )
    assert [amount for (amount,) in amounts_owed] == [0, 20, 30, 40, 50, 60, 100, 300]


def test_measures_aggregate_without_grouping(spark, hospital):
    revenue_df = views.view_revenue_lines(spark, hospital)
    assert revenue_df.agg(*revenue_measures()).first() == (10, 685, 13, 672)
    assert revenue_df.agg(*revenue_split_measures()).first()[:4] == (672, 502, 90, 80)
    assert views.view_collections(spark, hospital).agg(
        *collection_measures()
    ).first() == (6, 92, 100, 10, 182)
    appointment_metrics = (
        views.view_appointments(spark, hospital).agg(*appointment_measures()).first()
    )
    assert appointment_metrics == (9, 2, 1, 3, 2, 2 / 6, 1 / 6, 3 / 6)


def test_reports_match_hand_computed_totals(spark, hospital):
    assert collections_balance_by_patient(spark, hospital).groupBy().sum(
        "to_collect", "balance"
    ).first() == (600, 418)
    assert new_vs_returning_visits(spark, hospital).groupBy().sum(
        "new_visits", "returning_visits"
    ).first() == (3, 1)
    monthly_df = revenue_year_over_year(spark, hospital).filter(
        "grain = 'month' and year(period_start) = 2024"
    )
    assert collect_sorted_rows(
        monthly_df, "period_start", "net", "variance", "variance_ratio", "direction"
    ) == [
        (date(2024, 1, 1), Decimal("400.00"), Decimal("300.00"), 3.0, "up"),
        (date(2024, 2, 1), Decimal("172.00"), None, None, None),
    ]


def test_published_views_use_given_reporting_date(spark, hospital):
    reporting_date = date(2025, 3, 11)
    result_df = publish_view_layer(
        spark,
        hospital,
        reporting_date,
        "SELECT length_of_stay FROM view_admissions WHERE id = 5",
    )
    assert collect_sorted_rows(result_df) == [(366,)]
    for name, view_df in views.build_all_views(spark, hospital, reporting_date).items():
        assert spark.catalog.getTable(name).isTemporary
        assert_same_rows(spark.table(name), view_df)
    assert spark.table("view_patients").filter("id = 1").first().age_group == "18 - 34"
    assert (
        spark.table("view_appointments").filter("id = 4").first().appointment_status
        == "No Show"
    )
