"""Tests for model quality on held-out data and for the absence of target leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import build_hospital
from tests.comparing import collect_sorted_rows, run_spec
from wardbook import CheckFailed, Hospital, Store
from wardbook.models.cashier_days import (
    flag_unusual_cashier_days,
    flag_unusual_counter_days,
)
from wardbook.models.fitting import MAX_ITERATIONS
from wardbook.models.forecast import forecast_department_revenue
from wardbook.models.length_of_stay import predict_length_of_stay, score_admissions
from wardbook.models.no_show import predict_no_show, score_bookings
from wardbook.models.segments import segment_patients

FORECAST_START = date(2024, 2, 11)


@pytest.fixture(params=["awkward_source", "empty_source"])
def hard_source(request):
    return request.getfixturevalue(request.param)


def replace_where(df, condition: str, column: str, value: str):
    return df.withColumn(column, F.expr(f"if({condition}, {value}, {column})"))


def test_no_show_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_source, tmp_path
):
    predictions_df = predict_no_show(spark, large_source, tmp_path)
    labeled = predictions_df.dropna().toPandas()
    no_show_count = labeled.missed.sum()
    auc = (
        (
            labeled.probability.rank()[labeled.missed].sum()
            - no_show_count * (no_show_count + 1) / 2
        )
        / no_show_count
        / (len(labeled) - no_show_count)
    )
    assert auc >= 0.62
    assert labeled.probability.mean() == pytest.approx(labeled.missed.mean(), abs=0.05)

    model_snapshot = Store(spark, tmp_path).current()
    hospital = Hospital.from_folder(spark, large_source)
    reported_metrics = tuple(model_snapshot.read("quality").first())
    assert reported_metrics == pytest.approx(
        (len(labeled), labeled.missed.mean(), labeled.probability.mean(), auc), abs=1e-9
    )
    assert 0 < model_snapshot.notes["iterations"] < MAX_ITERATIONS
    rescored_df = score_bookings(
        hospital.appointments.where("appointment_date >= '2023-10-01'"),
        hospital,
        model_snapshot,
    )
    assert collect_sorted_rows(rescored_df, "id", "probability") == collect_sorted_rows(
        predictions_df, "id", "probability"
    )


def test_every_holdout_booking_is_scored_without_target_leakage(spark, hard_source):
    hospital = Hospital.from_folder(spark, hard_source)
    scored = predict_no_show(spark, hospital).toArrow()
    bookings = collect_sorted_rows(
        run_spec("view_appointments", hard_source),
        "id",
        "appointment_status",
        "date_key",
    )
    label_by_status = {"No Show": True, "Completed": False}
    holdout_labels = [
        (row_id, label_by_status.get(status))
        for row_id, status, day in bookings
        if day >= date(2023, 10, 1)
    ]
    assert collect_sorted_rows(scored, "id", "missed") == holdout_labels
    assert all(0 < probability < 1 for probability in scored["probability"].to_pylist())

    all_no_shows_df = replace_where(
        hospital.appointments, "appointment_date >= '2023-10-01'", "status", "5"
    )
    rescored_df = predict_no_show(
        spark, hospital.replacing(appointments=all_no_shows_df)
    )
    assert collect_sorted_rows(rescored_df, "id", "probability") == collect_sorted_rows(
        scored, "id", "probability"
    )


def test_length_of_stay_model_beats_median_baseline_on_holdout(
    spark, large_source, tmp_path
):
    predictions_df = predict_length_of_stay(spark, large_source, tmp_path)
    labeled = predictions_df.dropna().toPandas()
    stays = run_spec("view_admissions", large_source).to_pandas()
    training_stays = stays.query(
        "status == 5 and admission_date < '2023-10-01' and discharge_date < '2023-10-01'"
    )
    training_median = training_stays.length_of_stay.median()
    model_mae, baseline_mae = (
        (labeled.actual_days - prediction).abs().mean()
        for prediction in (labeled.predicted_days, training_median)
    )
    assert model_mae <= 0.9 * baseline_mae

    model_snapshot = Store(spark, tmp_path).current()
    hospital = Hospital.from_folder(spark, large_source)
    assert tuple(model_snapshot.read("quality").first()) == pytest.approx(
        (len(labeled), model_mae, baseline_mae)
    )
    rescored_df = score_admissions(
        hospital.admissions.join(predictions_df, "id", "left_semi"),
        hospital,
        model_snapshot,
    )
    assert collect_sorted_rows(
        rescored_df, "id", "predicted_days"
    ) == collect_sorted_rows(predictions_df, "id", "predicted_days")


def test_every_holdout_stay_is_scored_without_target_leakage(spark, hard_source):
    hospital = Hospital.from_folder(spark, hard_source)
    scored = predict_length_of_stay(spark, hospital).toArrow()
    admissions = run_spec("view_admissions", hard_source)
    stays = collect_sorted_rows(
        admissions, "id", "status", "date_key", "discharge_date", "length_of_stay"
    )
    assert collect_sorted_rows(scored, "id", "actual_days") == [
        (row_id, days if status == 5 and discharge_date else None)
        for row_id, status, admission_date, discharge_date, days in stays
        if status != 6 and admission_date and admission_date >= date(2023, 10, 1)
    ]
    assert all(1 <= days < np.inf for days in scored["predicted_days"].to_pylist())

    past_timestamp = "TIMESTAMP_NTZ '2020-01-01'"
    backdated_df = replace_where(
        hospital.admissions,
        "admission_date >= '2023-10-01'",
        "discharge_date",
        past_timestamp,
    )
    rescored_df = predict_length_of_stay(
        spark, hospital.replacing(admissions=backdated_df)
    )
    assert collect_sorted_rows(
        rescored_df, "id", "predicted_days"
    ) == collect_sorted_rows(scored, "id", "predicted_days")


@pytest.mark.parametrize(
    "job", [predict_no_show, predict_length_of_stay, segment_patients]
)
def test_unconverged_model_is_not_published(spark, small_source, tmp_path, job):
    with pytest.raises(CheckFailed, match="not converged"):
        job(spark, small_source, tmp_path, max_iterations=1)
    assert not Store(spark, tmp_path).current().tables


def daily_revenue(source) -> dict:
    return {
        (section_id, day): net
        for section_id, day, net in collect_sorted_rows(
            run_spec("daily_department_revenue", source)
        )
    }


def test_forecast_is_no_worse_than_four_week_weekday_average(spark, large_source):
    actuals = daily_revenue(large_source)
    model_error = baseline_error = 0.0
    for section_id, day, actual, forecast in collect_sorted_rows(
        forecast_department_revenue(spark, large_source)
    ):
        first_week_day = FORECAST_START + timedelta(
            days=(day - FORECAST_START).days % 7
        )
        baseline = (
            sum(
                float(
                    actuals.get((section_id, first_week_day - timedelta(weeks=lag)), 0)
                )
                for lag in range(1, 5)
            )
            / 4
        )
        model_error += abs(float(actual) - forecast)
        baseline_error += abs(float(actual) - baseline)
    assert 0 < model_error <= baseline_error


def test_forecast_covers_full_horizon_without_using_future_data(spark, hard_source):
    hospital = Hospital.from_folder(spark, hard_source)
    actuals = daily_revenue(hard_source)
    forecast = collect_sorted_rows(forecast_department_revenue(spark, hospital))
    section_ids = {section_id for section_id, day in actuals if day < FORECAST_START}
    expected_keys = [
        (section_id, FORECAST_START + timedelta(days=offset))
        for section_id in section_ids
        for offset in range(28)
    ]
    assert len(forecast) == len(expected_keys)
    assert {row[:2]: row[2] for row in forecast} == {
        key: actuals.get(key, 0) for key in expected_keys
    }
    assert all(0 <= row[3] < np.inf for row in forecast)

    history_df = hospital.patient_statement.where(
        f"coalesce(issue_date, created_date) < '{FORECAST_START}'"
    )
    history_only_forecast = collect_sorted_rows(
        forecast_department_revenue(
            spark, hospital.replacing(patient_statement=history_df)
        )
    )
    assert [row[3] for row in history_only_forecast] == [row[3] for row in forecast]


@pytest.mark.parametrize("tables", ["medium_source", "large_source"])
def test_segments_are_compact_and_numbered_by_revenue(spark, request, tables, tmp_path):
    patients = (
        segment_patients(spark, request.getfixturevalue(tables), tmp_path)
        .toPandas()
        .astype({"net": float})
    )
    log_features = np.log1p(patients[["visits", "admissions", "net"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(patients.segment).mean()
    squared_distances = pd.DataFrame(
        {
            segment: ((scaled_features - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )

    assert list(patients.groupby("segment").net.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (squared_distances.idxmin(axis=1) == patients.segment).mean() >= 0.98
    assert (
        squared_distances.to_numpy()[patients.index, patients.segment - 1].sum()
        <= 0.25 * (scaled_features**2).to_numpy().sum()
    )
    store = Store(spark, tmp_path)
    assert dict(
        collect_sorted_rows(store.read("scaling"), "measure", "mean")
    ) == pytest.approx(log_features.mean().to_dict())
    stored_centroids = collect_sorted_rows(
        store.read("segments"),
        "segment",
        *(f"mean_{name}_scaled" for name in centroids),
    )
    assert np.array(stored_centroids)[:, 1:] == pytest.approx(centroids.to_numpy())


def test_every_patient_is_segmented_and_identical_features_share_a_segment(
    spark, hard_source
):
    segmented = segment_patients(spark, hard_source).toArrow()
    feature_columns = ("visits", "admissions", "net")
    overview = collect_sorted_rows(
        run_spec("patient_overview", hard_source),
        "patient_id",
        "visits",
        "admissions",
        "net_revenue",
    )
    assert collect_sorted_rows(segmented, "patient_id", *feature_columns) == overview
    assert len(set(collect_sorted_rows(segmented, *feature_columns, "segment"))) == len(
        set(collect_sorted_rows(segmented, *feature_columns))
    )


def test_identical_patients_form_single_segment(spark):
    assert (
        collect_sorted_rows(
            segment_patients(spark, build_hospital(spark, patients=[{}, {}, {}])),
            "segment",
        )
        == [(1,)] * 3
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (flag_unusual_cashier_days, "statement_transactions"),
        (flag_unusual_counter_days, "counter_sales"),
    ],
)
def test_injected_anomalies_rank_highest_among_cashier_days(spark, job, table):
    # Synthetic cashiers: the second normally collects 50 times as much as the first, so that alone is not an anomaly.
    rng = random.Random(2)
    start_time = datetime(2023, 1, 1, 9)
    anomalies = {
        (1, 10): {"status": 2},
        (2, 20): {"payment_code": 2},
        (1, 30): {"amount": "5000.00"},
    }
    transactions = [
        {
            "cashier_id": cashier_id,
            "staff_id": cashier_id,
            "created_date": start_time + timedelta(days=day),
            "amount": f"{rng.uniform(50, 150) * scale:.2f}",
            "payment_code": 2 if rng.random() < 0.03 else 1,
            "status": 2 if rng.random() < 0.02 else 1,
            **(anomalies.get((cashier_id, day), {}) if index < 7 else {}),
        }
        for cashier_id, scale in ((1, 1), (2, 50))
        for day in range(90)
        for index in range(20)
    ]
    hospital = build_hospital(
        spark, **{table: transactions}, cashier_funds=[{"staff_id": 1}, {"staff_id": 2}]
    )
    ranked_days = job(spark, hospital).orderBy("priority").collect()
    top_anomalies = {
        (row.staff_id, (row.date_key - start_time.date()).days): row.reason
        for row in ranked_days[:3]
    }
    assert top_anomalies == {(1, 10): "voided", (2, 20): "refunds", (1, 30): "takings"}
    assert 3 <= sum(row.unusual for row in ranked_days) <= 6


def test_every_cashier_day_has_finite_score_and_unique_rank(spark, hard_source):
    cashier_days = flag_unusual_cashier_days(spark, hard_source).toPandas()
    assert sorted(cashier_days.priority) == list(range(1, len(cashier_days) + 1))
    assert np.isfinite(cashier_days.score).all() and cashier_days.reason.notna().all()
    assert (
        cashier_days.transactions.sum()
        == Hospital.from_folder(spark, hard_source).statement_transactions.count()
    )
