"""Tests for the command-line interface."""

from datetime import date, datetime, timezone

import pytest

from tests.building import write_source
from wardbook import clock
from wardbook.cli import build_parser, main
from wardbook.jobs import all_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


@pytest.mark.parametrize(
    "arguments, name, value",
    [
        ("view_patients --today 2025-01-02", "today", date(2025, 1, 2)),
        (
            "inpatient_episodes --now 2025-01-02T03:04",
            "now",
            datetime(2025, 1, 2, 3, 4),
        ),
        ("refresh_to_collect_window --months 2024-05-01", "months", [date(2024, 5, 1)]),
        ("import_revenue_period --columns id payer_id", "columns", ["id", "payer_id"]),
        ("sample_receipts_for_audit --seed 7", "seed", 7),
        ("mark_occupied_beds --consistent", "consistent", True),
        (
            "refresh_for_local_day --target t --time-zone UTC --instant 2025-01-02",
            "instant",
            datetime(2025, 1, 2),
        ),
    ],
)
def test_options_are_parsed_to_parameter_types(arguments, name, value):
    assert (
        getattr(
            build_parser().parse_args([*arguments.split(), "--source", "anywhere"]),
            name,
        )
        == value
    )


@pytest.mark.parametrize(
    "job", ["refresh_daily_snapshot", "inpatient_episodes", "publish_catalog_views"]
)
def test_date_dependent_job_requires_date_or_time_zone(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--source", "anywhere"])
    assert "--time-zone is required" in capsys.readouterr().err


def test_time_zone_determines_current_date(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        clock, "in_utc", lambda _: datetime(2030, 1, 11, 3, tzinfo=timezone.utc)
    )
    source = write_source(tmp_path, admissions=[{"admission_date": "2030-01-01"}])
    for time_zone, expected_days in (("America/New_York", 9), ("Asia/Tokyo", 10)):
        assert (
            main(["view_admissions", "--source", source, "--time-zone", time_zone]) == 0
        )
        assert f"|2030-01-01|{expected_days} " in capsys.readouterr().out


def test_result_is_printed_or_written_to_output_path(
    spark, small_source, tmp_path, capsys
):
    assert main(["appointment_status_counts", "--source", small_source]) == 0
    assert "|status|bookings|" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path / "counts"), "--output-format", "csv"]
    assert (
        main(["appointment_status_counts", "--source", small_source, *output_args]) == 0
    )
    assert (
        next((tmp_path / "counts").glob("*.csv"))
        .read_text()
        .startswith("status,bookings\n1,")
    )


def test_job_error_returns_exit_code_and_prints_message(
    spark, small_source, tmp_path, capsys
):
    (tmp_path / "his_core").mkdir()
    assert (
        main(
            [
                "load_hospital_database",
                "--source",
                small_source,
                "--target",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert (
        "Refusing to load over existing namespaces: his_core" in capsys.readouterr().err
    )
