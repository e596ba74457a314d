"""Shared fixtures for the Spark session and source directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_source
from wardbook import build_session
from wardbook.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # DST starts in this zone on the default reporting date, which exposes any use of time-zone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_source() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails a job just before or just after it publishes a version of ``target``."""
    original_create_text = files.create_text

    @contextmanager
    def inject_failure(target: Path, version: int, published: bool = False):
        def create_or_fail(spark, path: str, text: str) -> None:
            should_fail = path == f"{target}/_versions/{version:010d}.json"
            if published or not should_fail:
                original_create_text(spark, path, text)
            if should_fail:
                raise OSError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "create_text", create_or_fail)
            yield

    return inject_failure
