"""Audit log of refresh runs, stored separately from the snapshot so that failures are also recorded."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from types import SimpleNamespace

from pyspark.sql import DataFrame

from wardbook.clock import in_utc
from wardbook.operators.relational import last_per_key
from wardbook.sources import files
from wardbook.sources.store import Store

_RUNS_FOLDER = "runs"
_RUN_LOG_SCHEMA = "run_id string, instant timestamp, today date, step int, status string, recorded_at timestamp, error string"

# Callback that sends an alert with the failure message of a run.
NotifyCallback = Callable[[str], None]


@contextmanager
def recorded_run(
    store: Store,
    today: date,
    instant: datetime | None = None,
    notify: NotifyCallback | None = None,
) -> Iterator[SimpleNamespace]:
    """Log the start of a run, then its failure or final ``outcome``, which the ``with`` block may override."""
    run_id = files.generate_unique_name("run")
    started_at = in_utc(instant)

    def log_status(step: int, status: str, error: str | None = None) -> None:
        entry = {
            "run_id": run_id,
            "instant": started_at.isoformat(),
            "today": today.isoformat(),
            "step": step,
            "status": status,
            "recorded_at": in_utc().isoformat(),
            "error": error,
        }
        files.create_text(
            store.spark,
            files.child(store.path, _RUNS_FOLDER, f"{run_id}_{step}.json"),
            json.dumps(entry),
        )

    run = SimpleNamespace(outcome="succeeded")
    try:
        log_status(1, "started")
        yield run
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
        try:
            log_status(2, "failed", error_message)
        finally:
            if notify:
                notify(
                    f"The refresh of {store.path} for {today} failed. {error_message}"
                )
        raise
    log_status(2, run.outcome)


def read_run_history(store: Store) -> DataFrame:
    """Return the latest status of each run. A ``started`` status means the run is in progress or was killed."""
    entries = store.spark.read.schema(_RUN_LOG_SCHEMA).json(
        files.child(store.path, _RUNS_FOLDER)
    )
    return last_per_key(entries, ["run_id"], "step").drop("step")
