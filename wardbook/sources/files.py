"""Utilities for folders and small files on the cluster's shared file system, using the Hadoop FileSystem API."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.errors import TargetExists

_RESULTS_FOLDERS: dict[str, str] = {}
_RESULTS_LOCK = Lock()


def child(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def generate_unique_name(purpose: str) -> str:
    """Return ``purpose`` with a random suffix that makes it unique across runs."""
    return f"{purpose}_{uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_folder_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each folder that matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    folders = (status.getPath() for status in file_system.globStatus(hadoop_path) or [])
    return {
        folder.toString(): file_system.getContentSummary(folder).getLength()
        for folder in folders
    }


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read a Parquet file's column names directly from its footer, since Spark's reader would launch a job."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``TargetExists`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, child(path.rpartition("/")[0], generate_unique_name("_unfinished"))
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise TargetExists(f"{path} was written by another run")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new path that all executors can reach, below the folder named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return child(
        checkpoint_dir or _get_local_temp_folder(), generate_unique_name(purpose)
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    If ``folder`` is omitted, the files are deleted when the application exits or ``release_results`` is called.
    """
    spark = rows.sparkSession
    path = child(folder or _get_results_folder(spark), generate_unique_name("rows"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_results(spark: SparkSession) -> None:
    """Delete this application's materialized results. DataFrames backed by those files can't be used afterwards."""
    with _RESULTS_LOCK:
        if folder := _RESULTS_FOLDERS.pop(spark.sparkContext.applicationId, None):
            _delete_folder(spark, folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate results in a staging folder, which is deleted on exit."""
    folder = new_work_folder(spark, "staging")
    try:
        yield lambda rows: materialize(rows, folder)
    finally:
        _delete_folder(spark, folder)


def _get_results_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _RESULTS_LOCK:
        if app_id not in _RESULTS_FOLDERS:
            folder = new_work_folder(spark, "results")
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _RESULTS_FOLDERS[app_id] = folder
        return _RESULTS_FOLDERS[app_id]


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wardbook-")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
