"""Atomic, versioned Parquet output using the write-audit-publish pattern.

Plain Parquet has no transactions, and overwriting a folder destroys the old table before the new one is
complete. Every write therefore goes to a new folder, and a manifest lists the folders that make up each table::

    <target>/<table>/write=<unique>/month=2024-03-01/part-....parquet
    <target>/_versions/0000000007.json

Readers use the latest manifest. Nothing is overwritten or deleted, so a job that fails midway leaves the
previous version readable and can safely be rerun. Concurrent writes to the same target are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from os import PathLike, fspath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources import files

Target = str | PathLike | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FOLDER_BYTES = 32 * 2**20
_MAX_SMALL_FOLDERS = 16


class StoreVersion:
    """A snapshot of a target's tables at one version, with the metadata (``notes``) published alongside them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str, **partitions: Collection) -> dict[str, int]:
        """Return a table's folders and their sizes in bytes, optionally filtered by partition (``month=[...]``)."""
        if name not in self:
            raise LookupError(
                f"{self.path} has no table {name}; it has {sorted(self.tables)}"
            )
        if not set(partitions) <= set(self.tables[name]["partition_by"]):
            raise ValueError(f"{name} is not partitioned by {', '.join(partitions)}")
        filters = [
            {_format_partition_name(column, value) for value in values}
            for column, values in partitions.items()
        ]
        return {
            folder: size
            for folder, size in self.tables[name]["folders"].items()
            if all(
                partition_names.intersection(folder.split("/"))
                for partition_names in filters
            )
        }

    def read(self, name: str, **partitions: Collection) -> DataFrame:
        """Read a table. A filter such as ``month=[...]`` prunes other partitions without listing or opening them."""
        return self._read(name, self.folders(name, **partitions))

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        table_metadata = self.tables[name]
        schema = StructType.fromJson(table_metadata["schema"])
        paths = [files.child(self.path, folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if table_metadata["partition_by"]:
            reader = reader.option("basePath", files.child(self.path, name))
        return reader.parquet(*paths).select(schema.names)


class DraftVersion(StoreVersion):
    """The next, unpublished version. Reads include its staged writes, so they can be validated before publishing."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Replace the table's contents with ``rows``.

        Rows are rebalanced so that each partition has a few evenly sized files, even when partitions are skewed.
        Pass ``gather=False`` to skip that shuffle when rows are already clustered by partition.
        """
        self._describe(
            name,
            rows.schema,
            partition_by,
            self._write(name, rows, partition_by, gather),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Append ``rows`` to a table, creating it if needed. Small appends are compacted once too many accumulate."""
        existing_folders = self.folders(name) if name in self else {}
        self._describe(
            name,
            rows.schema,
            partition_by,
            existing_folders | self._write(name, rows, partition_by, gather),
        )
        to_compact = _find_folders_to_compact(self.folders(name))
        if to_compact:
            self._exchange(
                name,
                to_compact,
                self._write(
                    name, self._read(name, to_compact), partition_by, gather=True
                ),
            )

    def clear(self, name: str, **partitions: Collection) -> None:
        """Drop the given partitions from a table."""
        self._exchange(name, self.folders(name, **partitions), {})

    def replace_partitions(
        self, name: str, rows: DataFrame, gather: bool = True, **partitions: Collection
    ) -> None:
        """Replace the given partitions with ``rows``. Any of them that receives no rows is left empty."""
        self.clear(name, **partitions)
        self.append(name, rows, self.tables[name]["partition_by"], gather)

    def route(
        self, rows: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables, such as a table and its quarantine table, in a single pass over ``rows``.

        ``destination`` gives each row's table name, and ``tables`` maps each table name to its columns.
        """
        folder_sizes = self._write(
            "routed",
            rows.withColumn("destination", destination),
            ["destination"],
            False,
        )
        for name, columns in tables.items():
            table_folders = {
                folder: size
                for folder, size in folder_sizes.items()
                if folder.endswith(f"/destination={name}")
            }
            self._describe(
                name,
                StructType([rows.schema[column] for column in columns]),
                (),
                table_folders,
            )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str], gather: bool
    ) -> dict[str, int]:
        folder = files.child(name, f"write={files.generate_unique_name('w')}")
        path = files.child(self.path, folder)
        if partition_by and gather:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        folder_sizes = files.get_folder_sizes(
            self.spark, path + "/*=*" * len(partition_by)
        )
        return {
            leaf_path[leaf_path.rindex(folder) :]: size
            for leaf_path, size in folder_sizes.items()
        }

    def _exchange(
        self, name: str, old_folders: Collection[str], new_folders: dict[str, int]
    ) -> None:
        retained_folders = {
            folder: size
            for folder, size in self.folders(name).items()
            if folder not in old_folders
        }
        self.tables[name]["folders"] = retained_folders | new_folders

    def _describe(
        self, name: str, schema: StructType, partition_by: Sequence[str], folders: dict
    ) -> None:
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": folders,
        }


class Store:
    """The published tables in one target folder."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = fspath(path)
        if set(self.path) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read {self.path} as a pattern; choose a plain folder name"
            )
        manifest_paths = files.matching(
            spark, files.child(self.path, "_versions", "*.json")
        )
        self._number = max(
            (
                int(file.rpartition("/")[2].removesuffix(".json"))
                for file in manifest_paths
            ),
            default=0,
        )

    def current(self) -> StoreVersion:
        """Return a snapshot of the latest version, which stays readable after newer versions are published."""
        while files.exists(self.spark, self._version_file(self._number + 1)):
            self._number += 1
        if self._number == 0:
            return StoreVersion(self.spark, self.path, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, self._version_file(self._number))
        )
        return StoreVersion(
            self.spark, self.path, manifest["tables"], manifest["notes"]
        )

    def read(self, name: str, **partitions: Collection) -> DataFrame:
        """Read a table from the latest version."""
        return self.current().read(name, **partitions)

    def start_with(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        """Initialize a table with ``rows`` and publish it, unless the table already exists."""
        with self.publishing() as draft:
            if name not in draft:
                draft.replace(name, rows, partition_by, gather)

    @contextmanager
    def publishing(self) -> Iterator[DraftVersion]:
        """Yield a draft, and publish it if it changed and the block exits without an exception."""
        base_version = self.current()
        manifest_path = self._version_file(self._number + 1)
        draft = DraftVersion(
            self.spark,
            self.path,
            deepcopy(base_version.tables),
            deepcopy(base_version.notes),
        )
        yield draft
        if (draft.tables, draft.notes) != (base_version.tables, base_version.notes):
            files.create_text(
                self.spark,
                manifest_path,
                json.dumps({"tables": draft.tables, "notes": draft.notes}),
            )

    def retired_folders(self) -> list[str]:
        """Return the write folders that the latest version does not reference, for a retention policy to expire.

        The result can include folders that readers of older versions still need, and a running job's unpublished writes.
        """
        version = self.current()
        referenced_writes = {
            folder.split("/")[1]
            for name in version.tables
            for folder in version.folders(name)
        }
        write_paths = files.matching(self.spark, files.child(self.path, "*", "write=*"))
        return [
            path
            for path in write_paths
            if path.rpartition("/")[2] not in referenced_writes
        ]

    def _version_file(self, version_number: int) -> str:
        return files.child(self.path, "_versions", f"{version_number:010d}.json")


def open_store(spark: SparkSession, target: Target, purpose: str) -> Store:
    """Open the store at ``target``, or create one in the cluster's shared work folder if no target is given."""
    return Store(spark, target or files.new_work_folder(spark, purpose))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def _find_folders_to_compact(folder_sizes: Mapping[str, int]) -> set[str]:
    """Return the small folders of every partition that has more than ``_MAX_SMALL_FOLDERS`` of them."""
    small_folders = {
        folder: tuple(folder.split("/")[2:])
        for folder, size in folder_sizes.items()
        if size < _SMALL_FOLDER_BYTES
    }
    counts_by_partition = Counter(small_folders.values())
    return {
        folder
        for folder, partition in small_folders.items()
        if counts_by_partition[partition] > _MAX_SMALL_FOLDERS
    }


def _format_partition_name(column: str, value: Any) -> str:
    return f"{column}={_NULL_PARTITION if value is None else value}"
