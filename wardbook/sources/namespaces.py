"""Create namespaces and register external tables in the session catalog."""

from pyspark.sql import SparkSession

from wardbook.sources import files
from wardbook.sources.store import StoreVersion


def create_namespace(
    spark: SparkSession, name: str, folder: str, comment: str = ""
) -> None:
    """Create a namespace located at ``<folder>/<name>`` if it doesn't already exist."""
    sql_params = {
        "name": name,
        "comment": comment,
        "location": files.qualify_path(spark, files.child(folder, name)),
    }
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) COMMENT :comment LOCATION :location",
        sql_params,
    )


def register_table(version: StoreVersion, stored_name: str, catalog_name: str) -> None:
    """Register a single-folder stored table as ``catalog_name``, or update its location if already registered."""
    spark = version.spark
    (location,) = (
        files.qualify_path(spark, files.child(version.path, folder))
        for folder in version.folders(stored_name)
    )
    if spark.catalog.tableExists(catalog_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            {"name": catalog_name, "location": location},
        )
    else:
        spark.catalog.createTable(
            catalog_name, location, "parquet", version.read(stored_name).schema
        )
