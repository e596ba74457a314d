"""Read a table's files using its declared schema."""

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources.files import read_parquet_column_names
from wardbook.sources.schemas import Table

# Options for each supported file format. Malformed JSON and CSV records fail the job instead of becoming nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> DataFrame:
    """Read a file or folder, filling missing columns with defaults. Raises ``CheckFailed`` if one has no default.

    Spark would read a missing column as nulls, producing an empty report instead of an error. To catch this, the
    actual columns of the first and last files are checked against the schema.
    """
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    df = reader.load(path, schema=table.schema)
    # The public DataFrame.inputFiles() would copy every file name from the JVM into Python.
    input_files = df._jdf.inputFiles()
    missing_columns = set()
    for uri in {input_files[0], input_files[-1]} if len(input_files) else ():
        partition_columns = re.findall(r"/(\w+)=", uri)
        missing_columns |= table.left_to_default(
            [*partition_columns, *_columns(spark, unquote(uri), table, file_format)]
        )
    if not missing_columns:
        return df.select(table.columns)
    if file_format == "csv":
        read_schema = StructType(
            [field for field in table.schema if field.name not in missing_columns]
        )
        return table.conform(reader.load(path, schema=read_schema))
    return table.conform(
        df.withColumns(
            {
                name: F.coalesce(name, F.lit(table.defaults[name]))
                for name in missing_columns
            }
        )
    )


def _columns(
    spark: SparkSession, path: str, table: Table, file_format: str
) -> list[str]:
    if file_format == "parquet":
        return read_parquet_column_names(spark, path)
    if file_format == "json":
        # JSON omits null fields, so only required columns can be detected as missing.
        first_row = spark.read.text(path).filter(F.trim("value") != "").first()
        return (
            [*json.loads(first_row.value), *set(table.columns) - set(table.required)]
            if first_row
            else table.columns
        )
    return (
        spark.read.load(path, file_format, **FORMAT_OPTIONS[file_format]).columns
        or table.columns
    )
