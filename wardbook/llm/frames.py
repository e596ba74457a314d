"""DataFrame helpers shared by the operators: column passthrough, document keys and staging of intermediate tables."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName
from wardbook.session import setting
from wardbook.sources.files import staging

Stage = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents are keyed by ID plus a hash of the text, since IDs may be null or duplicated.
DOCUMENT_KEY = ["id", "version"]


class PassthroughFrame:
    """Passes the input columns through an operator without column name collisions.

    ``rows`` holds the input columns under numbered aliases, plus the ``working_columns`` under the operator's names.
    """

    def __init__(self, source: DataFrame, /, **working_columns: Column):
        self._names = {f"_carried_{i}": name for i, name in enumerate(source.columns)}
        self.rows = source.select("*", *working_columns.values()).toDF(
            *self._names, *working_columns
        )

    def deliver(self, rows: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
        """Select the input columns under their original names, then the outputs, which replace same-named inputs."""
        outputs = {name: F.col(name) for name in kept} | computed
        inputs = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in outputs
        ]
        return rows.select(
            *inputs, *(column.alias(name) for name, column in outputs.items())
        )


@contextmanager
def steps(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages an intermediate table in shared storage until the context exits.

    A step's shuffle files are deleted as soon as its table is written, since later steps and retries read the table.
    """
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ), staging(spark) as stage:
        yield stage


def compute_split_size(
    rows: DataFrame, work: ColumnOrName, max_size: int, dimensions: int = 1
) -> int:
    """Return the split size for skewed groups: total ``work`` per shuffle partition, clamped to a safe range.

    The range is ``max_size // 32`` to ``max_size``, so splits fit in memory and shrink as parallelism grows. Pairwise
    work has two ``dimensions``; its splits are square tiles, and the side length is returned.
    """
    total_work = rows.agg(F.sum(work)).first()[0] or 0
    split_size = (total_work / rows.sparkSession._jconf.numShufflePartitions()) ** (
        1 / dimensions
    )
    return max(min(int(split_size), max_size), max_size // 32, 1)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions."""
    return spark.sparkContext.broadcast(PickledByValue(value))


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Yield a ``broadcast`` variable and destroy it on exit to free executor memory."""
    broadcast_var = broadcast(spark, value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


class PickledByValue:
    """Serializes a value with cloudpickle and unpickles as that value.

    A plain broadcast pickles classes by reference, and executors may be unable to import them.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keyed_text_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Return non-null expressions for the ``DOCUMENT_KEY`` columns and ``text``."""
    return {
        "id": F.coalesce(F.col(id_column).cast("long"), F.lit(0)),
        "version": F.xxhash64(F.col(id_column).isNull(), text_or_empty(text_column)),
        "text": text_or_empty(text_column),
    }


def word_count(column: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
