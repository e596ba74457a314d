"""Shard a corpus by Hilbert curve clustering on its metadata, using only built-in Spark functions.

Rows that are adjacent on the curve are close in every dimension, so each shard covers a narrow range of each one.
A reader that filters on any dimension can then skip most files based on their statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardbook.llm.frames import PassthroughFrame, Stage, steps, text_or_empty
from wardbook.operators.sequences import with_preceding_totals
from wardbook.sources.files import materialize

ROW_OVERHEAD_BYTES = 8

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def stored_size_bytes(text_column: str = "text") -> Column:
    """Return the UTF-8 size of a text in bytes (0 for null), plus the size of its length field."""
    return F.octet_length(text_or_empty(text_column)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str],
    size: Column,
    alike: Column | None = None,
    bits: int = 8,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sort all rows along a Hilbert curve over ``dimensions`` and split them into shards of near-equal size.

    Each dimension is quantised into ``2 ** bits`` cells using exact quantiles. Numeric columns are compared by value
    and all others as strings. Adds ``curve_index``, ``shard`` (0-based) and ``slot`` (the consecutive 0-based position
    within the shard). A shard's total ``size`` differs from the mean by at most the size of the largest row; with a
    constant size, row counts differ by at most one.

    Within a cell, rows are sorted by a hash of ``alike``, which co-locates identical texts, and then by a hash of their
    ID. A skewed cell is therefore split across tasks and shards like any other range. Rows that tie on all of these
    and on size are distributed by input partition. The rows are shuffled once, and apart from the order of such ties,
    the result does not depend on the input partitioning.

    Nulls go to the lowest cell, and a size that is null or below 1 is treated as 1. IDs may be null or duplicated, and
    duplicate rows get consecutive positions. Some shards may be empty if there are few rows or one very large row.
    Empty input produces empty output. Other columns pass through unless their names clash with an output column.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 63 or bits > 16:
        raise ValueError(
            "Give at least one shard and one dimension, with up to 16 bits each and 62 in all"
        )
    dimension_columns = {
        f"value_{i}": _cast_to_sortable(docs, name) for i, name in enumerate(dimensions)
    }
    passthrough = PassthroughFrame(
        docs,
        **dimension_columns,
        size=F.greatest(size.cast("long"), F.lit(1)),
        likeness=F.hash(F.lit(0) if alike is None else alike),
        tie=F.xxhash64(id_column),
        origin=F.spark_partition_id(),
    )
    with steps(docs.sparkSession) as stage:
        boundaries = _compute_cell_boundaries(
            passthrough.rows, list(dimension_columns), bits, stage
        )
        curve_index = hilbert_index(
            [
                _find_cell_index(F.col(name), boundaries[name], bits)
                for name in dimension_columns
            ],
            bits,
        )
        indexed_df = passthrough.rows.withColumn("curve_index", curve_index).drop(
            *dimension_columns
        )
        sorted_df = _sort_with_position(
            indexed_df, "curve_index", "likeness", "tie", "size", "origin"
        )
        sorted_df = materialize(sorted_df.drop("likeness", "tie", "origin"))
        ranges_df = materialize(_compute_shard_ranges(sorted_df, num_shards))
    # Safe to broadcast: ranges start only at shard or partition boundaries, so there are at most shards + partitions.
    sharded_df = sorted_df.join(F.broadcast(ranges_df), "part").filter(
        F.col("position").between(F.col("low"), F.col("high"))
    )
    return passthrough.deliver(
        sharded_df,
        "curve_index",
        "shard",
        slot=F.col("first_slot") + F.col("position") - F.col("low"),
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point with coordinates below ``2 ** bits``, following Skilling (2004)."""
    steps = [
        (bit, axis) for bit in reversed(range(bits)) for axis in range(len(coordinates))
    ]
    steps = F.array(
        *(
            F.struct(F.lit(1 << bit).alias("mask"), F.lit(axis).alias("axis"))
            for bit, axis in steps
        )
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["mask"]) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the current bit is set; otherwise swap them with the current axis's."""
        low_mask = step["mask"] - 1
        swap_mask = F.when(
            ~is_bit_set(point, step),
            point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_mask),
        )

        def update_coordinate(value: Column, axis: Column) -> Column:
            xor_mask = F.when(axis == 0, F.coalesce(swap_mask, low_mask)).when(
                axis == step["axis"], swap_mask
            )
            return value.bitwiseXOR(F.coalesce(xor_mask, F.lit(0)))

        return F.transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + index.bitwiseAND(1).bitwiseXOR(
                is_bit_set(point, step).cast("long")
            )

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps,
        F.array(*coordinates).cast("array<int>"),
        invert_or_swap,
        decode_gray_code,
    )


def _cast_to_sortable(docs: DataFrame, name: str) -> Column:
    is_numeric = isinstance(docs.select(name).schema[0].dataType, NumericType)
    return F.col(name).cast("double" if is_numeric else "string")


def _sort_with_position(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort and add an increasing ``position``, consecutive within each ``part``. Materialize the result before use."""
    positioned_df = df.orderBy(*sort_columns).withColumn(
        "position", F.monotonically_increasing_id()
    )
    return positioned_df.withColumn("part", F.shiftright("position", _ROW_BITS))


def _with_size_bucket(sorted_df: DataFrame, num_buckets: int) -> DataFrame:
    """Split sorted rows into buckets of equal total ``size``, adding ``run``: the bucket of each row's midpoint."""
    total_size = sorted_df.agg(F.sum("size")).first()[0] or 1
    doubled_midpoint = (2 * F.col("size_before") + F.col("size")).cast("decimal(20)")
    bucket = F.call_function(
        "div", doubled_midpoint * num_buckets, F.lit(2 * total_size)
    ).cast("int")
    return with_preceding_totals(
        sorted_df, [], [[F.col("part")], [F.col("position")]], ["size"]
    ).withColumn("run", bucket)


def _compute_shard_ranges(sorted_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the position range (``low`` to ``high``) and its ``first_slot`` for each shard and partition."""
    length = F.col("high") - F.col("low") + 1
    return (
        _with_size_bucket(sorted_df.select("part", "position", "size"), num_shards)
        .groupBy("part", F.col("run").alias("shard"))
        .agg(F.min("position").alias("low"), F.max("position").alias("high"))
        .withColumn(
            "first_slot",
            F.sum(length).over(Window.partitionBy("shard").orderBy("part")) - length,
        )
    )


def _compute_cell_boundaries(
    df: DataFrame, columns: list[str], bits: int, stage: Stage
) -> dict[str, list]:
    """Return each dimension's boundaries: for every cell except the lowest, the minimum value in that cell or above.

    All dimensions have the same total size, so they can be concatenated and bucketed in a single pass.
    """
    is_numeric = {name: dtype == "double" for name, dtype in df.dtypes}

    def to_struct(axis: int, name: str) -> Column:
        number, label = (
            (F.col(name), F.lit("")) if is_numeric[name] else (F.lit(0.0), F.col(name))
        )
        return F.struct(
            F.lit(axis).alias("axis"), number.alias("number"), label.alias("label")
        )

    key_columns = ["axis", "number", "label"]
    unpivoted_df = df.select(
        "size",
        F.inline(
            F.array(*(to_struct(axis, name) for axis, name in enumerate(columns)))
        ),
    )
    sorted_df = stage(
        _sort_with_position(
            unpivoted_df.groupBy(*key_columns).agg(F.sum("size").alias("size")),
            *key_columns,
        )
    )
    minima_df = (
        _with_size_bucket(sorted_df, len(columns) << bits)
        .dropna()
        .groupBy("run")
        .agg(F.min(F.struct(*key_columns)))
    )
    boundaries = {name: [] for name in columns}
    for bucket, (axis, number, label) in sorted(minima_df.collect()):
        axis_boundaries = boundaries[columns[axis]]
        axis_boundaries += [number if is_numeric[columns[axis]] else label] * (
            bucket - (axis << bits) - len(axis_boundaries)
        )
    return boundaries


def _find_cell_index(value: Column, boundaries: list, bits: int) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search."""

    def advance(cell: Column, stride: Column) -> Column:
        return F.when(
            F.get(F.lit(boundaries), cell + stride - 1) <= value, cell + stride
        ).otherwise(cell)

    return (
        F.aggregate(
            F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), advance
        )
        if boundaries
        else F.lit(0)
    )
