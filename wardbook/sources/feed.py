"""Parse and validate the change feed.

Each change carries the full new row as a JSON object. Spark's JSON reader would return null for a missing field, an
explicit null and a type mismatch alike, so each field is parsed as a variant and validated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from wardbook.functions.codes import ChangeOp
from wardbook.functions.columns import any_of, decode, first_match
from wardbook.functions.money import MONEY
from wardbook.sources.schemas import TIMESTAMP_TYPE, Table

OK = "ok"

# Amounts and timestamps are serialized as strings in these formats. Ids and codes are JSON integers.
_TEXT_FORMAT_PATTERNS = {
    MONEY: r"\A-?[0-9]+\.[0-9]{2}\z",
    TIMESTAMP_TYPE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
# Enforce strict JSON syntax, but lift the parser's size and depth limits so that unknown keys can hold any value.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}


def validate_changes(feed_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add a ``verdict`` column and the typed columns of ``tables`` to every change in a single pass.

    Defaults apply to missing fields but not to explicit nulls, and unknown keys are ignored. Invalid payloads
    never fail the job. The typed columns are only meaningful where the verdict is ``ok``.
    """
    fields = F.col("_fields")
    field_types = {
        field.name: field.dataType
        for table in tables
        for field in _get_payload_fields(table)
    }
    has_invalid_value = any_of(
        _has_invalid_value(fields, data_type, field_types)
        for data_type in dict.fromkeys(field_types.values())
    )
    is_missing_required = decode(
        "source_table",
        {table.name: _is_missing_required_field(fields, table) for table in tables},
    )
    verdict = first_match(
        [
            (
                ~F.col("source_table").isin([table.name for table in tables]),
                "unknown_table",
            ),
            (~F.col("op").isin(*ChangeOp.ALL), "unknown_op"),
            (F.col("op") == ChangeOp.DELETE, OK),
            (fields.isNull(), "malformed"),
            (fields["_unreadable"] | has_invalid_value, "bad_value"),
            (is_missing_required, "missing_required"),
        ],
        OK,
    )
    typed_columns = {
        name: _cast_with_default(fields[name], name, data_type, tables)
        for name, data_type in field_types.items()
    }
    parsed_payload = decode(
        "source_table",
        {
            table.name: _parse_json_object("payload", table, list(field_types))
            for table in tables
        },
    )
    validated_df = feed_df.withColumn("_fields", parsed_payload).withColumns(
        {"verdict": verdict, **typed_columns}
    )
    # Predicate pushdown would rewrite a filter on these columns in terms of the payload, parsing it once per field.
    # Passing them through a generator stops filters from being pushed below the parsing step.
    generated_columns = F.inline(F.array(F.struct("verdict", *typed_columns)))
    return validated_df.select(
        *feed_df.columns, F.col("row_id").alias("id"), generated_columns
    )


def get_table_changes(feed_df: DataFrame, table: Table) -> DataFrame:
    """Return one table's changes with their verdicts, without deduplicating them."""
    return validate_changes(
        feed_df.filter(F.col("source_table") == table.name), [table]
    )


def is_valid_change() -> Column:
    """Return a predicate for changes that passed validation and can be applied."""
    return F.col("verdict") == OK


def _parse_json_object(
    json_column: str, table: Table, field_names: Sequence[str]
) -> Column:
    """Parse ``json_column`` into a struct of ``field_names``, or null unless it is exactly one complete JSON object.

    Only fields that belong to ``table`` are parsed. The parser stops after the first value, so the input is wrapped
    in an array between two sentinels to force it to consume everything. The sentinels hold the input's own hash, so
    an input that closes the array early cannot forge them.
    ``_unreadable`` flags a field that cannot be represented as a variant, such as an object with duplicate keys.
    """
    payload_columns = [field.name for field in _get_payload_fields(table)]
    schema = f"listed array<struct<_mark string, {', '.join(f'{name} variant' for name in payload_columns)}>>, _damage string"
    digest = F.md5(json_column)
    sentinel = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"listed":['),
        sentinel,
        F.lit(","),
        json_column,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def extract_fields(parsed: Column) -> Column:
        start_sentinel, row, end_sentinel = (
            F.get(parsed["listed"], index) for index in range(3)
        )
        is_complete = (
            (start_sentinel["_mark"] == digest)
            & (end_sentinel["_mark"] == start_sentinel["_mark"])
            & row.isNotNull()
        )
        values = (
            (
                row[name] if name in payload_columns else F.lit(None).cast("variant")
            ).alias(name)
            for name in field_names
        )
        return F.when(
            is_complete,
            F.struct(*values, parsed["_damage"].isNotNull().alias("_unreadable")),
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _JSON_OPTIONS)), extract_fields
    )[0]


def _get_payload_fields(table: Table) -> list[StructField]:
    return [field for field in table.fields if field.name != "id"]


def _has_invalid_value(
    fields: Column, data_type: DataType, field_types: dict[str, DataType]
) -> Column:
    """Return a predicate that is true if any field of type ``data_type`` has an invalid non-null value."""

    def is_invalid(value: Column) -> Column:
        variant_type = F.schema_of_variant(value)
        pattern = _TEXT_FORMAT_PATTERNS.get(data_type)
        matches_format = (
            (variant_type == "STRING") & value.cast("string").rlike(pattern)
            if pattern
            else variant_type == "BIGINT"
        )
        return (
            value.isNotNull()
            & ~F.is_variant_null(value)
            & ~(matches_format & value.try_cast(data_type).isNotNull())
        )

    return F.exists(
        F.array(
            *(fields[name] for name in field_types if field_types[name] == data_type)
        ),
        is_invalid,
    )


def _is_missing_required_field(fields: Column, table: Table) -> Column:
    required_columns = [
        field.name for field in _get_payload_fields(table) if not field.nullable
    ]
    has_explicit_null = any_of(
        F.is_variant_null(fields[name]) for name in required_columns
    )
    return has_explicit_null | any_of(
        fields[name].isNull() for name in required_columns if name not in table.defaults
    )


def _cast_with_default(
    value: Column, name: str, data_type: DataType, tables: Sequence[Table]
) -> Column:
    defaults = {
        table.name: table.defaults[name] for table in tables if name in table.defaults
    }
    typed_value = value.try_cast(data_type)
    return (
        F.when(value.isNull(), decode("source_table", defaults)).otherwise(typed_value)
        if defaults
        else typed_value
    )
