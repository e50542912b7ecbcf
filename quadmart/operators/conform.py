"""Conform incoming data to a table's declared types, length limits and defaults."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    map_keys,
    size,
    struct,
    when,
)

from quadmart.functions.conditions import (
    all_matching_labels,
    is_too_long,
    is_missing_required_value,
)
from quadmart.functions.parsing import is_text_or_null, parse_json_object, parse_as
from quadmart.model.rules import TimeDefault, Field, Table, role_flag
from quadmart.model.tables import TEXT

WHOLE_PAYLOAD = "payload"


def default_value(field: Field, now: Column) -> Column:
    """Return the value for an omitted column: its declared default, or null."""
    value = now if field.default is TimeDefault.NOW else lit(field.default)
    if field.role:
        value = when(col(role_flag(field.role)).try_cast("boolean"), value)
    return value.cast(field.type)


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add missing ``table`` columns with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    common_defaults = {
        field.name: default_value(field, now)
        for field in missing_fields
        if not field.role
    }
    role_defaults = {
        field.name: default_value(field, now) for field in missing_fields if field.role
    }
    return df.withColumns(common_defaults).withColumns(role_defaults)


def conform_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Convert columns to their declared types and list each row's invalid columns in ``unfit``.

    A value is invalid if it cannot be converted, is too long, or is null in a required column.
    Strings are parsed strictly; other types are cast.
    """

    def convert_field(field: Field) -> Column:
        raw_value = col(field.name)
        is_text = df.schema[field.name].dataType == TEXT
        return (
            parse_as(raw_value, field.type)
            if is_text
            else raw_value.try_cast(field.type)
        )

    non_null_flags = struct(
        *[col(field.name).isNotNull().alias(field.name) for field in fields]
    )
    checks = [
        (field.name, _is_invalid(field, col("_filled")[field.name])) for field in fields
    ]
    return (
        df.withColumns(
            {
                "_filled": non_null_flags,
                **{field.name: convert_field(field) for field in fields},
            }
        )
        .withColumn("unfit", all_matching_labels(checks))
        .drop("_filled")
    )


def parse_payloads(
    requests: DataFrame, fields: Sequence[Field], *, new_row: bool = True
) -> DataFrame:
    """Replace each request's JSON ``payload`` with one typed column per field.

    Also adds ``sent`` (field names present in the payload), ``unfit`` (invalid field names, or
    just "payload" if it is not a JSON object) and ``conforms``. Only JSON strings and nulls are
    accepted. For inserts (``new_row=True``), missing fields take their defaults, with
    ``received_at`` as the current time. For updates, missing fields are null.
    """
    payload = col("payload")
    raw_values = {field.name: payload[field.name].cast("string") for field in fields}

    def parse_field(field: Field) -> Column:
        parsed = parse_as(raw_values[field.name], field.type)
        if not new_row or field.default is None:
            return parsed
        default = default_value(field, col("received_at"))
        return when(payload_has_field(field.name), parsed).otherwise(default)

    def is_field_invalid(field: Field) -> Column:
        invalid = _is_invalid(field, was_filled=raw_values[field.name].isNotNull())
        invalid |= ~is_text_or_null(payload[field.name])
        return invalid if new_row else invalid & payload_has_field(field.name)

    invalid_fields = when(payload.isNull(), array(lit(WHOLE_PAYLOAD))).otherwise(
        all_matching_labels((field.name, is_field_invalid(field)) for field in fields)
    )
    return (
        requests.withColumn("payload", parse_json_object(payload))
        .withColumn("sent", map_keys(payload))
        .withColumns({field.name: parse_field(field) for field in fields})
        .withColumn("unfit", invalid_fields)
        .withColumn("conforms", size("unfit") == 0)
        .drop("payload")
    )


def payload_has_field(name: str) -> Column:
    """Check whether the parsed payload contains the field ``name``, even if its value is null."""
    return array_contains("sent", name)


def _is_invalid(field: Field, was_filled: Column) -> Column:
    return (
        (was_filled & col(field.name).isNull())
        | is_too_long(field)
        | is_missing_required_value(field)
    )
