"""Strict parsing of text payloads sent by applications."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    schema_of_variant,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_json_object(text: Column) -> Column:
    """Parse exactly one complete JSON object into a map of variants; return null otherwise.

    A map distinguishes a missing field from an explicit null. ``from_json`` ignores content after
    the first value, so the text is wrapped in an array with a sentinel as the second element. The
    sentinel is the text's own digest, which the text cannot contain, so it is parsed in that
    position only if there is no trailing content.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))

    def unwrap_if_valid(values: Column) -> Column:
        return when(map_contains_key(get(values, 1), sentinel), get(values, 0))

    parsed = from_json(wrapped, "array<map<string,variant>>", _STRICT_JSON)
    return get(transform(array(parsed), unwrap_if_valid), 0)


def is_text_or_null(value: Column) -> Column:
    """Check whether a variant is a string, null or missing."""
    return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it converts exactly.

    A plain cast would trim whitespace, drop decimal places and fill in partial dates.
    """
    if isinstance(data_type, DecimalType):
        pattern = rf"-?\d{{1,{data_type.precision - data_type.scale}}}(\.\d{{1,{data_type.scale}}})?"
    elif isinstance(data_type, IntegralType):
        pattern = r"-?\d+"
    elif isinstance(data_type, TimestampNTZType):
        pattern = _TIME_PATTERN
    else:
        return text.try_cast(data_type)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
