"""Enforce foreign key and unique constraints."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from quadmart.functions.conditions import any_of, first_matching_label, row_level_checks
from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model.rules import Field, Table
from quadmart.model.tables import SOURCE_TABLES
from quadmart.operators.joins import flag_key_exists
from quadmart.runtime.scratch import Scratch


def lookup_parents(
    market: Market,
    df: DataFrame,
    foreign_keys: Iterable[Field],
    sample_from: DataFrame,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Flag whether each foreign key has a parent row. Read the flags with ``has_parent``.

    ``sample_from`` and ``scratch`` are passed to ``flag_key_exists``.
    """
    for field in foreign_keys:
        parent_ids = market.ids(field.parent)
        flag_column = f"_has_{field.name}"
        df = flag_key_exists(
            df,
            field.name,
            parent_ids,
            flag_column,
            sample_from=sample_from,
            scratch=scratch,
        )
    return df


def has_parent(field: Field) -> Column:
    """Check whether ``lookup_parents`` found a parent row. False for null keys."""
    return col(f"_has_{field.name}")


def missing_parent_reason(field: Field) -> str:
    """Return the rejection reason for a foreign key with no matching parent row."""
    return f"unknown_{field.parent.role or SOURCE_TABLES[field.parent.table].noun}"


def is_orphan(field: Field) -> Column:
    """Check whether the foreign key is non-null and ``lookup_parents`` found no parent row."""
    return col(field.name).isNotNull() & ~has_parent(field)


def validate_rows(
    market: Market,
    table: Table,
    df: DataFrame,
    sample_from: DataFrame,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``reason``: missing_value, too_long, failed_check, no_parent, or null for a valid row."""
    orphaned = any_of(map(is_orphan, table.foreign_keys))
    reason = first_matching_label(
        [*row_level_checks(*table.fields), ("no_parent", orphaned)]
    )
    flagged_df = lookup_parents(market, df, table.foreign_keys, sample_from, scratch)
    return flagged_df.select(*df.columns, reason.alias("reason"))


def reject_duplicates(
    validated_df: DataFrame,
    id_column: str,
    column: str,
    reason: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Set ``reason`` on valid rows with a duplicate ``column`` value, ignoring case and accents.

    A value is a duplicate if it appears in ``existing_df`` or in a valid row with a lower ID.
    Rows that are already rejected do not count towards uniqueness.
    """
    normalised_df = validated_df.withColumn("_text", fold(column))
    valid_df = normalised_df.filter(col("reason").isNull())
    first_ids = valid_df.groupBy("_text").agg(F.min(id_column).alias(id_column))
    if existing_df is not None:
        first_ids = first_ids.join(
            existing_df.select(fold(column).alias("_text")).distinct(), "_text", "anti"
        )
    return (
        normalised_df.join(
            first_ids.withColumn("_won", lit(True)), [id_column, "_text"], "left"
        )
        .withColumn("reason", coalesce("reason", when(col("_won").isNull(), reason)))
        .select(*validated_df.columns)
    )


def count_violations(
    market: Market, table: Table, df: DataFrame, *, also: Column
) -> DataFrame:
    """Return a single row with ``table_name``, ``row_count`` and ``violation_count``.

    A row is a violation if it fails a declared constraint or matches the condition ``also``. Among
    otherwise valid rows that share a key or a unique column value, all but one are violations.
    """
    validated_df = validate_rows(market, table, df, market[table.name])
    for column in table.unique_columns:
        validated_df = reject_duplicates(validated_df, table.id, column, "duplicate")
    valid_key = when(col("reason").isNull() & ~also, struct(*table.key))
    return validated_df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        (count("*") - count_distinct(valid_key)).alias("violation_count"),
    )
