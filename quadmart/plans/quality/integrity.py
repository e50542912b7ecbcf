"""Find check constraint violations, duplicate keys and orphan rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from quadmart.functions.conditions import all_matching_labels, fails_check
from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import PRODUCTS, SOURCE_TABLES, SUBJECT_ENTRY
from quadmart.operators.constraints import is_orphan, lookup_parents
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes, union_all
from quadmart.operators.gate import add_purchase_rejection_reason
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import materialize
from quadmart.sources.tables import Source, open_market


def check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's check constraint violations. Only the violating rows are shuffled."""
    market = open_market(spark, source)
    tables_with_checks = [
        table
        for table in SOURCE_TABLES.values()
        if any(field.check for field in table.fields)
    ]
    violation_dfs = [
        _find_check_violations(table, market[table.name])
        for table in tables_with_checks
    ]
    return union_all(
        [*violation_dfs, _find_check_violations(SUBJECT_ENTRY, market.subjects())]
    ).distinct()


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate ids, unique-column values and per-product links, with their lowest row id.

    Every input row is counted, so a feed's redeliveries are reported too. Text is normalised with
    ``fold`` before comparison.
    """
    market = open_market(spark, source)
    id_key_dfs = [
        _select_keys(table, market[name], table.id, col(table.id))
        for name, table in SOURCE_TABLES.items()
    ]
    text_key_dfs = [
        _select_keys(table, market[name], column, fold(column))
        for name, table in SOURCE_TABLES.items()
        for column in table.unique_columns
    ]
    array_keys = {
        "category_names": transform("category_names", lambda name: fold(name)),
        "subject_ids": col("subject_ids").cast("array<string>"),
    }
    link_key_dfs = [
        _explode_array_keys(market[PRODUCTS.name], column, keys)
        for column, keys in array_keys.items()
    ]
    # Aggregate each column separately to avoid shuffling table and column names with every key.
    duplicate_dfs = [
        _find_duplicate_keys([keys_df]) for keys_df in (*id_key_dfs, *text_key_dfs)
    ]
    with bounded_tasks(
        spark, estimate_size_bytes(market[name] for name in SOURCE_TABLES)
    ):
        return materialize(
            union_all(
                [
                    *duplicate_dfs,
                    _find_duplicate_keys(link_key_dfs, within=["owner_id"]),
                ]
            )
        )


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values with no parent row, including course links. Nulls are ignored."""
    market = open_market(spark, source)
    subject_ids_df = market.subjects().select("subject_id")
    orphan_links_df = skew_join(
        market.subject_links(), subject_ids_df, "subject_id", "left_anti"
    ).select(
        lit(PRODUCTS.name).alias("table_name"),
        col(PRODUCTS.id).alias("row_id"),
        lit("subject_ids").alias("column_name"),
        col("subject_id").alias("missing_id"),
    )
    orphan_dfs = [
        _find_orphans(market, table)
        for table in SOURCE_TABLES.values()
        if table.foreign_keys
    ]
    return union_all([*orphan_dfs, orphan_links_df])


def validate_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Revalidate stored purchases against current data, adding the rejection reason, if any."""
    market = open_market(spark, source)
    purchases_df = market.rows("purchases", "buyer_id", "listing_id")
    validated_df = add_purchase_rejection_reason(
        market, purchases_df, market["purchases"]
    )
    return validated_df.withColumnRenamed("refusal", "reason")


def _find_check_violations(table: Table, df: DataFrame) -> DataFrame:
    failed_columns = all_matching_labels(
        (field.name, fails_check(field)) for field in table.fields if field.check
    )
    return df.filter(fails_check(*table.fields)).select(
        lit(table.name).alias("table_name"),
        col(table.id).alias("row_id"),
        explode(failed_columns).alias("column_name"),
    )


def _select_keys(table: Table, df: DataFrame, column: str, key: Column) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        key.alias("key"),
        col(table.id).alias("owner_id"),
    )


def _explode_array_keys(products_df: DataFrame, column: str, keys: Column) -> DataFrame:
    keys_df = products_df.select(PRODUCTS.id, keys.alias("keys"))
    with_duplicates_df = keys_df.filter(size(array_distinct("keys")) < size("keys"))
    return _select_keys(PRODUCTS, with_duplicates_df, column, explode("keys"))


def _find_duplicate_keys(
    key_dfs: Sequence[DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    return (
        union_all(key_dfs)
        .groupBy("table_name", "column_name", "key", *within)
        .agg(F.min("owner_id").alias("row_id"), count("key").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .withColumn("key_text", col("key").cast("string"))
        .select("table_name", "column_name", "key_text", "row_id", "occurrences")
    )


def _find_orphans(market: Market, table: Table) -> DataFrame:
    foreign_keys = table.foreign_keys
    child_df = market.rows(table.name, *[field.name for field in foreign_keys])
    orphan_structs = [
        when(
            is_orphan(field),
            struct(
                lit(field.name).alias("column_name"),
                col(field.name).alias("missing_id"),
            ),
        )
        for field in foreign_keys
    ]
    return (
        lookup_parents(market, child_df, foreign_keys, market[table.name])
        .select(
            lit(table.name).alias("table_name"),
            col(table.id).alias("row_id"),
            inline(array(*orphan_structs)),
        )
        .filter(col("missing_id").isNotNull())
    )
