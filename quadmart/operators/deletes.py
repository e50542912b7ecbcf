"""Delete rows according to their foreign keys' ON DELETE actions: restrict, cascade and set null.

Supports any table in either layout. ``ids`` must always be a single column of distinct values.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from quadmart.market import Market
from quadmart.model.rules import Field, OnDelete, Table
from quadmart.model.tables import TABLES, get_referencing_keys
from quadmart.operators.frames import union_all
from quadmart.operators.joins import flag_key_exists, skew_join

_BLOCKER_SCHEMA = (
    "target_id bigint, child_table string, child_column string, row_count bigint"
)


def find_delete_blockers(market: Market, table_name: str, ids: DataFrame) -> DataFrame:
    """Count the child rows that block deleting ``ids``, per target ID and RESTRICT foreign key.

    A RESTRICT reference to a row that would be deleted by cascade also blocks the target.
    """
    blockers = [
        _find_child_rows(market, child.name, field.name, cascaded_ids)
        .groupBy("target_id")
        .agg(
            lit(child.name).alias("child_table"),
            lit(field.name).alias("child_column"),
            count("*").alias("row_count"),
        )
        for table, cascaded_ids in _iter_cascaded_rows(market, table_name, ids)
        for child, field in _references(market, table, OnDelete.RESTRICT)
    ]
    return union_all(
        blockers or [ids.sparkSession.createDataFrame([], _BLOCKER_SCHEMA)]
    )


def delete_rows(
    market: Market, ids_by_table: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Delete the given IDs from each table and return the modified tables.

    Child rows are deleted for CASCADE keys, and SET NULL keys are cleared. The caller must first
    exclude any IDs reported by ``find_delete_blockers``.
    """
    updated_tables: dict[str, DataFrame] = {}

    def get_current_rows(name: str) -> DataFrame:
        return updated_tables[name] if name in updated_tables else market.rows(name)

    for root_table, ids in ids_by_table.items():
        key = TABLES[root_table].id
        updated_tables[root_table] = get_current_rows(root_table).join(
            ids.toDF(key), key, "left_anti"
        )
        for table, cascaded_ids in _iter_cascaded_rows(market, root_table, ids):
            deleted_ids = cascaded_ids.select("owned_id")
            for child, field in _references(market, table, OnDelete.CASCADE):
                child_df = get_current_rows(child.name)
                stored_df = market[child.name]
                updated_tables[child.name] = skew_join(
                    child_df,
                    deleted_ids.toDF(field.name),
                    field.name,
                    "left_anti",
                    sample_from=stored_df,
                )
            for child, field in _references(market, table, OnDelete.SET_NULL):
                child_df = get_current_rows(child.name)
                stored_df = market[child.name]
                updated_tables[child.name] = (
                    flag_key_exists(
                        child_df,
                        field.name,
                        deleted_ids,
                        "_gone",
                        sample_from=stored_df,
                    )
                    .withColumn(field.name, when(~col("_gone"), col(field.name)))
                    .drop("_gone")
                )
    return {
        name: df.select(*TABLES[name].columns) for name, df in updated_tables.items()
    }


def find_affected_by_deletes(
    market: Market, ids_by_table: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each table that ``delete_rows`` modifies, with the key values of its affected rows."""
    for root_table, ids in ids_by_table.items():
        yield root_table, ids.toDF(TABLES[root_table].id)
        for table, cascaded_ids in _iter_cascaded_rows(market, root_table, ids):
            for action in (OnDelete.CASCADE, OnDelete.SET_NULL):
                for child, field in _references(market, table, action):
                    yield child.name, cascaded_ids.select(
                        col("owned_id").alias(field.name)
                    )


def cleared_keys(market: Market, ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table, row ID, column and ``old_id`` of each key ``delete_rows`` sets to null."""
    return union_all(
        _find_child_rows(market, child.name, field.name, cascaded_ids).select(
            lit(child.name).alias("table_name"),
            col(child.id).alias("row_id"),
            lit(field.name).alias("column_name"),
            col(field.name).alias("old_id"),
        )
        for root_table, ids in ids_by_table.items()
        for table, cascaded_ids in _iter_cascaded_rows(market, root_table, ids)
        for child, field in _references(market, table, OnDelete.SET_NULL)
    )


def _iter_cascaded_rows(
    market: Market, table_name: str, ids: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield target and cascaded row IDs (``owned_id``) by table, with their root ``target_id``."""
    stack = [
        (table_name, ids.toDF("target_id").withColumn("owned_id", col("target_id")))
    ]
    while stack:
        table, cascaded_ids = stack.pop()
        yield table, cascaded_ids
        for child, field in _references(market, table, OnDelete.CASCADE):
            if child.key_width == 1:
                child_df = _find_child_rows(
                    market, child.name, field.name, cascaded_ids
                )
                child_id = col(child.id).alias("owned_id")
                stack.append((child.name, child_df.select("target_id", child_id)))


def _references(
    market: Market, table_name: str, action: OnDelete
) -> list[tuple[Table, Field]]:
    return [
        (child, field)
        for child, field in get_referencing_keys(table_name, action)
        if child.name in market
    ]


def _find_child_rows(
    market: Market, table_name: str, key: str, parent_ids: DataFrame
) -> DataFrame:
    parent_df = parent_ids.withColumnRenamed("owned_id", key)
    return skew_join(
        market.rows(table_name, key), parent_df, key, sample_from=market[table_name]
    )
