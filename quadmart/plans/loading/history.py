"""Load historical data, enforcing all declared constraints."""

import logging
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import ADDED_LINKS, SOURCE_TABLES
from quadmart.operators.constraints import validate_rows, reject_duplicates
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes, union_all
from quadmart.operators.joins import skew_join
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import get_input_snapshot
from quadmart.sources.store import Files, Store
from quadmart.sources.tables import Source, open_target

LOAD_REPORT_TABLE = "load_report"

_log = logging.getLogger(__name__)


def load_market_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the eleven tables into ``target``, parents first, and return every rejected row's id.

    Child rows are validated against the loaded parents, so rejections cascade to descendants.
    Rejected rows are stored in full in ``<table>_quarantine``, and ``load_report`` holds per-table
    counts. Each table is committed separately, so a restart loads only the missing tables, using
    the first run's input snapshot. Historical transactions skip stock checks and audit logging.
    """
    store = open_target(spark, target, SOURCE_TABLES)
    market = get_input_snapshot(store, source)
    sorter = TopologicalSorter(
        {
            name: {key.parent.table for key in table.foreign_keys}
            for name, table in SOURCE_TABLES.items()
        }
    )
    sorter.prepare()
    with bounded_tasks(
        spark,
        estimate_size_bytes(market[name] for name in SOURCE_TABLES if name in market),
    ):
        while ready_tables := sorter.get_ready():
            pending_tables = [
                name for name in ready_tables if _quarantine(name) not in store
            ]
            run_in_parallel(
                spark,
                pending_tables,
                lambda name: _load_table(market, SOURCE_TABLES[name], store),
            )
            sorter.done(*ready_tables)
    if ADDED_LINKS.name in market and ADDED_LINKS.name not in store:
        product_ids_df = store.read("products").select("product_id")
        store.save(
            ADDED_LINKS.name,
            skew_join(market[ADDED_LINKS.name], product_ids_df, "product_id"),
        )

    return union_all(
        store.read(_quarantine(name)).select(
            lit(name).alias("table_name"), col(table.id).alias("row_id"), "reason"
        )
        for name, table in SOURCE_TABLES.items()
    )


def _load_table(market: Market, table: Table, store: Store) -> None:
    parent_names = {key.parent.table for key in table.foreign_keys}
    parents = Market(
        {name: store.read(name) for name in parent_names}, without_copies=parent_names
    )
    quarantine_table = _quarantine(table.name)
    is_valid = col("reason").isNull()
    with Scratch(store.spark) as scratch:
        validated_df = validate_rows(
            parents, table, market.rows(table.name), market[table.name], scratch
        )
        for column in table.unique_columns:
            validated_df = reject_duplicates(
                validated_df, table.id, column, "duplicate"
            )
        validated_df = scratch.keep(validated_df)

        rejected_files, rejected_count = _stage_and_count(
            store, quarantine_table, validated_df.filter(~is_valid)
        )
        valid_df = validated_df.filter(is_valid).drop("reason")
        # Ensure that no id is both loaded and rejected. This check shuffles only the ids.
        rejected_ids_df = rejected_files.read(store.spark).select(table.id)
        conflicting_ids_df = scratch.keep(
            rejected_ids_df.join(valid_df, table.id, "left_semi")
        )
        loaded_files, loaded_count = _stage_and_count(
            store, table.name, valid_df.join(conflicting_ids_df, table.id, "anti")
        )
    counts_df = store.spark.range(1, numPartitions=1).select(
        lit(table.name).alias("table_name"),
        lit(loaded_count).cast("long").alias("loaded"),
        lit(rejected_count).cast("long").alias("rejected"),
    )
    store.commit(
        append={LOAD_REPORT_TABLE: counts_df},
        replace={table.name: loaded_files, quarantine_table: rejected_files},
    )
    _log.info(
        "%s: %d rows loaded, %d rejected", table.name, loaded_count, rejected_count
    )


def _stage_and_count(store: Store, name: str, df: DataFrame) -> tuple[Files, int]:
    observation = Observation()
    return (
        store.stage(name, df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def _quarantine(table_name: str) -> str:
    return f"{table_name}_quarantine"
