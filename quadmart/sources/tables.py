"""Open marketplace tables with their declared schemas."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import INPUT_TABLES, PUBLISHED_TABLES, SOURCE_TABLES, TABLES
from quadmart.operators.layouts import denormalise
from quadmart.sources.store import Files, Store

Source = str | Market


def open_market(spark: SparkSession, source: Source) -> Market:
    """Open the marketplace tables in ``source``.

    ``source`` may be a folder of delivered ``<table>.parquet`` files or folders, the target of a
    previous job (including a published database), or a ``Market`` of caller-supplied DataFrames.
    """
    if isinstance(source, Market):
        return source
    store = Store(spark, source)
    files = list_delivered_tables(store, must_exist=bool(store.version)) | store.tables
    market = Market(
        {name: partial(table.read, spark) for name, table in files.items()},
        issued_ids={
            name: store.notes.get(last_id_metadata_key(name)) for name in SOURCE_TABLES
        },
    )
    return denormalise(market) if PUBLISHED_TABLES.keys() <= files.keys() else market


def open_target(
    spark: SparkSession, target: str | None, layout: Mapping[str, Table]
) -> Store:
    """Open a store for ``layout``, raising ``ValueError`` if it already uses the other layout.

    Readers use only one layout, so data written in the other would be invisible to them.
    """
    store = Store(spark, target)
    if layout is SOURCE_TABLES and PUBLISHED_TABLES.keys() & store.tables.keys():
        raise ValueError(
            f"{store.uri} is a published database; use it as the source instead"
        )
    if layout is PUBLISHED_TABLES and SOURCE_TABLES.keys() & store.tables.keys():
        raise ValueError(f"{store.uri} is a working copy; publish it to another target")
    return store


def list_delivered_tables(store: Store, must_exist: bool = True) -> dict[str, Files]:
    """List the tables delivered to the store's folder, excluding those superseded by a commit."""
    return {
        name: Files((f"{store.uri}/{name}.parquet",), table.schema)
        for name, table in INPUT_TABLES.items()
        if name not in store and (not must_exist or store.folder.has(f"{name}.parquet"))
    }


def last_id_metadata_key(table_name: str) -> str:
    """Return the metadata key under which jobs that delete rows record the table's last id."""
    return f"last id of {table_name}"


def build_last_id_metadata(market: Market) -> dict[str, int | None]:
    """Build the metadata that prevents a copy of ``market`` from reusing deleted rows' ids."""
    return {
        last_id_metadata_key(name): last_id
        for name, last_id in market.issued_ids.items()
    }


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a delivered table as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLES[table_name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")
