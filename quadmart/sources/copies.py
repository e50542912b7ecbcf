"""Working copies and input snapshots: versions of a source that change only through commits.

Both reference the source files without copying them, so those files must stay in place. Files
delivered later are never picked up implicitly: a working copy ingests them before its next job,
and an input snapshot ignores them.
"""

from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadmart.functions.conditions import any_of
from quadmart.market import Market
from quadmart.model.tables import (
    ADDED_LINKS,
    INPUT_TABLES,
    PUBLISHED_TABLES,
    SOURCE_TABLES,
)
from quadmart.sources.store import Changes, Files, Store
from quadmart.sources.tables import (
    Source,
    list_delivered_tables,
    build_last_id_metadata,
    open_market,
    open_target,
)

_MARKET_TABLES = (*SOURCE_TABLES, ADDED_LINKS.name)


def open_working_copy(
    spark: SparkSession,
    source: Source,
    target: str | None,
    *,
    without: Collection[str] = (),
) -> Store:
    """Open the writable marketplace store and ingest all files delivered so far.

    On first use, the store is initialized from ``source``. Tables in ``without`` start empty and
    are excluded from ingestion. If the source is itself a working copy, its log of processed
    requests is carried over.
    """
    store = open_target(spark, target, SOURCE_TABLES)
    if SOURCE_TABLES.keys().isdisjoint(store.tables):
        exclusions = Changes(
            replace={name: Files((), SOURCE_TABLES[name].schema) for name in without},
            notes=dict.fromkeys(map(_ingested_files_metadata_key, without)),
        )
        store.apply(_snapshot_source(spark, source) | exclusions)
    elif any(store.notes.get(_ingested_files_metadata_key(name)) for name in without):
        raise ValueError(
            f"{store.uri} already holds the delivered {', '.join(without)}"
        )
    else:
        ingest_new_files(store)
    return store


def ingest_new_files(store: Store) -> None:
    """Commit the rows from files delivered since the last ingestion.

    Previously ingested rows are skipped because they may have been updated or deleted since. Rows
    whose id collides with a locally issued id are written to ``<table>_collisions``.
    """
    changes = Changes()
    for name, table in INPUT_TABLES.items():
        if ingest_state := store.notes.get(_ingested_files_metadata_key(name)):
            source_files = Files((ingest_state["folder"],), table.schema).pinned(
                store.spark
            )
            if {*source_files.paths} - {*ingest_state["files"]}:
                changes |= _ingest_table(store, name, ingest_state, source_files)
    if changes.notes:
        store.apply(changes)


def track_locally_issued_ids(
    store: Store, name: str, max_ingested_id: int | None
) -> tuple[Column, Changes]:
    """Return a predicate matching locally issued ids and a metadata update recording their ranges.

    Ids are issued sequentially after the current maximum, so those issued since the last ingestion
    are greater than both ``max_ingested_id`` and all previously recorded ranges.
    """
    metadata_key = f"ids issued in {name}"
    ranges = list(store.notes.get(metadata_key, []))
    upper_bounds = [
        end for end in (max_ingested_id, *(r[1] for r in ranges)) if end is not None
    ]
    first = max(upper_bounds, default=0) + 1
    last = open_market(store.spark, store.uri).last_id(name)
    if first <= last:
        ranges.append([first, last])
    is_local_id = any_of(
        col(SOURCE_TABLES[name].id).between(*bounds) for bounds in ranges
    )
    return is_local_id, Changes(notes={metadata_key: ranges})


def get_input_snapshot(store: Store, source: Source) -> Market:
    """Return ``source`` as of the first run of the job in ``store``. Rejects a different source."""
    source_id = (
        "a Market" if isinstance(source, Market) else Store(store.spark, source).uri
    )
    if "input" not in store.notes:
        tables = _snapshot_source(store.spark, source).replace
        inputs = {
            f"input_{name}": tables[name] for name in _MARKET_TABLES if name in tables
        }
        metadata = build_last_id_metadata(open_market(store.spark, source)) | {
            "input": source_id
        }
        store.commit(replace=inputs, notes=metadata)
    if store.notes["input"] != source_id:
        raise ValueError(f"{store.uri} was started from {store.notes['input']}")
    table_names = [name for name in _MARKET_TABLES if f"input_{name}" in store]
    return Market({name: store.read(f"input_{name}") for name in table_names})


def _snapshot_source(spark: SparkSession, source: Source) -> Changes:
    """Capture a source's tables and metadata as changes to commit.

    Tables not backed by files in the source layout are returned as DataFrames to be written.
    """
    source_store = None if isinstance(source, Market) else Store(spark, source)
    if not source_store or PUBLISHED_TABLES.keys() <= source_store.tables.keys():
        market = open_market(spark, source)
        tables = {name: market[name] for name in _MARKET_TABLES if name in market}
        return Changes(replace=tables, notes=build_last_id_metadata(market))

    tables = dict(source_store.tables)
    metadata = dict(source_store.notes)
    for name, folder in list_delivered_tables(source_store).items():
        tables[name] = folder.pinned(spark)
        metadata[_ingested_files_metadata_key(name)] = {
            "folder": folder.paths[0],
            "files": tables[name].paths,
        }
    if SOURCE_TABLES.keys().isdisjoint(tables):
        raise FileNotFoundError(f"{source_store.uri} holds no table of the marketplace")
    return Changes(replace=tables, notes=metadata)


def _ingest_table(
    store: Store, name: str, ingest_state: dict, source_files: Files
) -> Changes:
    table = INPUT_TABLES[name]
    new_files = Files(
        tuple(sorted({*source_files.paths} - {*ingest_state["files"]})), table.schema
    )
    state_update = Changes(
        notes={
            _ingested_files_metadata_key(name): ingest_state
            | {"files": source_files.paths}
        }
    )
    if name not in SOURCE_TABLES:
        return state_update | Changes(append={name: new_files})

    ingested_ids = (
        Files(tuple(ingest_state["files"]), table.schema)
        .read(store.spark)
        .select(table.id)
    )
    new_rows = (
        new_files.read(store.spark)
        .distinct()
        .join(ingested_ids.distinct(), table.id, "left_anti")
    )
    is_collision, id_ranges_update = track_locally_issued_ids(
        store, name, ingested_ids.agg(F.max(table.id)).first()[0]
    )
    appends = {
        name: new_rows.filter(~is_collision),
        f"{name}_collisions": new_rows.filter(is_collision),
    }
    return state_update | id_ranges_update | Changes(append=appends)


def _ingested_files_metadata_key(name: str) -> str:
    return f"deliveries of {name}"
