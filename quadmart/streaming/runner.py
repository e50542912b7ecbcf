"""Run a streaming query into a store, committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from quadmart.functions.conditions import first_matching_label
from quadmart.operators.frames import union_all
from quadmart.runtime.parts import concurrent_partition_writers
from quadmart.runtime.scratch import Scratch
from quadmart.runtime.session import session_settings
from quadmart.sources.rewrites import compact_appended_folders
from quadmart.sources.store import Changes, Store
from quadmart.streaming.ledger import RangePartitionedTable

_MERGE_FOLDERS_AFTER = 32
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval`` such as "30 seconds",
    the job polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Scratch], Changes],
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Commit ``process_batch(batch, scratch)`` to ``store`` for each micro-batch of ``stream_df``.

    Spark replays the last micro-batch if a job stops before its checkpoint is complete. The batch
    and query ids are committed together with the changes, so a replay is detected and skipped.
    If the checkpoint is lost, all files are read again as new batches, like any other redelivery.
    ``process_batch`` and its changes should read the batch only once. Appended folders are
    compacted periodically.
    """
    progress_key = f"last batch of {name}"

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        idempotency_token = f"{batch_id} of query {query_id}"
        if store.notes.get(progress_key) == idempotency_token:
            # The output is discarded, but the batch must be evaluated to restore streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with Scratch(store.spark) as scratch:
            changes = process_batch(batch, scratch)
            store.apply(changes | Changes(notes={progress_key: idempotency_token}))
        compact_appended_folders(store, changes.append, _MERGE_FOLDERS_AFTER)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with session_settings(store.spark, _ROCKSDB_STATE_STORE_CONF):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.uri}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(commit_once)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in store.notes:
        commit_once(store.spark.createDataFrame([], stream_df.schema), -1)


def first_arrivals(
    batch: DataFrame,
    state_tables: Sequence[RangePartitionedTable],
    store: Store,
    scratch: Scratch,
) -> tuple[list[DataFrame], Changes]:
    """Deduplicate ``batch`` and drop rows whose keys were seen in earlier batches.

    Each row must have a non-null key for exactly one of ``state_tables``. Returns one DataFrame per
    state table, and the changes that record the new keys. Unlike a streaming ``dropDuplicates``,
    this combines duplicates before the shuffle.
    """
    names = [table.name for table in state_tables]
    table_label = first_matching_label(
        (table.name, isnotnull(table.key)) for table in state_tables
    )

    def materialize_by_table(df: DataFrame) -> list[DataFrame]:
        if len(state_tables) == 1:
            return [scratch.keep(df)]
        with concurrent_partition_writers(df.sparkSession, len(names)):
            return scratch.keep_apart(df, coalesce(table_label, lit(names[0])), names)

    def drop_null_keys(df: DataFrame, table: RangePartitionedTable) -> DataFrame:
        return df.filter(col(table.key).isNotNull())

    def drop_seen_keys(df: DataFrame, table: RangePartitionedTable) -> DataFrame:
        if table.name not in store:
            return df
        return df.join(table.near(store, df), table.key, "left_anti").select(
            *df.columns
        )

    deduped_dfs = materialize_by_table(batch.distinct())
    if any(name in store for name in names):
        new_dfs = [
            drop_seen_keys(drop_null_keys(df, table), table)
            for df, table in zip(deduped_dfs, state_tables)
        ]
        deduped_dfs = materialize_by_table(union_all(new_dfs))
    changes = Changes()
    for df, table in zip(deduped_dfs, state_tables):
        changes |= table.add(store, drop_null_keys(df, table).select(table.key))
    return deduped_dfs, changes
