"""Bulk insert rows from a Parquet batch rather than from individual requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quadmart.model.period import PERIOD_CLOSE
from quadmart.operators.appends import append_validated
from quadmart.runtime.folders import Folder
from quadmart.sources.copies import open_working_copy
from quadmart.sources.tables import Source, open_market


def insert_batch(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str,
    batch: str,
    order: str,
    as_of: datetime = PERIOD_CLOSE,
    strict: bool = True,
    historical: bool = False,
) -> DataFrame:
    """Insert rows from the Parquet folder ``batch`` into ``table``, enforcing all its constraints.

    New ids are assigned in order of the batch's unique column ``order``. Returns that column with
    each row's rejection reason or new id. A folder is inserted only once per target. See
    ``append_validated`` for the meaning of ``strict`` and ``historical``.
    """
    store = open_working_copy(spark, source, target)
    idempotency_key = f"inserted {Folder(spark, batch).uri} into {table}"
    if idempotency_key not in store.notes:
        market = open_market(spark, store.uri)
        batch_df = spark.read.parquet(batch)
        result = append_validated(
            market,
            table,
            batch_df,
            order,
            as_of=as_of,
            strict=strict,
            historical=historical,
        )
        outcomes_table = f"batch_{store.version + 1}_outcomes"
        store.commit(
            append={**result.added, outcomes_table: result.outcomes},
            notes={idempotency_key: outcomes_table},
        )
    return store.read(store.notes[idempotency_key])
