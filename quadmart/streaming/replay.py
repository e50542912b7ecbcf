"""Streaming job that applies write requests to keep all marketplace tables up to date."""

from pyspark.sql import DataFrame, SparkSession

from quadmart.model.tables import SOURCE_TABLES, WRITE_REQUESTS
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes
from quadmart.plans.replay.turns import OUTCOMES_TABLE, process_requests_in_order
from quadmart.plans.writes.requests import get_pending_requests
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import open_working_copy
from quadmart.sources.store import Changes
from quadmart.sources.tables import open_market, stream_table
from quadmart.streaming.runner import TriggerConfig, run_stream


def replay_write_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Apply incoming inserts, calls, updates and deletes, in order, to the working copy ``target``.

    Each micro-batch updates all tables in one commit. It reads all available files, ignoring
    ``pace.files_per_batch``, because statements and their ordering span files. A request that
    arrives after later ones were committed is processed on arrival, unless its statement already
    has an outcome. Redelivered requests are ignored. Returns each request's rejection ``reason``
    (null if it was applied) and the ``new_id`` of the row it created.
    """
    store = open_working_copy(spark, source, target)

    def apply_requests(batch_df: DataFrame, scratch: Scratch) -> Changes:
        requests_df, count = scratch.keep_counted(
            get_pending_requests(store, batch_df.distinct())
        )
        if not count and OUTCOMES_TABLE in store:
            return Changes()
        market = open_market(spark, store.uri)
        table_dfs = [market[name] for name in SOURCE_TABLES if name in market]
        with bounded_tasks(spark, estimate_size_bytes([requests_df, *table_dfs])):
            return process_requests_in_order(market, requests_df, scratch)

    stream_df = stream_table(spark, source, WRITE_REQUESTS.name)
    run_stream(stream_df, store, "replay", apply_requests, pace)
    return store.read(OUTCOMES_TABLE)
