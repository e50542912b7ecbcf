"""Apply write requests with exactly-once semantics."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2

from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import WRITE_REQUESTS
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import open_working_copy
from quadmart.sources.store import Changes, Store
from quadmart.sources.tables import Source, open_market

QUARANTINE_TABLE = f"{WRITE_REQUESTS.noun}_quarantine"

RequestHandler = Callable[[Market, DataFrame, Scratch], Changes]


def apply_requests(
    spark: SparkSession,
    source: Source,
    target: str | None,
    kinds: Iterable[str],
    handler: RequestHandler,
    queue: Table = WRITE_REQUESTS,
    *,
    unless_in: Table | None = None,
) -> Store:
    """Process pending requests of the given kinds in ``queue`` and commit the changes to ``target``.

    ``handler`` logs its results through ``records`` in the same commit as its table changes, which
    makes reruns and restarts idempotent. Requests whose id also appears in the ``unless_in`` queue
    are skipped.
    """
    kinds = sorted(kinds)
    job_key = f"decided {' '.join(kinds)}"
    store = open_working_copy(spark, source, target)
    source_market = open_market(spark, source)
    submitted = source_market.rows(queue.name).filter(col("kind").isin(kinds))
    if unless_in:
        submitted = submitted.join(
            source_market.rows(unless_in.name, "request_id"), "request_id", "left_anti"
        )
    with Scratch(spark) as scratch:
        requests, count = scratch.keep_counted(
            get_pending_requests(store, submitted, queue)
        )
        if count or job_key not in store.notes:
            changes = handler(open_market(spark, store.uri), requests, scratch)
            store.apply(changes | Changes(notes={job_key: store.version + 1}))
    return store


def records(
    requests: DataFrame, evaluated: DataFrame, queue: Table = WRITE_REQUESTS
) -> Changes:
    """Return changes that append all results to the queue's log and quarantine rejected requests.

    ``evaluated`` contains each ``request_id`` and its rejection ``reason``, or null if accepted.
    """
    results = evaluated.select("request_id", "reason")
    rejected = requests.join(results.dropna(), "request_id")
    return Changes(
        append={f"{queue.noun}_log": results, f"{queue.noun}_quarantine": rejected}
    )


def get_pending_requests(
    store: Store, requests: DataFrame, queue: Table = WRITE_REQUESTS
) -> DataFrame:
    """Return the requests that have no logged result in ``store``."""
    log_table = f"{queue.noun}_log"
    return (
        requests.join(store.read(log_table), "request_id", "left_anti")
        if log_table in store
        else requests
    )


def resolve_generated_ids(
    followups: DataFrame, column: str, outcomes: DataFrame
) -> DataFrame:
    """Set ``column`` to the generated id for follow-ups that reference a row by its insert request.

    The id is null unless the referenced request appears as accepted in ``outcomes``.
    """
    join_key = column.replace("_id", "_request_id")
    generated_ids = outcomes.select(
        col("request_id").alias(join_key), col(column).alias("_made")
    )
    resolved = skew_join(followups, generated_ids, join_key, "left")
    return resolved.withColumn(column, nvl2(join_key, "_made", column)).select(
        *followups.columns
    )
