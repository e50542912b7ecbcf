"""Publish the normalised database and register its SQL views."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import PUBLISHED_TABLES
from quadmart.operators.frames import row_counts
from quadmart.operators.layouts import normalise
from quadmart.plans.loading.database import define_database
from quadmart.plans.reports import catalog, people, reliability, trade
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.scratch import Scratch
from quadmart.sources.tables import (
    Source,
    build_last_id_metadata,
    open_market,
    open_target,
)


def publish_market(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str | None = None,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Create or replace the eighteen-table database in ``target``, and register its five views.

    All tables are replaced in one atomic commit, so readers never see a mix of old and new data.
    If ``database`` is given, the tables and views are also registered in the session catalog.
    Returns each table's row count, read back after the commit.
    """
    store = open_target(spark, target, PUBLISHED_TABLES)
    market = open_market(spark, source)
    with Scratch(spark) as scratch:
        store.commit(
            replace=normalise(market, scratch), notes=build_last_id_metadata(market)
        )
    if database:
        table_paths = {name: store.tables[name].paths[0] for name in PUBLISHED_TABLES}
        define_database(spark, database, store.uri, table_paths, as_of)
    published = open_market(spark, store.uri)
    register_views(spark, published, as_of=as_of)
    return row_counts(
        {name: published[name] for name in PUBLISHED_TABLES}, "table_name"
    )


def register_views(
    spark: SparkSession, source: Source, *, as_of: datetime = PERIOD_CLOSE
) -> None:
    """Register the five report views over the tables in ``source``."""
    market = open_market(spark, source)
    views = {
        "service_rate_rank": catalog.service_rate_rank,
        "platform_running_revenue": trade.platform_running_revenue,
        "overdue_loans": partial(trade.overdue_loans, as_of=as_of),
        "buyer_activity": people.buyer_activity,
        "seller_leaderboard": reliability.seller_leaderboard,
    }
    run_in_parallel(spark, views, lambda name: views[name](spark, market))
