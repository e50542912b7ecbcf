"""Backfill the audit log for transactions that were loaded without audit events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import AUDIT_LOG, TABLES
from quadmart.operators.audit import (
    AUDIT_TEMPLATES,
    all_audit_events,
    job_actor,
    source_id,
)
from quadmart.operators.keys import assign_sequential_ids
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import open_working_copy
from quadmart.sources.tables import Source, open_market

UNDESCRIBED_TRADE_TABLE = "undescribed_trade"


def backfill_audit(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: datetime = PERIOD_CLOSE,
    actor: str | None = None,
) -> DataFrame:
    """Log every purchase, loan and barter that has no audit event, and return the new events.

    Ids are assigned by event type in that order, then by source id. Rows with a null in a field the
    detail template needs are quarantined. The job is idempotent: a rerun adds no events.
    """
    store = open_working_copy(spark, source, target)
    market = open_market(spark, store.uri)
    unaudited = {name: _find_unaudited_rows(market, name) for name in AUDIT_TEMPLATES}
    event_types = lit([template.event_type for template in AUDIT_TEMPLATES.values()])
    has_detail = col("detail").isNotNull()
    with Scratch(spark) as scratch:
        events = scratch.keep(
            all_audit_events(unaudited, timestamp_ntz_literal(as_of), job_actor(actor))
        )
        events_with_ids = assign_sequential_ids(
            events.filter(has_detail),
            AUDIT_LOG.id,
            [array_position(event_types, col("event_type")), source_id()],
            after=market.last_id(AUDIT_LOG.name),
        )
        staged_events = store.stage(
            AUDIT_LOG.name, events_with_ids.select(*AUDIT_LOG.columns)
        )
        store.commit(
            append={AUDIT_LOG.name: staged_events},
            replace={
                UNDESCRIBED_TRADE_TABLE: events.filter(~has_detail).select(
                    "event_type", source_id()
                )
            },
        )
    return staged_events.read(spark).select(
        "event_type", source_id(), AUDIT_LOG.id, "detail", "logged_at", "actor"
    )


def _find_unaudited_rows(market: Market, table_name: str) -> DataFrame:
    join_key = TABLES[table_name].id
    audited_ids = market[AUDIT_LOG.name].select(join_key).dropna().distinct()
    return market.rows(table_name).join(audited_ids, join_key, "left_anti")
