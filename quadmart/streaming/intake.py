"""Streaming jobs that write the trade audit log and alert on unaudited purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, isnull, lit, localtimestamp

from quadmart.model.tables import SOURCE_TABLES
from quadmart.operators.audit import (
    AUDIT_TEMPLATES,
    all_audit_events,
    job_actor,
    source_id,
)
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Changes, Store
from quadmart.sources.tables import stream_table
from quadmart.streaming.ledger import RangePartitionedTable
from quadmart.streaming.runner import TriggerConfig, first_arrivals, run_stream

TRADE_EVENTS_TABLE = "trade_events"
QUARANTINED_TRADE_TABLE = "undescribed_arrivals"

_ALERT_COLUMNS = ["purchase_id", "listing_id", "purchased_at"]
_EVENT_COLUMNS = ["purchase_id", "logged_at"]


def open_alerts(entries: DataFrame) -> DataFrame:
    """Return the alerts in ``AUDIT_ALERTS`` that have an opening entry and no closing entry."""
    return (
        entries.groupBy(*_ALERT_COLUMNS)
        .agg(bool_and("is_open").alias("is_open"))
        .filter("is_open")
    )


AUDIT_ALERTS = RangePartitionedTable("audit_alerts", "purchase_id", settle=open_alerts)
EVENT_TIMES = RangePartitionedTable("audit_event_times", "purchase_id")


def stream_audit_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    actor: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream incoming purchases, loans and barters into a single audit log, and return it.

    Trades with a null in a column required by their audit message template are quarantined.
    """
    store = Store(spark, target)
    state_tables = [
        RangePartitionedTable(f"logged_{name}", SOURCE_TABLES[name].id)
        for name in AUDIT_TEMPLATES
    ]
    has_detail = col("detail").isNotNull()

    def log_batch(batch_df: DataFrame, scratch: Scratch) -> Changes:
        feed_dfs, state_changes = first_arrivals(batch_df, state_tables, store, scratch)
        events_df = union_all(feed_dfs)
        invalid_df = events_df.filter(~has_detail).select(
            "event_type", *[table.key for table in state_tables]
        )
        return state_changes | Changes(
            append={
                TRADE_EVENTS_TABLE: events_df.filter(has_detail),
                QUARANTINED_TRADE_TABLE: invalid_df,
            }
        )

    streams = {
        name: stream_table(spark, source, name, pace.files_per_batch)
        for name in AUDIT_TEMPLATES
    }
    events_df = all_audit_events(streams, localtimestamp(), job_actor(actor))
    run_stream(events_df, store, "audit_log", log_batch, pace)
    return store.read(TRADE_EVENTS_TABLE).select(
        "event_type", source_id(), "detail", "logged_at", "actor"
    )


def stream_unaudited_purchases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an open alert for each purchase with no audit event in the following hour.

    A late-arriving event closes the alert. State holds only open alerts and event timestamps, so
    audited purchases are not retained and are re-evaluated if redelivered.
    """
    store = Store(spark, target)

    def update_alerts(batch_df: DataFrame, scratch: Scratch) -> Changes:
        deduped_df = scratch.keep(batch_df.distinct())
        purchases_df = deduped_df.filter("purchased_at IS NOT NULL").select(
            *_ALERT_COLUMNS
        )
        new_events_df = deduped_df.filter("logged_at IS NOT NULL").select(
            *_EVENT_COLUMNS
        )
        pending_df = purchases_df.withColumn("is_open", lit(False))
        events_df = new_events_df
        if AUDIT_ALERTS.name in store:
            alerts_df = open_alerts(AUDIT_ALERTS.near(store, deduped_df))
            purchase_ids_df = deduped_df.select("purchase_id").distinct()
            pending_df = pending_df.union(
                alerts_df.join(purchase_ids_df, "purchase_id", "left_semi")
            )
            events_df = events_df.union(EVENT_TIMES.near(store, purchases_df))
        pending_df = scratch.keep(
            pending_df.groupBy(*_ALERT_COLUMNS).agg(
                bool_or("is_open").alias("was_open")
            )
        )

        purchased_at = col("purchased_at")
        in_window = col("logged_at").between(
            purchased_at, purchased_at + lit(timedelta(hours=1))
        )
        audited_df = (
            skew_join(events_df, pending_df, "purchase_id")
            .filter(in_window)
            .groupBy("purchase_id")
            .count()
        )
        status_df = pending_df.join(audited_df, "purchase_id", "left").withColumn(
            "is_open", isnull("count")
        )
        changed_df = status_df.filter("is_open != was_open").select(
            *_ALERT_COLUMNS, "is_open"
        )
        return AUDIT_ALERTS.add(store, changed_df) | EVENT_TIMES.add(
            store, new_events_df
        )

    streams = [
        stream_table(spark, source, name, pace.files_per_batch).select(*columns)
        for name, columns in (
            ("purchases", _ALERT_COLUMNS),
            ("audit_log", _EVENT_COLUMNS),
        )
    ]
    run_stream(
        union_all(streams).dropna(subset="purchase_id"),
        store,
        "unaudited",
        update_alerts,
        pace,
    )
    return open_alerts(store.read(AUDIT_ALERTS.name)).drop("is_open")
