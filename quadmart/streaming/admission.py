"""Streaming jobs that validate incoming trades and load the marketplace tables and audit log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
)

from quadmart.functions.conditions import any_of, first_matching_label, row_level_checks
from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import (
    AUDIT_LOG,
    BARTERS,
    LOANS,
    OFFERS,
    PURCHASES,
    SANCTIONS,
)
from quadmart.operators.audit import (
    AUDIT_TEMPLATES,
    all_audit_events,
    job_actor,
    source_id,
)
from quadmart.operators.constraints import (
    has_parent,
    missing_parent_reason,
    lookup_parents,
)
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes, union_all
from quadmart.operators.gate import (
    add_purchase_rejection_reason,
    get_listing_availability,
)
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import assign_sequential_ids
from quadmart.plans.reports.trade import seller_revenue
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.parts import concurrent_partition_writers
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import (
    open_working_copy,
    track_locally_issued_ids,
    ingest_new_files,
)
from quadmart.sources.store import Changes, Files, Store
from quadmart.sources.tables import last_id_metadata_key, open_market, stream_table
from quadmart.streaming.ledger import RangePartitionedTable
from quadmart.streaming.runner import TriggerConfig, first_arrivals, run_stream

_TRADE_TABLES = (PURCHASES, OFFERS, LOANS, BARTERS)


def stream_trade_into_market(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    actor: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate each incoming purchase, offer, loan and barter once, and audit the accepted rows.

    ``target`` starts as a copy of the marketplace with no trades, and any report can run on it.
    Rejected rows go to ``<table>_quarantine``. Returns each row with its rejection reason or audit
    event. Accepted purchases also include the seller's revenue, as reported on the target.
    """
    store = _run_validation_stream(spark, source, target, _TRADE_TABLES, actor, pace)
    market = open_market(spark, store.uri)
    revenue_df = seller_revenue(spark, market).select("seller_id", "revenue")
    listings_df = skew_join(
        market.rows("listings", "seller_id"), revenue_df, "seller_id"
    )

    def get_outcomes(table: Table) -> DataFrame:
        accepted_df = market[table.name]
        if table is PURCHASES:
            sales_df = accepted_df.select(table.id, "listing_id")
            accepted_df = skew_join(sales_df, listings_df, "listing_id", "left")
        if table.name in AUDIT_TEMPLATES:
            events_df = market[AUDIT_LOG.name].select(table.id, AUDIT_LOG.id, "detail")
            accepted_df = accepted_df.join(events_df, table.id, "left")
        outcomes_df = union_all([accepted_df, store.read(_quarantine(table))])
        return outcomes_df.withColumns(
            {"table_name": lit(table.name), "row_id": col(table.id)}
        )

    output_columns = [
        "table_name",
        "row_id",
        "reason",
        AUDIT_LOG.id,
        "detail",
        "revenue",
    ]
    return union_all(map(get_outcomes, _TRADE_TABLES)).select(*output_columns)


def stream_purchase_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    actor: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate each incoming purchase once, and audit the accepted ones.

    The purchases-only variant of ``stream_trade_into_market``. Returns each purchase with its
    rejection reason and its number of events in the stored audit log.
    """
    store = _run_validation_stream(spark, source, target, [PURCHASES], actor, pace)
    event_counts_df = store.read(AUDIT_LOG.name).groupBy(PURCHASES.id).count()
    return (
        union_all([store.read(PURCHASES.name), store.read(_quarantine(PURCHASES))])
        .join(event_counts_df, PURCHASES.id, "left")
        .withColumn("audit_events", coalesce("count", lit(0)))
        .select(
            PURCHASES.id, "buyer_id", "listing_id", "amount", "reason", "audit_events"
        )
    )


def _run_validation_stream(
    spark: SparkSession,
    source: str,
    target: str | None,
    feeds: Sequence[Table],
    actor: str | None,
    pace: TriggerConfig,
) -> Store:
    excluded_tables = [table.name for table in (*_TRADE_TABLES, SANCTIONS, AUDIT_LOG)]
    store = open_working_copy(spark, source, target, without=excluded_tables)
    names = [table.name for table in feeds]
    stream_df = union_all(
        stream_table(spark, source, name, pace.files_per_batch) for name in names
    )
    with Scratch(spark) as scratch:
        validator = _MicroBatchValidator(store, feeds, actor, scratch)
        run_stream(stream_df, store, f"admit_{'_'.join(names)}", validator.decide, pace)
    return store


class _MicroBatchValidator:
    """Validates micro-batches. Lookups that need the full history run once, at startup."""

    def __init__(
        self, store: Store, feeds: Sequence[Table], actor: str | None, scratch: Scratch
    ):
        self._store = store
        self._actor = actor
        self._scratch = scratch
        self._feeds = {table.name: table for table in feeds}
        self._ledgers = [
            RangePartitionedTable(f"arrived_{table.name}", table.id) for table in feeds
        ]
        self._supply: tuple[list, DataFrame] | None = None
        self._last_event = open_market(store.spark, store.uri).last_id(AUDIT_LOG.name)
        self._own_ids = {}
        for name, state_table in zip(self._feeds, self._ledgers):
            max_seen_id = None
            if state_table.name in store:
                max_seen_id = (
                    store.read(state_table.name).agg(F.max(state_table.key)).first()[0]
                )
            self._own_ids[name] = track_locally_issued_ids(store, name, max_seen_id)

    def decide(self, batch: DataFrame, scratch: Scratch) -> Changes:
        """Validate the batch's new rows against the accounts and listings delivered so far."""
        ingest_new_files(self._store)
        market = open_market(self._store.spark, self._store.uri)
        feed_dfs, changes = first_arrivals(batch, self._ledgers, self._store, scratch)
        new_dfs = {
            table.name: df.filter(col(table.id).isNotNull()).select(*table.columns)
            for table, df in zip(self._feeds.values(), feed_dfs)
        }

        def validate_and_stage(name: str) -> dict[str, Files]:
            table = self._feeds[name]
            validated_df = self._judge(market, table, new_dfs[name], scratch)
            destination = when(isnull("reason"), name).otherwise(_quarantine(table))
            schemas = {name: table.schema, _quarantine(table): validated_df.schema}
            return self._store.stage_apart(validated_df, destination, schemas)

        spark, accepted_dfs = self._store.spark, {}
        with bounded_tasks(
            spark, estimate_size_bytes(feed_dfs)
        ), concurrent_partition_writers(spark, 2):
            new_dfs |= self._with_parents(market, new_dfs, scratch)
            for name, staged in run_in_parallel(
                spark, self._feeds, validate_and_stage
            ).items():
                accepted_dfs[name] = staged[name].read(spark)
                changes |= Changes(append=staged) | self._own_ids[name][1]
            return changes | self._log(accepted_dfs)

    def _with_parents(
        self, market: Market, new_dfs: dict[str, DataFrame], scratch: Scratch
    ) -> dict[str, DataFrame]:
        """Apply ``lookup_parents`` to non-purchase feeds, checking shared foreign keys once."""
        tables = [table for table in self._feeds.values() if table is not PURCHASES]
        results = {table.name: new_dfs[table.name] for table in tables}
        for key in dict.fromkeys(key for table in tables for key in table.foreign_keys):
            children = [table for table in tables if key in table.foreign_keys]
            combined_df = union_all(results[table.name] for table in children)
            references_df = union_all(new_dfs[table.name] for table in children)
            flagged_df = lookup_parents(
                market, combined_df, [key], references_df, scratch
            )
            results |= {
                table.name: flagged_df.filter(isnotnull(table.id)) for table in children
            }
        return results

    def _judge(
        self, market: Market, table: Table, df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        if table is PURCHASES:
            checked_df = add_purchase_rejection_reason(
                market, df, df, self._current_supply(market), scratch
            )
        else:
            keys = table.foreign_keys
            fk_reason = first_matching_label(
                (missing_parent_reason(key), ~has_parent(key)) for key in keys
            )
            checked_df = df.withColumn("refusal", fk_reason)
        is_invalid = any_of(
            condition for _, condition in row_level_checks(*table.fields)
        )
        checks = [
            ("invalid_row", is_invalid),
            ("id_taken", self._own_ids[table.name][0]),
        ]
        reason = coalesce("refusal", first_matching_label(checks)).alias("reason")
        return checked_df.select(*table.columns, reason)

    def _current_supply(self, market: Market) -> DataFrame:
        """Return ``get_listing_availability``, recomputed only when its input files change."""
        files = [
            self._store.tables[name] for name in ("listings", "products", "services")
        ]
        if not self._supply or self._supply[0] != files:
            self._scratch.clear()
            self._supply = files, self._scratch.keep(get_listing_availability(market))
        return self._supply[1]

    def _log(self, accepted_dfs: dict[str, DataFrame]) -> Changes:
        metadata_key = last_id_metadata_key(AUDIT_LOG.name)
        last_id = max(self._last_event, self._store.notes.get(metadata_key) or 0)
        auditable_dfs = {
            name: df for name, df in accepted_dfs.items() if name in AUDIT_TEMPLATES
        }
        events = all_audit_events(
            auditable_dfs, localtimestamp(), job_actor(self._actor)
        )
        numbered_df = assign_sequential_ids(
            events, AUDIT_LOG.id, ["event_type", source_id()], after=last_id
        )
        metrics = Observation()
        observed_df = numbered_df.select(*AUDIT_LOG.columns).observe(
            metrics, count("*").alias("count")
        )
        events = self._store.stage(AUDIT_LOG.name, observed_df)
        return Changes(
            append={AUDIT_LOG.name: events},
            notes={metadata_key: last_id + metrics.get["count"]},
        )


def _quarantine(table: Table) -> str:
    return f"{table.name}_quarantine"
