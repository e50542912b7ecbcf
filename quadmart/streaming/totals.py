"""Aggregates that are updated incrementally as purchases and bids arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date

from quadmart.model.tables import MONEY_TOTAL
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Changes, Store
from quadmart.sources.tables import open_market, stream_table
from quadmart.streaming.ledger import RangePartitionedTable
from quadmart.streaming.runner import TriggerConfig, first_arrivals, run_stream
from quadmart.streaming.upserts import KeyedTable

SELLER_TOTALS = KeyedTable("seller_totals", ("seller_id",))
LEADING_OFFERS = KeyedTable("leading_offers", ("listing_id",))
DAILY_VOLUME = KeyedTable("daily_payment_volume", ("purchase_date", "payment_method"))


def stream_seller_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each seller's sales count, revenue and latest sale timestamp.

    Each micro-batch is pre-aggregated by listing before the join to listings, so a best-selling
    listing contributes only one row to the join.
    """
    aggregations = [
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.max("last_purchased_at").alias("last_purchased_at"),
    ]

    def aggregate_sales(purchases_df: DataFrame) -> DataFrame:
        return (
            purchases_df.filter(col("amount").isNotNull())
            .groupBy("listing_id")
            .agg(
                count("*").alias("purchase_count"),
                F.sum("amount").alias("revenue"),
                F.max("purchased_at").alias("last_purchased_at"),
            )
            .join(
                open_market(spark, source).rows("listings", "seller_id"), "listing_id"
            )
        )

    return _maintain_totals(
        Store(spark, target), source, pace, SELLER_TOTALS, aggregate_sales, aggregations
    )


def stream_daily_payment_volume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily volume per payment method. Late purchases count toward their purchase date."""
    aggregations = [
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("volume").cast(MONEY_TOTAL).alias("volume"),
    ]

    def select_payments(purchases_df: DataFrame) -> DataFrame:
        return purchases_df.filter(col("purchased_at").isNotNull()).select(
            to_date("purchased_at").alias("purchase_date"),
            "payment_method",
            lit(1).alias("purchase_count"),
            col("amount").alias("volume"),
        )

    return _maintain_totals(
        Store(spark, target), source, pace, DAILY_VOLUME, select_payments, aggregations
    )


def stream_highest_offer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the highest bid on each listing, breaking ties by the earliest offer time.

    Duplicate bids cannot change the ``min`` aggregate, so the state is one row per listing, with no
    ids tracked for deduplication.
    """
    sort_key = struct(
        (-col("amount")).alias("shortfall"),
        col("offered_at").isNull().alias("undated"),
        "offered_at",
        "offer_id",
        "buyer_id",
        col("amount").alias("max_offer"),
    )
    highest_offers_df = (
        stream_table(spark, source, "offers", pace.files_per_batch)
        .dropna(subset=["listing_id", "amount"])
        .groupBy("listing_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "listing_id",
            "best.offer_id",
            "best.buyer_id",
            "best.max_offer",
            "best.offered_at",
        )
    )
    return LEADING_OFFERS.follow(highest_offers_df, Store(spark, target), pace)


def _maintain_totals(
    store: Store,
    source: str,
    pace: TriggerConfig,
    table: KeyedTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    aggregations: Sequence[Column],
) -> DataFrame:
    """Apply ``compute_deltas`` to each batch's new purchases and upsert the affected totals.

    ``aggregations`` are applied to both the deltas and the stored totals. The processed purchase
    ids are committed together with the totals.
    """
    processed_ids = RangePartitionedTable(f"{table.name}_purchase_ids", "purchase_id")

    def update_totals(batch_df: DataFrame, scratch: Scratch) -> Changes:
        (purchases_df,), state_changes = first_arrivals(
            batch_df, [processed_ids], store, scratch
        )
        totals_df = compute_deltas(purchases_df).groupBy(*table.key).agg(*aggregations)
        if table.name in store:
            deltas_df = scratch.keep(totals_df)
            totals_df = (
                table.matching(store, deltas_df)
                .union(deltas_df)
                .groupBy(*table.key)
                .agg(*aggregations)
            )
        return state_changes | table.upsert(store, totals_df)

    stream_df = stream_table(store.spark, source, "purchases", pace.files_per_batch)
    run_stream(stream_df, store, table.name, update_totals, pace)
    return table.read(store)
