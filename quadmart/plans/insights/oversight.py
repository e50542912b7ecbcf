"""Checks for unlogged transactions, overselling, sanction violations and overlapping loans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from quadmart.functions.times import descending_time_key, month_start, seconds_between
from quadmart.model import codes
from quadmart.model.tables import BARTERS, LOANS, PURCHASES
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, rank, running_min, total
from quadmart.runtime.scratch import materialize
from quadmart.sources.tables import Source, open_market

_AUDITED_TRADE_TABLES = (
    (PURCHASES, "purchased_at"),
    (LOANS, "requested_at"),
    (BARTERS, "proposed_at"),
)


def audit_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile transactions with the audit log by transaction type and month.

    Counts transactions logged zero, one or multiple times, and reports the maximum logging delay.
    Grouping transactions and audit events together by id deduplicates and joins in one shuffle.
    """
    market = open_market(spark, source)

    def build_transaction_ref(kind: str, id_col: str) -> Column:
        return struct(lit(kind).alias("kind"), col(id_col).alias("id"))

    transaction_dfs = [
        market[table.name].select(
            lit(table.noun).alias("kind"),
            col(table.id).alias("id"),
            col(time_col).alias("at"),
            lit(True).alias("happened"),
        )
        for table, time_col in _AUDITED_TRADE_TABLES
    ]
    refs = array(
        *[
            build_transaction_ref(table.noun, table.id)
            for table, _ in _AUDITED_TRADE_TABLES
        ]
    )
    log_entries = (
        market["audit_log"].select(inline(refs), "logged_at").dropna(subset="id")
    )
    event_count = col("events")
    return (
        union_all([*transaction_dfs, log_entries])
        .groupBy("kind", "id")
        .agg(
            F.max("happened").alias("happened"),
            F.max("at").alias("at"),
            count("logged_at").alias("events"),
            F.min("logged_at").alias("logged_at"),
        )
        .filter("happened")
        .groupBy("kind", month_start("at").alias("month_start"))
        .agg(
            count("*").alias("transaction_count"),
            count_if(event_count == 0).alias("unlogged"),
            count_if(event_count == 1).alias("logged_once"),
            count_if(event_count > 1).alias("logged_repeatedly"),
            F.max(seconds_between(col("at"), col("logged_at"))).alias(
                "max_delay_seconds"
            ),
        )
    )


def oversold_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases that exceed a listing's stock, assuming one unit per purchase.

    Purchases are ranked only for listings whose row count before deduplication exceeds their stock.
    """
    market = open_market(spark, source)
    product_listings = market["listings"].filter(col("item_type") == codes.PRODUCT)
    stock = F.sum(greatest("stock", lit(0))).alias("stock_total")
    candidates = materialize(
        market["purchases"]
        .groupBy("listing_id")
        .count()
        .join(market["products"].groupBy("listing_id").agg(stock), "listing_id")
        .filter(col("count") > col("stock_total"))
        .join(product_listings, "listing_id", "left_semi")
        .drop("count")
    )
    purchases = market.rows("purchases", "listing_id", "purchased_at")
    ranked = with_running_aggregates(
        materialize(
            skew_join(
                purchases, candidates, "listing_id", sample_from=market["purchases"]
            )
        ),
        [col("purchased_at").isNull(), "purchased_at", "purchase_id"],
        by=["listing_id"],
        unit_number=rank(),
    )
    oversold = ranked.filter(col("unit_number") > col("stock_total"))
    return oversold.select("purchase_id", "listing_id", "unit_number", "stock_total")


def purchases_under_sanction(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases made under sanction, with the count and earliest of the active sanctions.

    A reverse-chronological sweep per buyer avoids a range join between purchases and sanctions.
    Each sanction interval opens at its end time and closes after its start time. If any interval
    is open, the earliest-starting one seen so far is also open, so a running minimum finds it.
    """
    market = open_market(spark, source)
    is_valid_range = coalesce(col("ended_at") >= col("started_at"), lit(True))
    sanctions = (
        market["sanctions"]
        .filter(is_valid_range)
        .withColumnRenamed("user_id", "buyer_id")
    )
    purchases = skew_join(
        market.rows("purchases", "buyer_id", "purchased_at").dropna(),
        sanctions.select("buyer_id").distinct(),
        "buyer_id",
        "left_semi",
        sample_from=market["purchases"],
    )

    def to_events(
        df: DataFrame, time_col: str, delta: int, *extra_cols: Column | str
    ) -> DataFrame:
        sort_key = descending_time_key(col(time_col)).alias("moment")
        return df.select("buyer_id", sort_key, lit(delta).alias("opened"), *extra_cols)

    timeline = union_all(
        [
            to_events(
                sanctions,
                "ended_at",
                1,
                struct("started_at", "sanction_id").alias("sanction"),
            ),
            to_events(purchases, "purchased_at", 0, "purchase_id"),
            to_events(sanctions, "started_at", -1, "sanction_id"),
        ]
    )
    # A null ended_at sorts first, so it is treated as later than any purchase.
    annotated = with_running_aggregates(
        materialize(timeline),
        ["moment", -col("opened")],
        by=["buyer_id"],
        sanction_count=total("opened"),
        first=running_min("sanction"),
    )
    return annotated.filter(
        col("purchase_id").isNotNull() & (col("sanction_count") > 0)
    ).select(
        "purchase_id",
        "buyer_id",
        "sanction_count",
        col("first.sanction_id").alias("first_sanction_id"),
    )


def peak_concurrent_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's peak number of concurrent loans and when it was first reached.

    A loan returned at the moment another starts does not overlap it.
    """
    market = open_market(spark, source)

    def to_events(loans: DataFrame) -> DataFrame:
        has_positive_duration = coalesce(
            col("returned_at") > col("started_at"), lit(True)
        )
        events = [
            struct(col(time_col).alias("at"), lit(delta).alias("step"))
            for time_col, delta in (("started_at", 1), ("returned_at", -1))
        ]
        return (
            loans.dropna(subset=["listing_id", "started_at"])
            .filter(has_positive_duration)
            .select("loan_id", "listing_id", inline(array(*events)))
            .dropna(subset="at")
        )

    running_counts = with_running_aggregates(
        to_events(market.rows("loans", "listing_id", "started_at", "returned_at")),
        ["at"],
        by=["listing_id"],
        sample_from=to_events(market["loans"]),
        out=total("step"),
    )
    return (
        running_counts.filter(col("step") == 1)
        .groupBy("listing_id")
        .agg(
            count("*").alias("loan_count"),
            F.max("out").alias("peak_loans"),
            min_by("at", struct(-col("out"), "at")).alias("peak_at"),
        )
    )
