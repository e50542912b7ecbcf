"""Reports on purchases, offers and loans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, make_ym_interval, to_date

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import MONEY_TOTAL
from quadmart.operators.frames import register_temp_view
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import (
    with_running_aggregates,
    rank_low_cardinality,
    total,
)
from quadmart.sources.tables import Source, open_market


def self_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who bought a product from their own listing, one row per user and product."""
    market = open_market(spark, source)
    purchase_keys = market["purchases"].select(
        "listing_id", col("buyer_id").alias("seller_id")
    )
    listings = market["listings"].select("listing_id", "seller_id", "title")
    dual_role_users = market["accounts"].filter(col("is_buyer") & col("is_seller"))
    self_purchased = skew_join(
        listings.join(
            purchase_keys.distinct(), ["listing_id", "seller_id"], "left_semi"
        ),
        dual_role_users.select(col("user_id").alias("seller_id"), "full_name"),
        "seller_id",
        sample_from=market.sample("listings"),
    ).withColumnRenamed("seller_id", "user_id")
    products = market.rows("products", "listing_id")
    matched_products = skew_join(
        products, self_purchased, "listing_id", sample_from=market.sample("products")
    )
    return matched_products.select("user_id", "full_name", "product_id", "title")


def seller_revenue(
    spark: SparkSession, source: Source, *, above: int = 50_000
) -> DataFrame:
    """Return total revenue per seller, for sellers whose revenue exceeds ``above``.

    Purchases are pre-aggregated per listing, so a high-volume listing joins as a single row.
    """
    market = open_market(spark, source)
    return (
        market.rows("purchases", "listing_id", "amount")
        .groupBy("listing_id")
        .agg(F.sum("amount").alias("revenue"))
        .join(market.rows("listings", "seller_id"), "listing_id")
        .groupBy("seller_id")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
        .filter(col("revenue") > above)
        .join(market["accounts"], col("seller_id") == col("user_id"))
        .select("seller_id", "full_name", "revenue")
    )


def highest_offer_per_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest offer on each listing, including rejected offers."""
    offers = open_market(spark, source)["offers"].filter(col("listing_id").isNotNull())
    return offers.groupBy("listing_id").agg(F.max("amount").alias("max_offer"))


def frequent_borrowers(
    spark: SparkSession, source: Source, *, more_than: int = 2
) -> DataFrame:
    """Return loan counts for users with more than ``more_than`` loans, regardless of status."""
    market = open_market(spark, source)
    return (
        market.rows("loans", "buyer_id")
        .groupBy("buyer_id")
        .agg(count("*").alias("loan_count"))
        .filter(col("loan_count") > more_than)
        .join(market["accounts"], col("buyer_id") == col("user_id"))
        .select("buyer_id", "full_name", "loan_count")
    )


def payment_method_volume(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = PERIOD_CLOSE,
    months: int = 6,
) -> DataFrame:
    """Sum and count purchases by payment method from ``months`` calendar months before ``as_of``."""
    since = timestamp_ntz_literal(as_of) - make_ym_interval(lit(0), lit(months))
    return (
        open_market(spark, source)
        .rows("purchases", "payment_method", "amount", "purchased_at")
        .filter(col("purchased_at") >= since)
        .groupBy("payment_method")
        .agg(F.sum("amount").alias("volume"), count("*").alias("purchase_count"))
    )


def top_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buyer with the highest total spend, including ties."""
    totals = (
        open_market(spark, source)
        .rows("purchases", "buyer_id", "amount")
        .dropna()
        .groupBy("buyer_id")
        .agg(F.sum("amount").alias("total_spent"))
    )
    return totals.filter(
        col("total_spent") == totals.agg(F.max("total_spent")).scalar()
    )


def buyer_running_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's running spend at every purchase. Tied timestamps share the same total."""
    market = open_market(spark, source)
    return with_running_aggregates(
        market.rows("purchases", "buyer_id", "purchased_at", "amount").dropna(),
        ["purchased_at"],
        by=["buyer_id"],
        sample_from=market.sample("purchases").rows,
        running_spend=total("amount"),
    ).withColumn("running_spend", col("running_spend").cast(MONEY_TOTAL))


def platform_running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute running platform revenue ordered by purchase time and id and register a temp view."""
    market = open_market(spark, source)
    running_totals = with_running_aggregates(
        market.rows("purchases", "purchased_at", "amount").dropna(),
        ["purchased_at", "purchase_id"],
        sample_from=market.sample("purchases").rows,
        running_revenue=total("amount"),
    ).withColumn("running_revenue", col("running_revenue").cast(MONEY_TOTAL))
    return register_temp_view(running_totals, "platform_running_revenue")


def overdue_loans(
    spark: SparkSession, source: Source, *, as_of: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Rank overdue active loans by calendar days late and register a temp view."""
    market = open_market(spark, source)
    overdue = loans_past_due(market, as_of).select(
        "loan_id",
        col("full_name").alias("debtor"),
        "title",
        "due_at",
        datediff(lit(as_of.date()), to_date("due_at")).alias("days_late"),
    )
    ranked = rank_low_cardinality(market.reusable(overdue), "days_late", "late_rank")
    return register_temp_view(ranked, "overdue_loans")


def loans_past_due(market: Market, as_of: datetime) -> DataFrame:
    """Return active loans due before ``as_of`` that have a matching buyer and listing."""
    is_overdue = (col("status") == codes.LOAN_ACTIVE) & (
        col("due_at") < timestamp_ntz_literal(as_of)
    )
    sample = market.sample(
        f"loans overdue at {as_of}", market["loans"].filter(is_overdue)
    )
    loans = market.rows("loans", "buyer_id", "listing_id", "due_at", "status").filter(
        is_overdue
    )
    with_buyers = skew_join(
        loans, market.holders("buyer", "full_name"), "buyer_id", sample_from=sample
    )
    return skew_join(
        with_buyers, market.rows("listings", "title"), "listing_id", sample_from=sample
    )
