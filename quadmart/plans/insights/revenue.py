"""Revenue reports by seller, category and university, plus accepted offer conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    struct,
    when,
)

from quadmart.functions.text import fold
from quadmart.functions.times import descending_time_key, month_start, seconds_between
from quadmart.model import codes
from quadmart.model.tables import MONEY_TOTAL
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, running_min
from quadmart.sources.tables import Source, open_market

# Maps each scorecard count to its source table and the column referencing the seller's listing.
_TRADE_COUNT_SOURCES = {
    "offer_count": ("offers", "listing_id"),
    "loan_count": ("loans", "listing_id"),
    "barter_count": ("barters", "wanted_listing_id"),
}


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's listing and transaction metrics, and the drift in ``completed_sales``.

    Each transaction type is counted separately and then summed per seller to avoid join fan-out.
    """
    market = open_market(spark, source)
    listings = market.rows("listings", "seller_id", "status")
    other_transactions = union_all(
        market.rows(table, column).select(
            col(column).alias("listing_id"), lit(1).alias(name)
        )
        for name, (table, column) in _TRADE_COUNT_SOURCES.items()
    )
    listing_counts = other_transactions.groupBy("listing_id").agg(
        *[count(name).alias(name) for name in _TRADE_COUNT_SOURCES]
    )
    seller_activity = (
        listings.join(listing_counts, "listing_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("listing_count"),
            count_if(col("status") == codes.LISTING_ACTIVE).alias("active_count"),
            *[F.sum(name).alias(name) for name in _TRADE_COUNT_SOURCES],
        )
    )
    purchases = market.rows("purchases", "listing_id", "buyer_id", "amount")
    sales = (
        skew_join(purchases, listings, "listing_id", sample_from=market["purchases"])
        .groupBy("seller_id")
        .agg(
            count("*").alias("purchase_count"),
            F.sum("amount").alias("revenue"),
            count_distinct("buyer_id").alias("buyer_count"),
        )
    )
    metric_cols = [
        "listing_count",
        "active_count",
        "purchase_count",
        *_TRADE_COUNT_SOURCES,
    ]
    metric_cols += ["revenue", "buyer_count"]
    return (
        market.holders("seller", "completed_sales")
        .join(seller_activity, "seller_id", "left")
        .join(sales, "seller_id", "left")
        .fillna(0, metric_cols)
        .withColumn("counter_drift", col("completed_sales") - col("purchase_count"))
        .select("seller_id", *metric_cols, "counter_drift")
    )


def category_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly and cumulative revenue per normalised category name.

    A purchase counts in full for every category of its listing.
    """
    market = open_market(spark, source)
    categories = (
        market.category_links("listing_id")
        .select("listing_id", fold("spelling").alias("category_name"))
        .distinct()
    )
    listing_revenue = (
        market.rows("purchases", "listing_id", "amount", "purchased_at")
        .dropna()
        .groupBy("listing_id", month_start("purchased_at").alias("month_start"))
        .agg(count("*").alias("purchase_count"), F.sum("amount").alias("revenue"))
    )
    running_window = Window.partitionBy("category_name").orderBy("month_start")
    return (
        listing_revenue.join(categories, "listing_id")
        .groupBy("category_name", "month_start")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .withColumn(
            "running_revenue", F.sum("revenue").over(running_window).cast(MONEY_TOTAL)
        )
    )


def university_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up total and on-campus revenue by seller university, by country and overall.

    Sales are pre-aggregated by buyer and university before joining to buyer accounts. This leaves
    at most one row per buyer and university, so only the purchase-listing join needs skew handling.
    """
    market = open_market(spark, source)
    accounts = market.rows("accounts", "university_id")
    sellers = skew_join(
        accounts, market.rows("universities", "country"), "university_id"
    )
    listing_universities = skew_join(
        market.rows("listings", "seller_id"),
        sellers.withColumnRenamed("user_id", "seller_id"),
        "seller_id",
    )
    purchases = market.rows("purchases", "listing_id", "buyer_id", "amount").dropna(
        subset="amount"
    )
    sales = (
        skew_join(
            purchases,
            listing_universities,
            "listing_id",
            sample_from=market["purchases"],
        )
        .groupBy("country", "university_id", "buyer_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
        .join(accounts.toDF("buyer_id", "home_id"), "buyer_id", "left")
    )

    grain = (
        when(grouping("country") == 1, "total")
        .when(grouping("university_id") == 1, "country")
        .otherwise("university")
    )
    on_campus = when(col("home_id") == col("university_id"), col("amount")).otherwise(0)
    metrics = {
        "purchase_count": F.sum("purchases"),
        "revenue": F.sum("amount").cast(MONEY_TOTAL),
        "buyer_count": count_distinct("buyer_id"),
        "on_campus_revenue": F.sum("on_campus").cast(MONEY_TOTAL),
    }
    return (
        sales.withColumn("on_campus", on_campus)
        .rollup("country", "university_id")
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("grain", "country", "university_id", *metrics)
    )


def offer_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Match each accepted offer to the buyer's next purchase of that listing, if any.

    This is a forward as-of join, computed as a running minimum over offers and purchases in
    descending time order. A regular join would fan out to every matching offer-purchase pair.
    """
    market = open_market(spark, source)
    join_keys = ["buyer_id", "listing_id"]

    def build_timeline(offers: DataFrame, purchases: DataFrame) -> DataFrame:
        offer_events = offers.filter(col("status") == codes.OFFER_ACCEPTED).select(
            *join_keys, col("offered_at").alias("at"), "offer_id", "amount"
        )
        purchase_events = purchases.dropna(subset=[*join_keys, "purchased_at"]).select(
            *join_keys,
            col("purchased_at").alias("at"),
            struct("purchased_at", "purchase_id", "amount").alias("purchase"),
        )
        return union_all([offer_events, purchase_events])

    purchases = market.rows("purchases", *join_keys, "amount", "purchased_at")
    with_next_purchase = with_running_aggregates(
        build_timeline(market.rows("offers"), purchases),
        [descending_time_key(col("at"))],
        by=join_keys,
        sample_from=build_timeline(market["offers"], market["purchases"]),
        next=running_min("purchase"),
    )
    return with_next_purchase.filter(col("offer_id").isNotNull()).select(
        "offer_id",
        "next.purchase_id",
        seconds_between(col("at"), col("next.purchased_at")).alias("wait_seconds"),
        (col("next.amount") - col("amount")).alias("amount_gap"),
    )
