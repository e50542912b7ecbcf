"""Reports on users and their roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from quadmart.market import Market
from quadmart.model import codes
from quadmart.operators.frames import register_temp_view
from quadmart.operators.ordered import rank_low_cardinality
from quadmart.sources.tables import Source, open_market


def users_never_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users who do not have the seller role."""
    accounts = open_market(spark, source)["accounts"]
    return accounts.filter(~col("is_seller")).select("full_name", "email")


def sellers_without_active_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names of sellers with no active listing. Names are not deduplicated."""
    return find_inactive_sellers(open_market(spark, source)).select("full_name")


def users_per_university(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per university, returning 0 for universities with none."""
    market = open_market(spark, source)
    user_counts = market["accounts"].groupBy("university_id").count()
    return (
        market["universities"]
        .join(user_counts, "university_id", "left")
        .select("university_name", coalesce("count", lit(0)).alias("user_count"))
    )


def buyer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count purchases and offers per buyer, dense-rank by purchases and register a temp view."""
    market = open_market(spark, source)
    activity = market.holders("buyer", "full_name")
    for feed, count_column in (
        ("purchases", "purchase_count"),
        ("offers", "offer_count"),
    ):
        counts = (
            market.rows(feed, "buyer_id")
            .groupBy("buyer_id")
            .agg(count("*").alias(count_column))
        )
        activity = activity.join(counts, "buyer_id", "left").fillna(0, [count_column])
    # Cardinality is low: counts that sum to n have at most sqrt(2n) + 1 distinct values.
    ranked = rank_low_cardinality(activity, "purchase_count", "buyer_rank", dense=True)
    return register_temp_view(ranked, "buyer_activity")


def find_inactive_sellers(market: Market) -> DataFrame:
    """Return the id and name of each seller with no active listing."""
    active_listings = market["listings"].filter(col("status") == codes.LISTING_ACTIVE)
    active_sellers = active_listings.select("seller_id").distinct()
    return market.holders("seller", "full_name").join(
        active_sellers, "seller_id", "left_anti"
    )
