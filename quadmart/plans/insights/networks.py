"""Graph analytics on transactions: barter cycles and components, trading rings and trust ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from quadmart.market import Market
from quadmart.model import codes
from quadmart.operators import graphs
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import materialize
from quadmart.sources.tables import Source, open_market


def barter_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find cycles of two or three pending barters that could be settled together."""
    cycles = graphs.find_short_cycles(
        materialize(_build_pending_barter_edges(open_market(spark, source)).distinct())
    )
    return cycles.select(
        *[
            get("cycle", i).alias(f"{ordinal}_listing_id")
            for i, ordinal in enumerate(("first", "second", "third"))
        ]
    )


def barter_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of listings linked by pending barters."""
    components = graphs.connected_components(
        _build_pending_barter_edges(open_market(spark, source))
    )
    return components.toDF("listing_id", "component_id", "component_size")


def trade_rings(
    spark: SparkSession, source: Source, *, min_purchases: int = 3
) -> DataFrame:
    """Detect circular trading as strongly connected components of the repeat-purchase graph."""
    edges = _build_payment_edges(open_market(spark, source)).filter(
        col("weight") >= min_purchases
    )
    return graphs.strongly_connected_components(edges).toDF(
        "user_id", "ring_id", "ring_size"
    )


def user_trust_rank(
    spark: SparkSession, source: Source, *, tolerance: float = 0.001
) -> DataFrame:
    """Compute each user's trust score using weighted PageRank on the buyer-to-seller graph."""
    market = open_market(spark, source)
    users = market["accounts"].select(col("user_id").alias("node"))
    ranks = graphs.page_rank(
        users, _build_payment_edges(market, among=users), tolerance=tolerance
    )
    return ranks.toDF("user_id", "trust")


def _build_pending_barter_edges(market: Market) -> DataFrame:
    """Build an offered-to-wanted listing edge for each pending barter, excluding self-loops."""
    return (
        market["barters"]
        .filter(col("status") == codes.BARTER_PENDING)
        .select(
            col("offered_listing_id").alias("src"),
            col("wanted_listing_id").alias("dst"),
        )
        .filter(col("src") != col("dst"))
    )


def _build_payment_edges(market: Market, among: DataFrame | None = None) -> DataFrame:
    """Build buyer-to-seller edges weighted by purchase count, excluding self-loops."""
    raw_purchases = market["purchases"]
    purchases = market.rows("purchases", "buyer_id", "listing_id")
    listings = market.rows("listings", "seller_id")
    if among is not None:
        buyers = among.toDF("buyer_id")
        sellers = among.toDF("seller_id")
        purchases = skew_join(
            purchases, buyers, "buyer_id", "left_semi", sample_from=raw_purchases
        )
        listings = skew_join(listings, sellers, "seller_id", "left_semi")
    return (
        skew_join(purchases, listings, "listing_id", sample_from=raw_purchases)
        .filter(col("buyer_id") != col("seller_id"))
        .groupBy(col("buyer_id").alias("src"), col("seller_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )
