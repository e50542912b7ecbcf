"""Seller reliability scores based on ratings and completed sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from quadmart.functions.numbers import (
    SCORE,
    bayesian_average,
    mean_or_zero,
    rounded_quotient,
)
from quadmart.market import Market
from quadmart.operators.joins import skew_join

# Weight of the prior (the mean rating across all sellers), expressed as a number of sales.
PRIOR_SALES = 10
# Minimum sales for a seller to appear on the leaderboard.
ESTABLISHED_SELLER_MIN_SALES = 10


def prior_rating(sellers: DataFrame, rating: str = "rating") -> Column:
    """Return the mean non-null seller rating, to four decimal places, as a scalar subquery."""
    mean = rounded_quotient(
        F.sum(col(rating).cast("decimal(8,1)")), count(rating), SCORE.scale
    )
    return sellers.agg(mean.cast(SCORE)).scalar()


def reliability(
    prior: Column, prior_sales: int = PRIOR_SALES, rating: str = "rating"
) -> Column:
    """Return a seller's Bayesian average rating; fewer sales give ``prior`` more weight."""
    return bayesian_average(col(rating), col("completed_sales"), prior, prior_sales)


def seller_scores(market: Market, prior_sales: int = PRIOR_SALES) -> DataFrame:
    """Return each seller's rating, completed sales count and reliability ``score``."""
    sellers = market.holders("seller", "rating", "completed_sales")
    return sellers.withColumn("score", reliability(prior_rating(sellers), prior_sales))


def product_scores(market: Market, prior_sales: int = PRIOR_SALES) -> DataFrame:
    """Score each product by its seller's reliability, or by the prior if it has no seller."""
    sellers = market.holders("seller", "rating", "completed_sales")
    prior = prior_rating(sellers)
    scored_sellers = sellers.select(
        "seller_id", reliability(prior, prior_sales).alias("score")
    )
    listings = market.rows("listings", "seller_id")
    products = market.rows("products", "listing_id")
    scored_listings = skew_join(
        listings, scored_sellers, "seller_id", sample_from=market.sample("listings")
    )
    products = skew_join(
        products,
        scored_listings,
        "listing_id",
        "left",
        sample_from=market.sample("products"),
    )
    score = when(col("seller_id").isNull(), prior).otherwise(col("score"))
    return products.select("product_id", score.cast("decimal(12,6)").alias("score"))


def rating_totals(market: Market) -> DataFrame:
    """Return the ``rated_products`` count and ``rating_sum`` per listing with rated products."""
    return (
        market["products"]
        .filter(col("rating").isNotNull())
        .groupBy("listing_id")
        .agg(count("*").alias("rated_products"), F.sum("rating").alias("rating_sum"))
    )


def seller_rating_totals(market: Market) -> DataFrame:
    """Aggregate ``rating_totals`` by seller, regardless of listing status."""
    return (
        rating_totals(market)
        .join(market.rows("listings", "seller_id"), "listing_id")
        .groupBy("seller_id")
        .agg(*[F.sum(name).alias(name) for name in ("rated_products", "rating_sum")])
    )


def with_product_rating(market: Market, sellers: DataFrame) -> DataFrame:
    """Add each seller's ``rated_products`` count and mean product rating, ``new_rating``."""
    return sellers.join(seller_rating_totals(market), "seller_id", "left").select(
        *sellers.columns,
        coalesce("rated_products", lit(0)).alias("rated_products"),
        mean_or_zero(col("rating_sum"), col("rated_products")).alias("new_rating"),
    )
