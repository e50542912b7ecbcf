"""Reports based on the seller reliability score."""

from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from quadmart.model import codes
from quadmart.operators import scoring
from quadmart.operators.frames import register_temp_view
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, dense_rank
from quadmart.operators.scoring import ESTABLISHED_SELLER_MIN_SALES, PRIOR_SALES
from quadmart.runtime.scratch import Scratch, materialize
from quadmart.sources.tables import Source, open_market
from quadmart.views import load_view_sql

# The labels that consumers of the outlier report expect.
HIGH_OUTLIER_LABEL = "Exito Atipico (Fuera del limite Chebyshev)"
LOW_OUTLIER_LABEL = "Ventas Muy Bajas"
NORMAL_LABEL = "Comportamiento Normal (Dentro del 75 por ciento esperado)"

_SIX_DECIMAL_PLACES = Decimal("0.000001")


def seller_reliability(
    spark: SparkSession, source: Source, *, prior_sales: int = PRIOR_SALES
) -> DataFrame:
    """Return Bayesian seller scores, shrinking ratings with few sales towards the global mean."""
    scores = scoring.seller_scores(open_market(spark, source), prior_sales)
    return scores.select("seller_id", "score")


def product_sale_score(
    spark: SparkSession, source: Source, *, prior_sales: int = PRIOR_SALES
) -> DataFrame:
    """Return each product's sale score, which is its seller's reliability score."""
    return scoring.product_scores(open_market(spark, source), prior_sales)


def product_score_outliers(
    spark: SparkSession, source: Source, *, sigmas: int = 2
) -> DataFrame:
    """Flag products over ``sigmas`` standard deviations from the mean, sorted by descending score.

    The mean and population standard deviation are computed from exact sums, so a score exactly on
    a bound is deterministically classified as normal.
    """
    score = col("score")
    scores, metrics = Scratch(spark).keep_measured(
        product_sale_score(spark, source).dropna(),
        count=F.count("*"),
        summed=F.sum(score),
        squared=F.sum(score * score),
    )
    count = metrics["count"]
    score_sum = metrics["summed"]
    sum_of_squares = metrics["squared"]
    with localcontext(prec=80):
        mean = score_sum / count if count else Decimal(0)
        sigma = (
            (count * sum_of_squares - score_sum**2).sqrt() / count
            if count
            else Decimal(0)
        )
        lower = mean - sigmas * sigma
        upper = mean + sigmas * sigma

    def to_rounded_literal(value: Decimal) -> Column:
        return lit(float(value.quantize(_SIX_DECIMAL_PLACES, ROUND_HALF_UP)))

    # Scores have six decimal places, so rounding the bounds inwards to six flags the same rows.
    diagnosis = (
        when(
            score > lit(upper.quantize(_SIX_DECIMAL_PLACES, ROUND_FLOOR)),
            HIGH_OUTLIER_LABEL,
        )
        .when(
            score < lit(lower.quantize(_SIX_DECIMAL_PLACES, ROUND_CEILING)),
            LOW_OUTLIER_LABEL,
        )
        .otherwise(NORMAL_LABEL)
    )
    return scores.orderBy(score.desc(), "product_id").withColumns(
        {
            "mean": to_rounded_literal(mean),
            "sigma": to_rounded_literal(sigma),
            "upper_bound": to_rounded_literal(upper),
            "diagnosis": diagnosis,
        }
    )


def seller_leaderboard(
    spark: SparkSession,
    source: Source,
    *,
    min_sales: int = ESTABLISHED_SELLER_MIN_SALES
) -> DataFrame:
    """Rank established sellers by reliability and register a temp view.

    Each row includes the score gap to the seller ranked above.
    """
    sellers = open_market(spark, source).holders("seller", "rating", "completed_sales")
    view_name = "seller_leaderboard"
    leaderboard = spark.sql(
        load_view_sql(view_name),
        seller=sellers,
        prior_sales=PRIOR_SALES,
        min_sales=min_sales,
    )
    return register_temp_view(leaderboard, view_name)


def rerated_seller_leaderboard(
    spark: SparkSession,
    source: Source,
    *,
    min_sales: int = ESTABLISHED_SELLER_MIN_SALES
) -> DataFrame:
    """Compare leaderboard ranks before and after recomputing ratings from product ratings."""
    market = open_market(spark, source)
    stored_ratings = market.holders("seller", "rating", "completed_sales")
    sellers = materialize(scoring.with_product_rating(market, stored_ratings))
    scored = sellers.filter(col("completed_sales") >= min_sales).select(
        "seller_id",
        "new_rating",
        *[
            scoring.reliability(
                scoring.prior_rating(sellers, rating_column), rating=rating_column
            ).alias(score_column)
            for score_column, rating_column in (
                ("old_score", "rating"),
                ("new_score", "new_rating"),
            )
        ],
    )
    scored = materialize(scored)
    old_ranks = with_running_aggregates(
        scored.dropna(), [-col("old_score")], old_rank=dense_rank()
    )
    new_ranks = with_running_aggregates(
        scored, [-col("new_score")], new_rank=dense_rank()
    )
    return new_ranks.join(
        old_ranks.select("seller_id", "old_rank"), "seller_id", "left"
    ).select(
        *scored.columns,
        "old_rank",
        "new_rank",
        (col("old_rank") - col("new_rank")).alias("places_gained"),
    )


def seller_product_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's stored rating and mean product rating (0.0 if no product is rated)."""
    market = open_market(spark, source)
    return scoring.with_product_rating(market, market.holders("seller", "rating"))


def subject_top_products(
    spark: SparkSession, source: Source, *, places: int = 5
) -> DataFrame:
    """Return the top available products per subject, by seller reliability and then lowest price.

    Spark keeps only the top rows of each subject before the window's shuffle, so a popular
    subject does not cause skew.
    """
    market = open_market(spark, source)
    sellers = scoring.seller_scores(market).select("seller_id", "score").dropna()
    active_listings = market["listings"].filter(col("status") == codes.LISTING_ACTIVE)
    scored_listings = skew_join(
        active_listings.select("listing_id", "seller_id"), sellers, "seller_id"
    )
    in_stock = market.subject_links("listing_id", "price", "stock").filter(
        col("stock") > 0
    )
    rank_window = Window.partitionBy("subject_id").orderBy(
        desc("score"), "price", "product_id"
    )
    return (
        skew_join(in_stock, scored_listings, "listing_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(market.subjects().select("subject_id").distinct(), "subject_id")
        .select("subject_id", "place", "product_id", "seller_id", "score", "price")
    )
