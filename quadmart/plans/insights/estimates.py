"""Sketch-based approximate metrics that avoid the sort or much larger shuffle of exact results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from quadmart.functions.times import month_start
from quadmart.operators.joins import skew_join
from quadmart.operators.profiles import SKETCH_BITS
from quadmart.sources.tables import Source, open_market

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_amount_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amount per payment method.

    Each result is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("amount", list(_QUANTILES.values()), accuracy)
    return (
        open_market(spark, source)
        .rows("purchases", "payment_method", "amount")
        .dropna(subset="amount")
        .groupBy("payment_method")
        .agg(
            count("*").alias("purchase_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def approx_seller_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts for each seller.

    The cumulative count merges the monthly HLL sketches, which avoids sorting buyer histories.
    """
    market = open_market(spark, source)
    month = month_start("purchased_at").alias("month_start")
    purchases = market["purchases"].select("buyer_id", "listing_id", month).dropna()
    listings = market.rows("listings", "seller_id")
    cumulative_window = Window.partitionBy("seller_id").orderBy("month_start")
    return (
        skew_join(purchases.distinct(), listings, "listing_id", sample_from=purchases)
        .groupBy("seller_id", "month_start")
        .agg(hll_sketch_agg("buyer_id", SKETCH_BITS).alias("buyers"))
        .select(
            "seller_id",
            "month_start",
            hll_sketch_estimate("buyers").alias("month_buyers"),
            hll_sketch_estimate(hll_union_agg("buyers").over(cumulative_window)).alias(
                "buyers_to_date"
            ),
        )
    )
