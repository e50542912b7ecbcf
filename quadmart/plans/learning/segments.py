"""Buyer segmentation based on marketplace activity."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    stddev_pop,
    to_date,
)

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import BARTERS, LOANS, OFFERS, PURCHASES
from quadmart.operators.frames import union_all
from quadmart.plans.learning.classifier import log_size
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market

SEGMENTS_TABLE = "buyer_segments"
PROFILES_TABLE = "segment_profiles"

_ACTIVITY_TABLES = (
    (PURCHASES, "purchased_at"),
    (OFFERS, "offered_at"),
    (LOANS, "requested_at"),
    (BARTERS, "proposed_at"),
)
_COUNT_COLUMNS = [f"{table.noun}_count" for table, _ in _ACTIVITY_TABLES]
_FEATURE_COLUMNS = ["days_idle", "total_spent", *_COUNT_COLUMNS]


def buyer_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    segments: int = 5,
    as_of: datetime = PERIOD_CLOSE,
    seed: int = 42,
) -> DataFrame:
    """Return each buyer's segment and the features used to assign it.

    Buyers with no transactions form segment 0. The rest are clustered by k-means on recency, spend
    and the four transaction counts, each log-transformed and standardised. Their segments are
    numbered in ascending order of spend. ``segment_profiles`` summarises each segment.
    """
    store = Store(spark, target)
    with Scratch(spark) as scratch:
        features = scratch.keep(
            _build_buyer_features(open_market(spark, source), as_of)
        )
        has_activity = col("days_idle").isNotNull()
        segment_dfs = [
            features.filter(~has_activity).withColumn("segment", lit(0)),
            _cluster_buyers(features.filter(has_activity), segments, seed),
        ]
        assignments = store.stage(
            SEGMENTS_TABLE,
            union_all(segment_dfs).select("buyer_id", "segment", *_FEATURE_COLUMNS),
        )
    means = [
        avg(column).cast("double").alias(f"mean_{column}")
        for column in _FEATURE_COLUMNS
    ]
    profiles = (
        assignments.read(spark)
        .groupBy("segment")
        .agg(count("*").alias("buyers"), *means)
    )
    store.commit(replace={SEGMENTS_TABLE: assignments, PROFILES_TABLE: profiles})
    return store.read(SEGMENTS_TABLE)


def _build_buyer_features(market: Market, as_of: datetime) -> DataFrame:
    """Compute each buyer's recency, spend and counts from transactions dated up to ``as_of``."""
    transactions = union_all(
        market.rows(
            table.name,
            "buyer_id",
            time_col,
            *(["amount"] if table is PURCHASES else []),
        )
        .withColumnRenamed(time_col, "at")
        .filter(col("at") <= timestamp_ntz_literal(as_of))
        for table, time_col in _ACTIVITY_TABLES
    )
    totals = transactions.groupBy("buyer_id").agg(
        datediff(lit(as_of.date()), to_date(F.max("at"))).alias("days_idle"),
        F.sum("amount").alias("total_spent"),
        *[
            count(table.id).alias(name)
            for (table, _), name in zip(_ACTIVITY_TABLES, _COUNT_COLUMNS)
        ],
    )
    return (
        market.holders("buyer")
        .join(totals, "buyer_id", "left")
        .fillna(0, _FEATURE_COLUMNS[1:])
    )


def _cluster_buyers(buyers: DataFrame, segments: int, seed: int) -> DataFrame:
    log_features = [log_size(column) for column in _FEATURE_COLUMNS]
    stddevs = buyers.agg(*map(stddev_pop, log_features)).first()
    if not any(stddevs):
        return buyers.withColumn("segment", lit(1))
    scaled = array(
        *[value / (stddev or 1.0) for value, stddev in zip(log_features, stddevs)]
    )
    train_df = buyers.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(train_df)

    spend = [
        centroid[_FEATURE_COLUMNS.index("total_spent")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = lit(sorted(range(len(spend)), key=spend.__getitem__))
    segment = array_position(clusters_by_spend, col("prediction")).cast("int")
    return model.transform(train_df).select(*buyers.columns, segment.alias("segment"))
