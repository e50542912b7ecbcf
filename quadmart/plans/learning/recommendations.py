"""Listing recommendations based on purchase history and shared search preferences.

Listings are ranked by popularity within groups (the ``shelf`` column): one per topic, plus a
catch-all. A listing's score is its share of a group's demand times the buyer's affinity for that
group, maximised over its groups. The exact top N therefore comes from each group's highest-ranked
listings, with no cross join of buyers and listings. A group known only through buyers with the same
search preferences is scored only if its top listing could still reach the buyer's top N.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    row_number,
    sequence,
    when,
)

from quadmart.functions.text import fold
from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model import codes
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes, union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, rank
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market

RECOMMENDATIONS_TABLE = "recommendations"
QUALITY_TABLE = "recommendation_quality"

_CATCH_ALL_GROUP = "*"
# Weights of search preferences and overall popularity, in units of a buyer's own purchases.
_PREFERENCE_WEIGHT = 2.0
_POPULARITY_WEIGHT = 2.0
_SLOTS_PER_ROW = 1_000


def listing_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoff: datetime = datetime(2026, 6, 1),
    places: int = 10,
) -> DataFrame:
    """Write the top active listings for each buyer with a purchase before ``cutoff`` to ``target``.

    A buyer's own listings and previous purchases are excluded. The ``recommendation_quality`` table
    counts the buyers who later bought a recommended listing, both for this model and for a
    popularity baseline.
    """
    market = open_market(spark, source)
    store = Store(spark, target)
    size_bytes = estimate_size_bytes(
        market[name] for name in ("purchases", "accounts", "listings", "products")
    )
    with Scratch(spark) as scratch, bounded_tasks(spark, size_bytes):
        listings = scratch.keep(_get_listing_groups(market, cutoff))
        history = scratch.keep(_get_purchase_history(market, listings, cutoff))
        rankings = scratch.keep(_rank_listings_by_group(listings, history, scratch))
        excluded = scratch.keep(_get_excluded_slots(history, rankings))
        buyers = market.holders("buyer", "search_preferences")
        purchase_counts = scratch.keep(
            history.groupBy("buyer_id", "shelf").count().join(buyers, "buyer_id")
        )
        pref_affinity = scratch.keep(_compute_preference_affinity(purchase_counts))
        scored = scratch.keep(
            _score_candidates(
                _compute_buyer_affinity(purchase_counts, pref_affinity),
                rankings,
                excluded,
                places,
                scratch,
            )
        )
        initial_top_n = scratch.keep(_top_n_per_buyer(scored, places))
        pref_only_affinity = _compute_preference_only_affinity(
            purchase_counts,
            pref_affinity,
            rankings,
            initial_top_n.filter(col("place") == places),
        )
        pref_only_scored = _score_candidates(
            _promising(pref_only_affinity), rankings, excluded, places, scratch
        )

        recommendations = store.stage(
            RECOMMENDATIONS_TABLE,
            _top_n_per_buyer(union_all([initial_top_n, pref_only_scored]), places),
        )
        baseline = _top_n_per_buyer(
            scored.filter(col("shelf") == _CATCH_ALL_GROUP), places
        )
        holdout = market["purchases"].filter(
            col("purchased_at") >= timestamp_ntz_literal(cutoff)
        )
        metrics = _compute_hit_metrics(
            {"recommended": recommendations.read(spark), "most_bought": baseline},
            holdout,
        )
        store.commit(
            replace={RECOMMENDATIONS_TABLE: recommendations, QUALITY_TABLE: metrics}
        )
    return store.read(RECOMMENDATIONS_TABLE)


def _get_listing_groups(market: Market, cutoff: datetime) -> DataFrame:
    """Assign each listing to the catch-all group and its categories, or its item type if none."""
    categories = market.category_links("listing_id").select("listing_id", "spelling")
    topic = concat(lit("#"), fold(coalesce("spelling", "item_type")))
    is_available = (col("status") == codes.LISTING_ACTIVE) & (
        col("listed_at") < timestamp_ntz_literal(cutoff)
    )
    listing_groups = (
        market["listings"]
        .join(categories.distinct(), "listing_id", "left")
        .select(
            "listing_id",
            "seller_id",
            is_available.alias("on_offer"),
            explode(array(topic, lit(_CATCH_ALL_GROUP))).alias("shelf"),
        )
    )
    return listing_groups.distinct()


def _get_purchase_history(
    market: Market, listings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return distinct (buyer, listing, group) rows for purchases before the cutoff."""
    purchases = market["purchases"].filter(
        col("purchased_at") < timestamp_ntz_literal(cutoff)
    )
    pairs = purchases.select("buyer_id", "listing_id").dropna().distinct()
    return skew_join(
        pairs,
        listings.select("listing_id", "shelf"),
        "listing_id",
        sample_from=purchases,
    )


def _rank_listings_by_group(
    listings: DataFrame, history: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each available listing's rank (``slot``) and ``share`` of demand in each group."""
    listing_demand = scratch.keep(
        listings.filter("on_offer")
        .join(
            history.groupBy("listing_id", "shelf").count(),
            ["listing_id", "shelf"],
            "left",
        )
        .selectExpr(
            "listing_id", "seller_id", "shelf", "coalesce(count, 0) + 1 AS demand"
        )
    )
    totals = listing_demand.groupBy("shelf").agg(F.sum("demand").alias("shelf_demand"))
    ranked = with_running_aggregates(
        listing_demand, [-col("demand"), "listing_id"], by=["shelf"], slot=rank()
    )
    share = (col("demand") / col("shelf_demand")).alias("share")
    return skew_join(ranked, totals, "shelf", sample_from=listing_demand).select(
        "shelf", "slot", "listing_id", "seller_id", share
    )


def _get_excluded_slots(history: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the slots of each buyer's own listings and previous purchases."""
    purchased = history.filter(col("shelf") == _CATCH_ALL_GROUP).drop("shelf")
    return (
        skew_join(purchased, rankings, "listing_id")
        .select("buyer_id", "shelf", "slot")
        .union(rankings.select("seller_id", "shelf", "slot"))
        .distinct()
    )


def _compute_preference_affinity(purchase_counts: DataFrame) -> DataFrame:
    """Compute each search preference's group affinity (``stated``) from its buyers' purchases."""
    topic_counts = purchase_counts.filter(col("shelf") != _CATCH_ALL_GROUP).dropna()
    subtotals = topic_counts.groupBy("search_preferences", "shelf").agg(
        F.sum("count").alias("part")
    )
    totals = topic_counts.groupBy("search_preferences").agg(
        F.sum("count").alias("whole")
    )
    affinity = (_PREFERENCE_WEIGHT * col("part") / col("whole")).alias("stated")
    joined = skew_join(
        subtotals, totals, "search_preferences", sample_from=topic_counts
    )
    return joined.select("search_preferences", "shelf", affinity)


def _compute_buyer_affinity(
    purchase_counts: DataFrame, pref_affinity: DataFrame
) -> DataFrame:
    """Compute affinity (``interest``), in purchases, for each group a buyer has bought from."""
    preference = col("search_preferences")
    join_key = concat(length(preference), lit(" "), preference, "shelf").alias("taste")
    joined = skew_join(
        purchase_counts.select("*", join_key),
        pref_affinity.select(join_key, "stated"),
        "taste",
        "left",
    )
    base_affinity = when(col("shelf") != _CATCH_ALL_GROUP, col("count")).otherwise(
        _POPULARITY_WEIGHT
    )
    affinity = base_affinity + coalesce("stated", lit(0))
    return joined.select("buyer_id", "shelf", affinity.alias("interest"))


def _compute_preference_only_affinity(
    purchase_counts: DataFrame,
    pref_affinity: DataFrame,
    rankings: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """Compute preference-based affinity (``interest``) for groups a buyer has not bought from.

    Each row includes the group's top ``share`` and the buyer's Nth ``score`` from ``thresholds``.
    """
    top_shares = skew_join(
        pref_affinity,
        rankings.filter(col("slot") == 1).select("shelf", "share"),
        "shelf",
    )
    buyers = purchase_counts.filter(col("shelf") == _CATCH_ALL_GROUP).select(
        "buyer_id", "search_preferences"
    )
    buyer_thresholds = buyers.join(
        thresholds.select("buyer_id", "score"), "buyer_id", "left"
    )
    return (
        skew_join(
            buyer_thresholds, top_shares, "search_preferences", sample_from=buyers
        )
        .select("buyer_id", "shelf", col("stated").alias("interest"), "share", "score")
        .join(purchase_counts, ["buyer_id", "shelf"], "left_anti")
    )


def _promising(affinities: DataFrame) -> DataFrame:
    """Prune groups whose top listing would score below the buyer's Nth recommendation.

    Spark pushes this predicate into the buyer-group join, so pruned pairs are never shuffled.
    """
    return affinities.filter("interest * share >= coalesce(score, 0)")


def _score_candidates(
    affinities: DataFrame,
    rankings: DataFrame,
    excluded: DataFrame,
    places: int,
    scratch: Scratch,
) -> DataFrame:
    """Score enough top-ranked listings per buyer and group to cover ``places`` eligible ones."""
    depths = (
        union_all([affinities, excluded])
        .groupBy("buyer_id", "shelf")
        .agg(
            F.sum("interest").alias("interest"), (count("slot") + places).alias("depth")
        )
        .dropna()
    )
    # A buyer with a large purchase history needs many slots, so split the range into chunks.
    chunk_starts = sequence(lit(1), "depth", lit(_SLOTS_PER_ROW))
    chunk_slots = sequence("start", least(col("start") + _SLOTS_PER_ROW - 1, "depth"))
    chunk_start = (col("slot") - (col("slot") - 1) % _SLOTS_PER_ROW).alias("start")
    excluded_by_chunk = excluded.groupBy("buyer_id", "shelf", chunk_start).agg(
        collect_list("slot").alias("taken")
    )
    eligible = F.slice(array_except(chunk_slots, coalesce("taken", array())), 1, places)
    chunks = scratch.keep(
        depths.withColumn("start", explode(chunk_starts))
        .repartition("buyer_id", "shelf", "start")
        .join(excluded_by_chunk, ["buyer_id", "shelf", "start"], "left")
        .select("buyer_id", "shelf", "interest", eligible.alias("slots"))
    )
    slots = chunks.withColumn("slot", explode("slots"))
    join_key = concat_ws(" ", "slot", "shelf").alias("address")
    candidates = slots.select("buyer_id", "shelf", "interest", join_key)
    lookup = rankings.join(
        slots.select("shelf", "slot").distinct(), ["shelf", "slot"], "left_semi"
    )
    joined = skew_join(
        candidates,
        scratch.keep(lookup.select(join_key, "listing_id", "share")),
        "address",
    )
    return joined.select(
        "buyer_id",
        "shelf",
        "listing_id",
        (col("interest") * col("share")).alias("score"),
    )


def _top_n_per_buyer(scored: DataFrame, places: int) -> DataFrame:
    rank_window = Window.partitionBy("buyer_id").orderBy(desc("score"), "listing_id")
    return (
        scored.repartition("buyer_id")
        .groupBy("buyer_id", "listing_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("buyer_id", "place", "listing_id", "score")
    )


def _compute_hit_metrics(
    results_by_method: dict[str, DataFrame], holdout: DataFrame
) -> DataFrame:
    purchased = holdout.select(
        "buyer_id", "listing_id", col("buyer_id").alias("hit")
    ).distinct()
    return (
        union_all(
            df.withColumn("method", lit(name)) for name, df in results_by_method.items()
        )
        .join(purchased, ["buyer_id", "listing_id"], "left")
        .groupBy("method")
        .agg(
            count_if(col("place") == 1).alias("buyers"),
            count_distinct("hit").alias("hits"),
        )
    )
