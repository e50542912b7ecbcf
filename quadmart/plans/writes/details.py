"""Insert the product or service details that make listings available for purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quadmart.functions.conditions import first_matching_label
from quadmart.market import Market
from quadmart.model.tables import (
    FOLLOWUP_REQUESTS,
    MONEY,
    PRODUCTS,
    SERVICES,
    WRITE_REQUESTS,
)
from quadmart.operators.frames import union_all
from quadmart.operators.gate import get_listing_availability, availability_checks
from quadmart.operators.joins import skew_join
from quadmart.plans.writes.inserts import (
    InsertSpec,
    evaluate_insert_requests,
    insert_listings,
)
from quadmart.plans.writes.requests import (
    apply_requests,
    records,
    resolve_generated_ids,
)
from quadmart.runtime.scratch import Scratch, resolve_output_folder
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, open_market

_LISTING_KEY_MAPPING = {"listing_id": "listing_id"}
# Insert spec for each detail type, keyed by its price column.
_DETAIL_INSERTS = {
    "price": InsertSpec(
        PRODUCTS, _LISTING_KEY_MAPPING, ("price", "rating", "item_condition", "stock")
    ),
    "hourly_rate": InsertSpec(
        SERVICES,
        _LISTING_KEY_MAPPING,
        ("modality", "hourly_rate", "availability", "rating"),
    ),
}
_OUTCOMES_TABLE = "detail_outcomes"


def insert_listing_details(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new listings, then apply follow-up requests adding products or services to any listing.

    A listing's type and existing details never cause a rejection. Returns each follow-up request
    with its rejection reason or ``detail_id``, and a ``buyable`` flag indicating whether its
    listing now passes the purchase availability checks.
    """
    target = resolve_output_folder(spark, target)
    listing_outcomes = insert_listings(spark, source, target)

    def process_requests(
        market: Market, requests: DataFrame, scratch: Scratch
    ) -> Changes:
        resolved = scratch.keep(
            resolve_generated_ids(requests, "listing_id", listing_outcomes)
        )
        is_accepted = col("reason").isNull()
        appends, outcome_dfs = {}, []
        for price_column, spec in _DETAIL_INSERTS.items():
            kind_requests = resolved.filter(col("kind") == spec.kind)
            evaluated = evaluate_insert_requests(market, spec, kind_requests, scratch)
            appends[spec.table.name] = evaluated.filter(is_accepted).select(
                *spec.table.columns
            )
            outcome_df = evaluated.select(
                "request_id",
                lit(spec.kind).alias("kind"),
                "listing_id",
                "reason",
                col(spec.table.id).alias("detail_id"),
                when(is_accepted, col(price_column).cast(MONEY)).alias("price"),
                when(is_accepted, col("rating")).alias("rating"),
            )
            outcome_dfs.append(outcome_df)
        outcomes = union_all(outcome_dfs)
        log_changes = records(requests, outcomes, FOLLOWUP_REQUESTS)
        return log_changes | Changes(append={**appends, _OUTCOMES_TABLE: outcomes})

    kinds = [spec.kind for spec in _DETAIL_INSERTS.values()]
    store = apply_requests(
        spark,
        source,
        target,
        kinds,
        process_requests,
        FOLLOWUP_REQUESTS,
        unless_in=WRITE_REQUESTS,
    )
    outcomes = store.read(_OUTCOMES_TABLE)
    listing_exists = col("_is_product").isNotNull()
    unavailable_reason = first_matching_label(
        availability_checks(col("_is_product"), col("_is_service"))
    )
    return (
        skew_join(
            outcomes,
            get_listing_availability(open_market(spark, target)),
            "listing_id",
            "left",
        )
        .withColumn("listing_id", when(listing_exists, col("listing_id")))
        .select(
            *outcomes.columns,
            when(listing_exists, unavailable_reason.isNull()).alias("buyable")
        )
    )
