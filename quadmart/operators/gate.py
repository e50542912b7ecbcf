"""Validate purchases: the buyer and listing must exist, and the item must be available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, trim, when

from quadmart.functions.conditions import first_matching_label
from quadmart.market import Market
from quadmart.model import codes
from quadmart.operators.frames import is_broadcastable, union_all
from quadmart.operators.joins import flag_key_exists, skew_join
from quadmart.runtime.scratch import Scratch


def add_purchase_rejection_reason(
    market: Market,
    purchases: DataFrame,
    sample_from: DataFrame,
    availability_df: DataFrame | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``refusal``: unknown_buyer, unknown_listing, an availability failure, or null if valid.

    Does not check listing status or decrement stock. ``availability_df`` is an optional
    precomputed result of ``get_listing_availability``. With ``scratch``, the invalid buyers and
    listings in ``sample_from`` are materialized first, and purchases are joined only to those.
    """
    is_product = col("_is_product")
    is_service = col("_is_service")
    listing_error = first_matching_label(
        [
            ("unknown_listing", is_product.isNull()),
            *availability_checks(is_product, is_service),
        ]
    )
    buyers = market.holders("buyer")
    joined_df = flag_key_exists(
        purchases,
        "buyer_id",
        buyers,
        "_is_buyer",
        sample_from=sample_from,
        scratch=scratch,
    )
    listings = (
        get_listing_availability(market) if availability_df is None else availability_df
    )
    if scratch and not is_broadcastable(listings) and not is_broadcastable(purchases):
        referenced_listings = (
            sample_from.select("listing_id")
            .distinct()
            .join(listings, "listing_id", "left")
        )
        listings = scratch.keep(
            referenced_listings.select(
                "listing_id", listing_error.alias("_fault")
            ).dropna()
        )
        listing_error = when(isnull("listing_id"), "unknown_listing").otherwise(
            col("_fault")
        )
    joined_df = skew_join(
        joined_df, listings, "listing_id", "left", sample_from=sample_from
    )
    rejection_reason = when(~col("_is_buyer"), "unknown_buyer").otherwise(listing_error)
    return joined_df.select(*purchases.columns, rejection_reason.alias("refusal"))


def availability_checks(
    is_product: Column, is_service: Column
) -> list[tuple[str, Column]]:
    """Return (reason, failure condition) pairs for rows joined to ``get_listing_availability``."""
    detail_count = when(is_product, col("_products")).when(is_service, col("_services"))
    return [
        ("ambiguous_detail", detail_count > 1),
        ("out_of_stock", is_product & ~col("_in_stock").eqNullSafe(True)),
        ("no_availability", is_service & ~col("_has_hours").eqNullSafe(True)),
    ]


def get_listing_availability(market: Market) -> DataFrame:
    """Aggregate product and service counts and availability per listing ID in a single shuffle."""
    item_type = col("item_type")
    listings = market["listings"].select(
        "listing_id",
        (item_type == codes.PRODUCT).alias("_is_product"),
        (item_type == codes.SERVICE).alias("_is_service"),
    )
    in_stock = (col("stock") > 0).eqNullSafe(True)
    has_hours = (trim("availability") != "").eqNullSafe(True)
    products = market["products"].select("listing_id", in_stock.alias("_in_stock"))
    services = market["services"].select("listing_id", has_hours.alias("_has_hours"))
    flags = ("_is_product", "_is_service", "_in_stock", "_has_hours")
    return (
        union_all([listings, products, services])
        .groupBy("listing_id")
        .agg(
            count("_in_stock").alias("_products"),
            count("_has_hours").alias("_services"),
            *[F.max(flag).alias(flag) for flag in flags],
        )
    )
