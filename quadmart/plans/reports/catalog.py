"""Catalog reports on products, services and their related subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, exists, lit

from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model import codes
from quadmart.operators.frames import register_temp_view, union_all
from quadmart.operators.joins import KeySample, skew_join
from quadmart.operators.layouts import build_category_tables
from quadmart.operators.ordered import with_running_aggregates, rank
from quadmart.runtime.scratch import Scratch
from quadmart.sources.tables import Source, open_market


def products_for_subject(
    spark: SparkSession, source: Source, *, subject_id: int = 5
) -> DataFrame:
    """Return the products linked to a subject."""
    products = open_market(spark, source).product_links()
    return products.filter(array_contains("subject_ids", subject_id)).select(
        "product_id"
    )


def products_in_category_price_band(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Libros y Textos",
    lowest: int = 20_000,
    highest: int = 80_000,
) -> DataFrame:
    """Return the products in a category within an inclusive price range.

    Category name matching is case- and accent-insensitive.
    """
    in_category = exists(
        "category_names", lambda name: fold(name) == fold(lit(category))
    )
    return (
        open_market(spark, source)
        .product_links("price")
        .filter(col("price").between(lowest, highest) & in_category)
        .select("product_id", "price", lit(category).alias("category_name"))
    )


def active_product_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active listings for physical products."""
    return (
        open_market(spark, source)["listings"]
        .filter(
            (col("status") == codes.LISTING_ACTIVE)
            & (col("item_type") == codes.PRODUCT)
        )
        .select("listing_id", "title", "description", "listed_at")
    )


def subject_moderators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the moderator of each product in each subject.

    ``admin_id`` is null for an unmoderated product. A subject without products gets a single row,
    also with a null ``admin_id``.
    """
    market = open_market(spark, source)
    subjects = market.subjects().select("subject_id", "subject_name")
    links, sample = _get_course_links(market)
    moderated = skew_join(
        links, _get_moderated_listings(market), "listing_id", "left", sample_from=sample
    )
    with_products = skew_join(moderated, subjects, "subject_id", sample_from=sample)
    without_products = subjects.join(
        links.select("subject_id").distinct(), "subject_id", "anti"
    )
    return union_all([with_products, without_products]).select(
        "subject_name", col("moderator_id").alias("admin_id"), "support_area"
    )


def sellers_for_subject(
    spark: SparkSession, source: Source, *, subject_id: int = 1
) -> DataFrame:
    """Return a subject's sellers, one row per linked product, regardless of listing status."""
    market = open_market(spark, source)
    subject_filter = col("subject_id") == subject_id
    links, sample = _get_course_links(market)
    subject_sample = sample.rows.filter(subject_filter)
    listings = market.rows("listings", "seller_id", "title")
    sellers = market.holders("seller", "full_name")
    subject_listings = skew_join(
        links.filter(subject_filter), listings, "listing_id", sample_from=subject_sample
    )
    with_sellers = skew_join(
        subject_listings, sellers, "seller_id", sample_from=market.sample("listings")
    )
    with_subject = skew_join(
        with_sellers,
        market.subjects().filter(subject_filter),
        "subject_id",
        sample_from=subject_sample,
    )
    return with_subject.select("seller_id", "full_name", "title", "subject_name")


def moderated_services(spark: SparkSession, source: Source) -> DataFrame:
    """Return moderated services with the seller's rating and the moderator's support area."""
    market = open_market(spark, source)
    listings = skew_join(
        _get_moderated_listings(market, "seller_id", "title"),
        market.holders("seller", "rating"),
        "seller_id",
        sample_from=market.sample("listings"),
    )
    services = market.rows("services", "listing_id", "modality")
    return skew_join(
        services, listings, "listing_id", sample_from=market.sample("services")
    ).select("title", "modality", col("rating").alias("seller_rating"), "support_area")


def products_without_active_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that are unavailable because their listing is not active."""
    market = open_market(spark, source)
    inactive_listings = market["listings"].filter(col("status") != codes.LISTING_ACTIVE)
    products = market.rows("products", "listing_id")
    unavailable = skew_join(
        products, inactive_listings, "listing_id", sample_from=market.sample("products")
    )
    return unavailable.select("product_id", "title")


def sellers_covering_all_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sellers whose products together cover every subject at every university."""
    market = open_market(spark, source)
    subjects = market.subjects().select("subject_id").dropna().distinct()
    links, sample = _get_course_links(market)
    seller_subjects = (
        skew_join(
            links,
            market.rows("listings", "seller_id"),
            "listing_id",
            sample_from=sample,
        )
        .select("seller_id", "subject_id")
        .distinct()
    )
    return (
        skew_join(
            seller_subjects, subjects, "subject_id", "left_semi", sample_from=sample
        )
        .groupBy("seller_id")
        .count()
        .filter(col("count") == subjects.agg(count("*")).scalar())
        .select("seller_id")
    )


def product_price_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by descending price within each item condition. Ties leave gaps."""
    market = open_market(spark, source)
    return with_running_aggregates(
        market.rows("products", "item_condition", "price"),
        [-col("price")],
        by=["item_condition"],
        sample_from=market.sample("products").rows,
        price_rank=rank(),
    )


def service_rate_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank listed services by descending hourly rate per modality and register a temp view."""
    market = open_market(spark, source)
    services = market.rows("services", "listing_id", "modality", "hourly_rate")
    sample = market.sample("services")
    with_titles = skew_join(
        services, market.rows("listings", "title"), "listing_id", sample_from=sample
    )
    ranked = with_running_aggregates(
        market.reusable(
            with_titles.select("service_id", "title", "modality", "hourly_rate")
        ),
        [-col("hourly_rate")],
        by=["modality"],
        sample_from=sample.rows,
        price_rank=rank(),
    )
    return register_temp_view(ranked, "service_rate_rank")


def numbered_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's id and name as assigned by publishing, with its product count."""
    tables = build_category_tables(open_market(spark, source), Scratch(spark))
    links = tables["category_product"]
    product_counts = links.groupBy("category_id").agg(count("*").alias("product_count"))
    return tables["category"].join(product_counts, "category_id").drop("folded")


def _get_course_links(market: Market) -> tuple[DataFrame, KeySample]:
    links = market.subject_links("listing_id")
    return links, market.sample("course links", links)


def _get_moderated_listings(market: Market, *columns: str) -> DataFrame:
    admins = market.holders("admin", "support_area").withColumnRenamed(
        "admin_id", "moderator_id"
    )
    listings = market.rows("listings", "moderator_id", *columns)
    return skew_join(
        listings, admins, "moderator_id", sample_from=market.sample("listings")
    )
