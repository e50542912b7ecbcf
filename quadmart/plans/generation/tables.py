"""Jobs that generate load-test tables, scaled to the number of accounts in ``source``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quadmart.operators.frames import union_all
from quadmart.plans.generation.volume import DEFAULT_SEED, MarketDataGenerator
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market


def gen_dimensions(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the university, category and subject dimensions."""
    generator = create_generator_for_source(spark, source, seed)
    dimensions = {
        "university": generator.universities(),
        "category": generator.categories(),
        "subject": generator.subjects(),
    }
    return union_all(
        _tag_with_kind(kind, df, row_name=f"{kind}_name")
        for kind, df in dimensions.items()
    ).select(
        "kind",
        "row_id",
        "row_name",
        "email_domain",
        "country",
        "university_id",
        "credits",
    )


def gen_accounts(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate user accounts, each with one role: admin, seller or buyer."""
    return create_generator_for_source(spark, source, seed).accounts()


def gen_catalog(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate listings, each with an in-stock product or a service with available hours."""
    return create_generator_for_source(spark, source, seed).catalog()


def gen_bridges(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each product's category and subject links and write both link tables to ``target``."""
    generator = create_generator_for_source(spark, source, seed)
    Store(spark, target).commit(replace=generator.link_tables())
    return generator.product_links()


def gen_transactions(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate offers, purchases, loans and barters."""
    generator = create_generator_for_source(spark, source, seed)
    transaction_dfs = [
        _tag_with_kind("offer", generator.offers(), happened_at="offered_at"),
        _tag_with_kind("purchase", generator.purchases(), happened_at="purchased_at"),
        _tag_with_kind("loan", generator.loans(), happened_at="requested_at"),
        _tag_with_kind(
            "barter",
            generator.barters(),
            happened_at="proposed_at",
            listing_id="wanted_listing_id",
        ),
    ]
    id_cols = ["kind", "row_id", "buyer_id", "listing_id", "offered_listing_id"]
    timestamp_cols = ["happened_at", "started_at", "due_at", "returned_at"]
    return union_all(transaction_dfs).select(
        *id_cols, "amount", *timestamp_cols, "status", "payment_method"
    )


def gen_sanctions_and_admin_events(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sanctions, about half linked to a loan, and audit events for admin actions."""
    generator = create_generator_for_source(spark, source, seed)
    sanctions = _tag_with_kind(
        "sanction",
        generator.sanctions(),
        note="motive",
        happened_at="started_at",
        code="status",
    )
    events = _tag_with_kind(
        "admin_event",
        generator.admin_events(),
        note="detail",
        happened_at="logged_at",
        code="event_type",
    )
    detail_cols = ["note", "actor", "admin_id", "user_id", "loan_id", "fine"]
    return union_all([sanctions, events]).select(
        "kind", "row_id", *detail_cols, "happened_at", "ended_at", "code"
    )


def create_generator_for_source(
    spark: SparkSession, source: Source, seed: int
) -> MarketDataGenerator:
    """Create a generator scaled to the number of accounts in ``source``."""
    return MarketDataGenerator(
        spark, open_market(spark, source)["accounts"].count(), seed
    )


def _tag_with_kind(kind: str, df: DataFrame, **column_mapping: str) -> DataFrame:
    """Add a ``kind`` column to ``df`` and rename its columns to match the common schema."""
    renames = {df.columns[0]: "row_id"} | {
        old: new for new, old in column_mapping.items()
    }
    return df.withColumnsRenamed(renames).withColumn("kind", lit(kind))
