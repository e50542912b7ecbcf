"""Seed an empty marketplace database with load-test data and validate the result."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.tables import PUBLISHED_TABLES, ROLES, SOURCE_TABLES
from quadmart.operators.audit import AUDIT_TEMPLATES, audit_events
from quadmart.operators.constraints import count_violations
from quadmart.operators.frames import bounded_tasks, union_all
from quadmart.operators.gate import add_purchase_rejection_reason
from quadmart.operators.layouts import denormalise
from quadmart.operators.profiles import profile_keys
from quadmart.plans.generation.tables import create_generator_for_source
from quadmart.plans.generation.volume import DEFAULT_SEED, MarketDataGenerator
from quadmart.runtime.parallel import run_in_parallel
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market, open_target

_ACTOR = "load_test"
# Approximate Parquet size per user across all 18 tables.
_BYTES_PER_USER = 500


def seed_volume_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Seed ``target`` with the same number of users as ``source``; see ``seed_market``."""
    return seed_market(
        spark, create_generator_for_source(spark, source, seed).users, target, seed=seed
    )


def seed_market(
    spark: SparkSession,
    num_users: int,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all 18 marketplace tables for ``num_users`` users, along with their statistics.

    Returns each table's row count and constraint violation count, read back from storage. Link
    table sizes depend on the random values, so they are reported separately as ``link_count``.
    """
    generator = MarketDataGenerator(spark, num_users, seed)
    if num_users and num_users <= generator.last_seller:
        raise ValueError(
            "a marketplace needs at least three users: an admin, a seller and a buyer"
        )
    store = open_target(spark, target, PUBLISHED_TABLES)
    with bounded_tasks(spark, num_users * _BYTES_PER_USER):
        _write_tables(generator, store)
        market = open_market(spark, store.uri)
        store.commit(
            replace={
                "validation": union_all(
                    _validate(market, name) for name in PUBLISHED_TABLES
                ),
                "table_statistics": profile_keys(
                    {name: market[name] for name in PUBLISHED_TABLES}
                ),
            }
        )
    is_link_table = col("table_name").isin(
        [t.name for t in PUBLISHED_TABLES.values() if t.key_width > 1]
    )
    return store.read("validation").select(
        "table_name",
        when(~is_link_table, col("row_count")).alias("row_count"),
        when(is_link_table, col("row_count")).alias("link_count"),
        "violation_count",
    )


def _write_tables(generator: MarketDataGenerator, store: Store) -> None:
    """Stage upstream tables, validate purchases against them, build the audit log and commit."""
    spark = generator.spark
    tables = _generate_independent_tables(generator)
    staged = run_in_parallel(
        spark,
        tables,
        lambda name: store.stage(
            name, tables[name].select(*PUBLISHED_TABLES[name].columns)
        ),
    )
    market = denormalise(
        Market({name: files.read(spark) for name, files in staged.items()})
    )
    checked_purchases = add_purchase_rejection_reason(
        market, generator.purchases(), generator.purchases()
    )
    valid_purchases = checked_purchases.filter(col("refusal").isNull()).drop("refusal")
    staged["purchase"] = store.stage("purchase", valid_purchases)

    events, id_offset = [], 0
    logged_at = timestamp_ntz_literal(datetime.combine(generator.today, time()))
    for table in (SOURCE_TABLES[name] for name in AUDIT_TEMPLATES):
        transactions = staged[table.noun].read(spark)
        audit_id = col(table.id) + id_offset
        events.append(
            audit_events(
                table.name, transactions, logged_at, lit(_ACTOR), audit_id=audit_id
            )
        )
        id_offset += generator.size(table.noun)
    events.append(
        generator.admin_events().withColumn("audit_id", col("event_id") + id_offset)
    )
    store.commit(
        replace={
            **staged,
            "audit": union_all(events).select(*PUBLISHED_TABLES["audit"].columns),
        }
    )


def _generate_independent_tables(
    generator: MarketDataGenerator,
) -> dict[str, DataFrame]:
    accounts = generator.accounts()
    catalog = generator.catalog()
    role_tables = {
        role: accounts.filter(col("user_role") == role).withColumnRenamed(
            "user_id", f"{role}_id"
        )
        for role in ROLES
    }
    detail_tables = {
        name: catalog.filter(col("item_type") == code).withColumnRenamed(
            "detail_id", f"{name}_id"
        )
        for name, code in (("product", codes.PRODUCT), ("service", codes.SERVICE))
    }
    return {
        "university": generator.universities(),
        "category": generator.categories(),
        "subject": generator.subjects(),
        "account": accounts,
        **role_tables,
        "listing": catalog,
        **detail_tables,
        **generator.link_tables(),
        "offer": generator.offers(),
        "loan": generator.loans(),
        "barter": generator.barters(),
        "sanction": generator.sanctions(),
    }


def _validate(market: Market, table_name: str) -> DataFrame:
    df, is_rejected = market[table_name], lit(False)
    if table_name == "purchase":
        df = add_purchase_rejection_reason(market, df, df)
        is_rejected = col("refusal").isNotNull()
    return count_violations(market, PUBLISHED_TABLES[table_name], df, also=is_rejected)
