"""Convert between the source layout (11 tables) and the normalised published layout (18 tables)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, min_by, sort_array, struct

from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model.rules import role_flag
from quadmart.model.tables import (
    ACCOUNTS,
    ADDED_LINKS,
    PRODUCTS,
    PUBLISHED_TABLES,
    ROLES,
    SOURCE_TABLES,
    SUBJECT_ENTRY,
)
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import assign_sequential_ids
from quadmart.runtime.scratch import Scratch

# Sorting substitutes for indexes: Parquet min/max statistics then let scans skip most files.
# Each sort key ends with the row ID so that a hot listing or seller is split across files.
_SORT_COLUMNS = {
    "purchases": ("listing_id", "purchase_id"),
    "listings": ("seller_id", "status", "listing_id"),
}


def deduplicate_and_sort(market: Market, table_name: str) -> DataFrame:
    """Return deduplicated purchases or listings, range-partitioned and sorted for storage."""
    sort_columns = _SORT_COLUMNS[table_name]
    return (
        market.rows(table_name)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


def normalise(
    market: Market, scratch: Scratch, existing_categories: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the 18 published tables. Feeds are deduplicated, but no validation is applied."""
    tables = {
        t.noun: market.rows(t.name, *PUBLISHED_TABLES[t.noun].columns)
        for t in SOURCE_TABLES.values()
    }
    tables |= {
        SOURCE_TABLES[name].noun: deduplicate_and_sort(market, name)
        for name in _SORT_COLUMNS
    }
    tables |= {
        role: market.holders(role, *PUBLISHED_TABLES[role].columns[1:])
        for role in ROLES
    }
    tables |= {"subject": market.subjects(), "subject_product": market.subject_links()}
    tables |= build_category_tables(market, scratch, existing_categories)
    return {
        name: tables[name].select(*table.columns)
        for name, table in PUBLISHED_TABLES.items()
    }


def denormalise(published: Market) -> Market:
    """A published database with its tables in both layouts, so that every job can read it.

    Each join is to rows that are grouped by the join key, which lets Spark drop the join when a
    job reads none of its columns. Links stay pairs, as if all of them had been added.
    """
    tables = {name: partial(published.__getitem__, name) for name in PUBLISHED_TABLES}
    tables |= {table.name: tables[table.noun] for table in SOURCE_TABLES.values()}
    tables |= {
        "universities": partial(_denormalise_universities, published),
        "accounts": partial(_denormalise_accounts, published),
        "products": partial(_products, published),
        ADDED_LINKS.name: partial(_denormalise_links, published),
    }
    return Market(tables, without_copies=SOURCE_TABLES, issued_ids=published.issued_ids)


def build_category_tables(
    market: Market, scratch: Scratch, existing_categories: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the ``category`` table and the ``category_product`` link table.

    Existing categories keep their IDs and names. New categories use their most frequent spelling
    and are assigned IDs in alphabetical order, starting after the highest existing ID.
    """
    raw_links = market.category_links()
    spelling_counts = scratch.keep(
        raw_links.groupBy("spelling").count().withColumn("folded", fold("spelling"))
    )
    canonical_spelling = min_by("spelling", struct(-col("count"), "spelling"))
    names = spelling_counts.groupBy("folded").agg(
        canonical_spelling.alias("category_name")
    )
    existing_dfs, max_id = [], 0
    if existing_categories is not None:
        existing_dfs = [existing_categories.withColumn("folded", fold("category_name"))]
        names = names.join(existing_dfs[0], "folded", "left_anti")
        max_id = existing_categories.agg(F.max("category_id")).first()[0] or 0
    new_categories = assign_sequential_ids(
        names, "category_id", ["folded"], after=max_id
    )
    categories = scratch.keep(union_all([new_categories, *existing_dfs]))
    category_ids = spelling_counts.join(categories, "folded").select(
        "spelling", "category_id"
    )
    links = (
        skew_join(raw_links, category_ids, "spelling")
        .select("category_id", "product_id")
        .distinct()
    )
    return {"category": categories, "category_product": links}


def _denormalise_universities(published: Market) -> DataFrame:
    entries = sort_array(collect_list(struct(*SUBJECT_ENTRY.columns)))
    subjects = (
        published["subject"].groupBy("university_id").agg(entries.alias("subjects"))
    )
    return published["university"].join(subjects, "university_id", "left")


def _denormalise_accounts(published: Market) -> DataFrame:
    accounts = published["account"]
    for role in ROLES:
        role_user_id = col(f"{role}_id")
        role_df = published[role].dropDuplicates([f"{role}_id"])
        accounts = accounts.join(role_df, role_user_id == col("user_id"), "left")
        accounts = accounts.withColumn(role_flag(role), role_user_id.isNotNull())
    return accounts.select(*ACCOUNTS.columns)


def _products(published: Market) -> DataFrame:
    null_list_columns = {
        field.name: lit(None).cast(field.type)
        for field in PRODUCTS.fields
        if field.is_list
    }
    return published["product"].withColumns(null_list_columns)


def _denormalise_links(published: Market) -> DataFrame:
    category_links = skew_join(
        published["category_product"], published["category"], "category_id"
    )
    return union_all([published["subject_product"], category_links]).select(
        *ADDED_LINKS.columns
    )
