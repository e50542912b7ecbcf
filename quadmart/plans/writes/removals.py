"""Delete products, categories, courses, purchases and barters. No dependent row can block these."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    substring_index,
    transform,
    when,
    xxhash64,
)

from quadmart.functions.conditions import first_matching_label
from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model import tables
from quadmart.model.tables import ADDED_LINKS, FOLLOWUP_REQUESTS
from quadmart.operators.conform import parse_payloads
from quadmart.operators.deletes import delete_rows, find_affected_by_deletes
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch
from quadmart.sources.rewrites import rewrite_affected_files
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, last_id_metadata_key

_DELETABLE_TABLES = (tables.PRODUCTS, tables.PURCHASES, tables.BARTERS)
_TOPIC_FIELDS = {
    "category": tables.CATEGORY_NAME,
    "subject": tables.SUBJECT_ENTRY["subject_id"],
}
_TARGET_TYPES = [*(table.noun for table in _DELETABLE_TABLES), *_TOPIC_FIELDS]
_COUNT_COLUMNS = ("links_removed", "events_cleared")
_OUTCOMES_TABLE = "removal_outcomes"


def delete_catalog_and_trade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply follow-up requests to delete products, categories, courses, purchases and barters.

    Deleting either side of a link removes the link. Audit events are retained with their foreign
    key set to null. Each request is validated against the table state before any delete. Returns
    each request's outcome (bad_payload, unknown, repeated or deleted) and the number of affected
    links and events.
    """
    kinds = [f"delete_{target_type}" for target_type in _TARGET_TYPES]
    return apply_requests(
        spark, source, target, kinds, _process_removal_requests, FOLLOWUP_REQUESTS
    ).read(_OUTCOMES_TABLE)


def _process_removal_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    keyed_requests = scratch.keep(_with_target_key(requests))
    targets = scratch.keep(
        keyed_requests.dropna()
        .groupBy("target")
        .agg(F.min("request_id").alias("first"))
    )
    deleted, counts = scratch.keep_measured(
        skew_join(_find_target_references(market), targets, "target")
        .groupBy("target", "first")
        .agg(
            F.max("exists").alias("exists"),
            *[count(name).alias(name) for name in _COUNT_COLUMNS],
        )
        .filter("exists"),
        **{
            target_type: count_if(_is_target_type(target_type))
            for target_type in _TARGET_TYPES
        },
    )

    is_first = col("request_id") == col("first")
    rejection_rules = [("bad_payload", ~col("conforms")), ("unknown", isnull("first"))]
    joined = skew_join(keyed_requests, deleted, "target", "left")
    validated = joined.withColumn("reason", first_matching_label(rejection_rules))
    outcomes = validated.select(
        "request_id",
        "kind",
        coalesce("reason", when(is_first, "deleted").otherwise("repeated")).alias(
            "outcome"
        ),
        *[
            when(is_first, col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ],
    )
    log_changes = records(requests, validated, FOLLOWUP_REQUESTS) | Changes(
        append={_OUTCOMES_TABLE: outcomes}
    )
    return log_changes | _delete_targets(
        market,
        deleted,
        {target_type for target_type in _TARGET_TYPES if counts[target_type]},
        scratch,
    )


def _build_target_key(target_type: str, column: Column | str) -> Column:
    """Build a type-prefixed target key such as ``barter:7``, or null if ``column`` is null."""
    return concat(
        lit(f"{target_type}:"), fold(column) if target_type == "category" else column
    ).alias("target")


def _is_target_type(target_type: str) -> Column:
    return col("target").startswith(f"{target_type}:")


def _with_target_key(requests: DataFrame) -> DataFrame:
    """Return each request with its ``target`` key and a ``conforms`` flag for payload validity."""

    def parse_requests(target_type: str) -> DataFrame:
        kind_requests = requests.filter(col("kind") == f"delete_{target_type}")
        if target_type in _TOPIC_FIELDS:
            kind_requests = parse_payloads(kind_requests, [_TOPIC_FIELDS[target_type]])
            key_column = _TOPIC_FIELDS[target_type].name
        else:
            kind_requests = kind_requests.withColumn("conforms", lit(True))
            key_column = f"{target_type}_id"
        target = when(
            col("conforms"), _build_target_key(target_type, key_column)
        ).alias("target")
        return kind_requests.select("request_id", "kind", "conforms", target)

    return union_all(map(parse_requests, _TARGET_TYPES))


def _get_product_links(market: Market) -> DataFrame:
    """Return the distinct category and course ``target`` keys for each ``product_id``."""
    categories = transform(
        "category_names", lambda name: _build_target_key("category", name)
    )
    subjects = transform(
        "subject_ids", lambda subject_id: _build_target_key("subject", subject_id)
    )
    target_keys = array_distinct(flatten(array_compact(array(categories, subjects))))
    return (
        market.product_links()
        .select("product_id", explode(target_keys).alias("target"))
        .dropna()
    )


def _find_target_references(market: Market) -> DataFrame:
    """Return one row per occurrence of a ``target`` in its own table, a link or the audit log."""
    true_lit = lit(True)
    links = _get_product_links(market).withColumn("links_removed", col("product_id"))
    target_tables = [
        ("subject", market.subjects()),
        *((t.noun, market[t.name]) for t in _DELETABLE_TABLES),
    ]
    events = market["audit_log"].withColumn("events_cleared", col("audit_id"))
    references = [
        *[
            df.select(
                _build_target_key(target_type, f"{target_type}_id"),
                true_lit.alias("exists"),
            )
            for target_type, df in target_tables
        ],
        links.select(
            "target", "links_removed", _is_target_type("category").alias("exists")
        ),
        links.select(
            _build_target_key("product", "product_id"),
            xxhash64("target").alias("links_removed"),
        ),
        *[
            events.select(
                _build_target_key(target_type, f"{target_type}_id"), "events_cleared"
            )
            for target_type in ("purchase", "barter")
        ],
    ]
    return union_all(references).filter(col("target").isNotNull())


def _delete_targets(
    market: Market, deleted: DataFrame, target_types: set[str], scratch: Scratch
) -> Changes:
    def extract_ids(target_type: str) -> DataFrame:
        row_id = substring_index("target", ":", -1).try_cast("long")
        return deleted.filter(_is_target_type(target_type)).select(
            row_id.alias(f"{target_type}_id")
        )

    delete_ids = {
        table.name: extract_ids(table.noun)
        for table in _DELETABLE_TABLES
        if table.noun in target_types
    }
    affected = list(find_affected_by_deletes(market, delete_ids))
    link_tables = [
        name
        for name in ("products", ADDED_LINKS.name)
        if name in market and target_types & _TOPIC_FIELDS.keys()
    ]
    topics = deleted.filter(
        _is_target_type("category") | _is_target_type("subject")
    ).select("target")
    if link_tables:
        affected_products = skew_join(
            _get_product_links(market), topics, "target", "left_semi"
        ).select("product_id")
        affected_products = scratch.keep(affected_products.distinct())
        affected += [(name, affected_products) for name in link_tables]

    def rewrite(subset: Market) -> dict[str, DataFrame]:
        unlinked = {
            name: _LINK_REMOVERS[name](subset[name], topics) for name in link_tables
        }
        return unlinked | delete_rows(subset.replace(unlinked), delete_ids)

    changes = rewrite_affected_files(market, affected, rewrite)
    if "subject" in target_types:
        changes |= Changes(
            replace={"universities": _remove_courses(market, extract_ids("subject"))}
        )
    return changes | Changes(
        notes={last_id_metadata_key(name): market.last_id(name) for name in delete_ids}
    )


def _remove_nested_links(products: DataFrame, topics: DataFrame) -> DataFrame:
    """Remove deleted topics from each product's link arrays.

    The keys to remove are collected per product first, so each list is bounded by the size of that
    product's own arrays.
    """
    removed_links = skew_join(
        _get_product_links(Market({"products": products})),
        topics,
        "target",
        "left_semi",
    )
    removed_links = removed_links.groupBy("product_id").agg(
        collect_list("target").alias("lost")
    )

    def filter_links(array_column: str, target_type: str) -> Column:
        def is_retained(entry: Column) -> Column:
            return entry.isNull() | ~array_contains(
                "lost", _build_target_key(target_type, entry)
            )

        return when(isnull("lost"), col(array_column)).otherwise(
            F.filter(array_column, is_retained)
        )

    types_by_column = {"category_names": "category", "subject_ids": "subject"}
    filtered_arrays = {
        array_column: filter_links(array_column, target_type)
        for array_column, target_type in types_by_column.items()
    }
    return (
        products.join(removed_links, "product_id", "left")
        .withColumns(filtered_arrays)
        .drop("lost")
    )


def _remove_added_links(added: DataFrame, topics: DataFrame) -> DataFrame:
    target = coalesce(
        *[
            _build_target_key(target_type, field.name)
            for target_type, field in _TOPIC_FIELDS.items()
        ]
    )
    return skew_join(
        added.withColumn("target", target), topics, "target", "left_anti"
    ).drop("target")


_LINK_REMOVERS = {
    "products": _remove_nested_links,
    ADDED_LINKS.name: _remove_added_links,
}


def _remove_courses(market: Market, subject_ids: DataFrame) -> DataFrame:
    removed_subjects = (
        market.subjects().join(subject_ids, "subject_id").groupBy("university_id")
    )
    removed_subjects = removed_subjects.agg(collect_list("subject_id").alias("lost"))

    def is_retained(subject: Column) -> Column:
        return ~array_contains("lost", subject["subject_id"]).eqNullSafe(True)

    universities = market["universities"].join(
        removed_subjects, "university_id", "left"
    )
    return universities.withColumn("subjects", F.filter("subjects", is_retained)).drop(
        "lost"
    )
