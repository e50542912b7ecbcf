"""Link products to courses and categories, ignoring links that already exist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, to_json

from quadmart.functions.conditions import first_matching_label
from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model.tables import ADDED_LINKS, CATEGORY_NAME, SUBJECT_ENTRY
from quadmart.operators.conform import parse_payloads
from quadmart.operators.frames import union_all
from quadmart.operators.joins import flag_key_exists, skew_join
from quadmart.operators.keys import append_ignoring_duplicates
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch, materialize
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, open_market

LINK_FIELDS = {
    "link_subject": SUBJECT_ENTRY["subject_id"],
    "link_category": CATEGORY_NAME,
}

_OUTCOMES_TABLE = "link_outcomes"


def append_links_ignoring_duplicates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add the requested links to their products, and return each request's outcome.

    A valid request's outcome is added, already_stored, or repeated if an earlier request adds the
    same link. Category matching is case- and accent-insensitive. New links are appended to the
    ``added_links`` table, which ``Market.product_links`` merges with the source link arrays.
    """
    return apply_requests(
        spark, source, target, LINK_FIELDS, _process_link_requests
    ).read(_OUTCOMES_TABLE)


def merged_subject_links(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the course links table with the link requests applied, without writing changes.

    ``request_id`` identifies the first request that adds a link, and is null for existing links.
    """
    market = open_market(spark, source)
    requests = market["write_requests"].filter(col("kind") == "link_subject")
    requested_links = materialize(
        parse_payloads(requests, [LINK_FIELDS["link_subject"]])
        .select("subject_id", "product_id", "request_id")
        .distinct()
    )
    valid_links = skew_join(
        requested_links, market.subjects(), "subject_id", "left_semi"
    )
    valid_links = skew_join(
        valid_links,
        market["products"],
        "product_id",
        "left_semi",
        sample_from=requested_links,
    )
    existing_links = market.subject_links().withColumn(
        "request_id", lit(None).cast("long")
    )
    return append_ignoring_duplicates(
        existing_links, valid_links, ["product_id", "subject_id"]
    )


def evaluate_link_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each link request with its parsed value, ``outcome`` and any rejection ``reason``."""
    keyed_requests = requests.select("request_id", "kind", "product_id", "payload")
    link_key = to_json(
        struct("product_id", "subject_id", fold("category_name").alias("category"))
    )
    links = scratch.keep(
        union_all(
            parse_payloads(keyed_requests.filter(col("kind") == kind), [field])
            for kind, field in LINK_FIELDS.items()
        ).withColumn("link", link_key)
    )
    categories = market.category_links().withColumnRenamed("spelling", "category_name")
    existing_links = union_all([market.subject_links(), categories])
    existing_links = skew_join(
        existing_links, links.select("product_id").distinct(), "product_id", "left_semi"
    )
    dedup_lookup = (
        union_all(
            [existing_links.select(link_key.alias("link")), links.filter("conforms")]
        )
        .groupBy("link")
        .agg(
            F.max(isnull("request_id")).alias("_stored"),
            F.min("request_id").alias("_first"),
        )
    )

    subjects = market.subjects().select("subject_id").distinct()
    products = market.rows("products", "product_id")
    joined = flag_key_exists(links, "subject_id", subjects, "_is_subject")
    joined = flag_key_exists(
        joined, "product_id", products, "_is_product", sample_from=links
    )
    joined = skew_join(joined, dedup_lookup, "link", "left", sample_from=links)
    rejection_rules = [
        ("bad_payload", ~col("conforms")),
        ("unknown_product", ~col("_is_product")),
        ("unknown_subject", col("subject_id").isNotNull() & ~col("_is_subject")),
    ]
    duplicate_rules = [
        ("already_stored", col("_stored")),
        ("repeated", expr("request_id > _first")),
    ]
    outcome = coalesce(
        first_matching_label([*rejection_rules, *duplicate_rules]), lit("added")
    )
    result_columns = [
        first_matching_label(rejection_rules).alias("reason"),
        outcome.alias("outcome"),
    ]
    return scratch.keep(joined.select(*links.columns, *result_columns))


def added_links(evaluated: DataFrame) -> Changes:
    """Return changes that append the links whose outcome is added."""
    new_links = evaluated.filter(col("outcome") == "added").select(*ADDED_LINKS.columns)
    return Changes(append={ADDED_LINKS.name: new_links})


def _process_link_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    evaluated = evaluate_link_requests(market, requests, scratch)
    outcomes = evaluated.select("request_id", "kind", "product_id", "outcome")
    return (
        Changes(append={_OUTCOMES_TABLE: outcomes})
        | records(requests, evaluated)
        | added_links(evaluated)
    )
