"""Process requests of mixed kinds in sequential order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quadmart.market import Market
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.ordered import with_running_aggregates, rank
from quadmart.plans.replay import rules
from quadmart.plans.replay.cells import load_initial_state
from quadmart.plans.replay.passes import settle
from quadmart.plans.replay.results import (
    ID_GENERATING_KINDS,
    build_changes,
    with_new_ids,
)
from quadmart.plans.writes.inserts import record_statement_outcomes
from quadmart.plans.writes.links import LINK_FIELDS, added_links, evaluate_link_requests
from quadmart.plans.writes.requests import records
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Changes
from quadmart.sources.tables import last_id_metadata_key

OUTCOMES_TABLE = "replay_outcomes"


def process_requests_in_order(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    """Compute the changes from ``requests``, with each seeing the effects of all earlier ones.

    Statements are processed in the order received, and the rows within a statement in id order.
    """
    last_ids = run_in_parallel(
        requests.sparkSession, ID_GENERATING_KINDS, market.last_id
    )
    ordered = _assign_sequence_numbers(requests, scratch)
    prepared = rules.prepare(market, ordered, scratch)
    initial_state = load_initial_state(market, prepared, last_ids["listings"], scratch)
    results = settle(
        market, rules.prune_unused_fields(prepared), initial_state, last_ids, scratch
    )
    evaluated = scratch.keep(
        prepared.join(with_new_ids(results, last_ids).drop("kind"), "turn")
    )
    accepted = evaluated.filter(col("reason").isNull())
    deleted_listings = accepted.filter(col("kind") == "delete_listing").select(
        "listing_id", "turn"
    )
    deleted_products = skew_join(
        market.rows("products", "listing_id"), deleted_listings, "listing_id"
    ).drop("listing_id")
    links = evaluate_link_requests(
        market, _resolve_link_requests(ordered, deleted_products), scratch
    )
    link_changes = added_links(
        skew_join(links, deleted_products, "product_id", "left_anti")
    )

    accepted_counts = dict(accepted.groupBy("kind").count().collect())
    outcomes = _outcomes(
        ordered, evaluated.withColumnRenamed("turn", "request_id"), links
    )
    outcome_changes = Changes(
        append={OUTCOMES_TABLE: outcomes},
        notes={
            last_id_metadata_key(name): last_ids[name]
            + sum(accepted_counts.get(kind, 0) for kind in kinds)
            for name, kinds in ID_GENERATING_KINDS.items()
        },
    )
    log_changes = (
        outcome_changes
        | records(requests, outcomes)
        | record_statement_outcomes(evaluated)
    )
    return (
        log_changes
        | build_changes(market, accepted, set(accepted_counts))
        | link_changes
    )


def _assign_sequence_numbers(requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace ``request_id`` with a sequence number, keeping the original id as ``sent_id``."""
    statements = requests.groupBy("batch_id").agg(
        F.min("received_at").alias("began_at")
    )
    with_start_time = skew_join(requests, statements, "batch_id").withColumnRenamed(
        "request_id", "sent_id"
    )
    sort_keys = ["began_at", "batch_id", "kind", "sent_id"]
    return scratch.keep(
        with_running_aggregates(
            scratch.keep(with_start_time), sort_keys, request_id=rank()
        )
    )


def _resolve_link_requests(
    ordered: DataFrame, deleted_products: DataFrame
) -> DataFrame:
    """Return the link requests, nulling ``product_id`` if an earlier request deleted its listing.

    Nothing depends on a link, so these are evaluated once, after all other requests.
    """
    links = skew_join(
        ordered.filter(col("kind").isin(*LINK_FIELDS)),
        deleted_products,
        "product_id",
        "left",
    )
    is_deleted = (col("turn") < col("request_id")).eqNullSafe(True)
    return links.withColumn("product_id", when(~is_deleted, col("product_id")))


def _outcomes(ordered: DataFrame, evaluated: DataFrame, links: DataFrame) -> DataFrame:
    results = union_all(
        [
            evaluated.select("request_id", "reason", "new_id"),
            links.select("request_id", "reason"),
        ]
    )
    return ordered.join(
        results.withColumn("is_judged", lit(True)), "request_id", "left"
    ).select(
        col("sent_id").alias("request_id"),
        "kind",
        when(col("is_judged"), col("reason")).otherwise("unknown_kind").alias("reason"),
        "new_id",
    )
