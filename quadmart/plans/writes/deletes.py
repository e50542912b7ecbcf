"""Process delete requests for users, listings and loans.

Every target is validated against the table state before any of the deletes are applied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    nullif,
    when,
)

from quadmart.market import Market
from quadmart.model.rules import Parent, role_flag
from quadmart.model.tables import ACCOUNTS, LISTINGS, LOANS, ROLES
from quadmart.operators.deletes import (
    cleared_keys,
    delete_rows,
    find_delete_blockers,
    find_affected_by_deletes,
)
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch, materialize
from quadmart.sources.rewrites import rewrite_affected_files
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, last_id_metadata_key, open_market

DELETE_TABLES_BY_KIND = {
    f"delete_{table.noun}": table for table in (ACCOUNTS, LISTINGS, LOANS)
}

_TARGET_KEY = ["kind", "target_id"]
_REMOVED_COUNT_COLUMNS = (
    "roles_removed",
    "products_removed",
    "services_removed",
    "links_removed",
)
_OUTCOMES_TABLE = "delete_outcomes"
_CLEARED_KEYS_TABLE = "cleared_keys"


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Report which dependent rows block each requested delete, without modifying any table."""
    market = open_market(spark, source)
    targets = (
        _with_target_id(market["write_requests"])
        .select(*_TARGET_KEY)
        .dropna()
        .distinct()
    )
    return _find_target_blockers(
        market, materialize(_filter_existing_targets(market, targets))
    )


def delete_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the requested deletes and return each target's outcome and cascade counts.

    The outcome is unknown, blocked or deleted. Deleting an account cascades to its roles, and
    deleting a listing cascades to its products, services and their links. A target requested in
    multiple runs reports the highest-precedence outcome: deleted, then blocked, then unknown.
    """
    outcomes = apply_requests(
        spark, source, target, DELETE_TABLES_BY_KIND, _process_delete_requests
    ).read(_OUTCOMES_TABLE)
    precedence = array_position(lit(["unknown", "blocked", "deleted"]), col("outcome"))
    removed_counts = [F.sum(name).alias(name) for name in _REMOVED_COUNT_COLUMNS]
    return outcomes.groupBy(*_TARGET_KEY).agg(
        max_by("outcome", precedence).alias("outcome"), *removed_counts
    )


def delete_set_null(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested users and loans, and return the foreign keys that were set to null.

    Listings are retained when their moderator is deleted, as are audit events when their admin or
    loan is deleted.
    """
    kinds = ("delete_account", "delete_loan")
    return apply_requests(spark, source, target, kinds, _process_delete_requests).read(
        _CLEARED_KEYS_TABLE
    )


def _process_delete_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    keyed_requests = _with_target_id(requests)
    targets = keyed_requests.select(*_TARGET_KEY).dropna().distinct()
    existing = scratch.keep(_filter_existing_targets(market, targets))
    deleted, counts = scratch.keep_measured(
        existing.join(
            _find_target_blockers(market, existing), _TARGET_KEY, "left_anti"
        ),
        **{
            table.name: count_if(col("kind") == kind)
            for kind, table in DELETE_TABLES_BY_KIND.items()
        },
    )
    delete_ids = {
        table.name: _ids(deleted, kind) for kind, table in DELETE_TABLES_BY_KIND.items()
    }
    nonempty_delete_ids = {
        name: ids for name, ids in delete_ids.items() if counts[name]
    }
    outcomes = scratch.keep(
        _outcomes(targets, existing, deleted, _count_cascaded_rows(market, delete_ids))
    )

    reason = nullif(coalesce("outcome", lit("unknown")), lit("deleted")).alias("reason")
    request_outcomes = union_all(
        skew_join(
            _filter_by_kind(keyed_requests, kind),
            _filter_by_kind(outcomes, kind),
            "target_id",
            "left",
        )
        for kind in DELETE_TABLES_BY_KIND
    )
    metadata_changes = Changes(
        append={
            _OUTCOMES_TABLE: outcomes,
            _CLEARED_KEYS_TABLE: cleared_keys(market, delete_ids),
        },
        notes={
            last_id_metadata_key(name): market.last_id(name)
            for name in nonempty_delete_ids
        },
    )
    affected = find_affected_by_deletes(market, nonempty_delete_ids)
    delete_changes = rewrite_affected_files(
        market, affected, lambda subset: delete_rows(subset, nonempty_delete_ids)
    )
    return (
        metadata_changes
        | delete_changes
        | records(requests, request_outcomes.select("request_id", reason))
    )


def _outcomes(
    targets: DataFrame,
    existing: DataFrame,
    deleted: DataFrame,
    cascade_counts: list[DataFrame],
) -> DataFrame:
    flagged = [
        existing.withColumn("found", lit(True)),
        deleted.withColumn("gone", lit(True)),
    ]
    outcome = (
        when(F.max("gone"), "deleted")
        .when(F.max("found"), "blocked")
        .otherwise("unknown")
    )
    removed_counts = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in _REMOVED_COUNT_COLUMNS
    ]
    combined = union_all([targets, *flagged, *cascade_counts])
    return combined.groupBy(*_TARGET_KEY).agg(outcome.alias("outcome"), *removed_counts)


def _with_target_id(requests: DataFrame) -> DataFrame:
    """Return the delete requests with ``target_id`` taken from the id column for each kind."""
    id_exprs = [
        when(col("kind") == kind, col(table.id))
        for kind, table in DELETE_TABLES_BY_KIND.items()
    ]
    deletes = requests.filter(col("kind").isin(*DELETE_TABLES_BY_KIND))
    return deletes.select("request_id", "kind", coalesce(*id_exprs).alias("target_id"))


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(col("kind") == kind).drop("kind")


def _ids(targets: DataFrame, kind: str) -> DataFrame:
    return _filter_by_kind(targets, kind).select("target_id")


def _filter_existing_targets(market: Market, targets: DataFrame) -> DataFrame:
    existing_keys = union_all(
        market.ids(Parent(table.name)).toDF("target_id").withColumn("kind", lit(kind))
        for kind, table in DELETE_TABLES_BY_KIND.items()
    )
    return targets.join(existing_keys, _TARGET_KEY)


def _find_target_blockers(market: Market, targets: DataFrame) -> DataFrame:
    return union_all(
        find_delete_blockers(market, table.name, _ids(targets, kind)).select(
            lit(kind).alias("kind"), "*"
        )
        for kind, table in DELETE_TABLES_BY_KIND.items()
    )


def _count_cascaded_rows(
    market: Market, delete_ids: dict[str, DataFrame]
) -> list[DataFrame]:
    """Return partial counts of cascaded deletes, to be summed per target."""

    def select_cascade_counts(df: DataFrame, kind: str, **counts: Column) -> DataFrame:
        parent = DELETE_TABLES_BY_KIND[kind]
        df = df.withColumns(counts)
        df = df.select(*dict.fromkeys([df.columns[0], parent.id]), *counts)
        cascaded = skew_join(
            df, delete_ids[parent.name].toDF(parent.id), parent.id, "left_semi"
        )
        return cascaded.select(
            lit(kind).alias("kind"), col(parent.id).alias("target_id"), *counts
        )

    role_count = sum(col(role_flag(role)).cast("int") for role in ROLES)
    link_count = sum(
        coalesce(array_size(array_compact(column)), lit(0))
        for column in ("category_names", "subject_ids")
    )
    return [
        select_cascade_counts(
            market["accounts"], "delete_account", roles_removed=role_count
        ),
        select_cascade_counts(
            market["products"], "delete_listing", products_removed=lit(1)
        ),
        select_cascade_counts(
            market.product_links("listing_id"),
            "delete_listing",
            links_removed=link_count,
        ),
        select_cascade_counts(
            market["services"], "delete_listing", services_removed=lit(1)
        ),
    ]
