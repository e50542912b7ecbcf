"""Process insert requests: parse payloads, validate constraints, assign ids and audit trades."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnull, lit, when

from quadmart.functions.conditions import fails_check, first_matching_label
from quadmart.market import Market
from quadmart.model import tables
from quadmart.model.rules import Field, Table
from quadmart.operators.audit import AUDIT_TEMPLATES, audit_events, format_audit_message
from quadmart.operators.conform import apply_defaults, parse_payloads
from quadmart.operators.constraints import (
    has_parent,
    reject_duplicates,
    missing_parent_reason,
    lookup_parents,
)
from quadmart.operators.frames import union_all
from quadmart.operators.gate import add_purchase_rejection_reason
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import assign_sequential_ids
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source


@dataclass(frozen=True)
class InsertSpec:
    """Specification for a request kind that inserts a row into ``table``.

    ``ids`` maps each foreign key to its source column in the request, and ``payload`` lists the
    columns parsed from the payload. If ``strict``, one invalid row rejects its entire statement.
    """

    table: Table
    ids: Mapping[str, str]
    payload: tuple[str, ...]
    strict: bool = False

    @property
    def kind(self) -> str:
        return f"new_{self.table.noun}"

    @property
    def fields(self) -> list[Field]:
        return [self.table[name] for name in self.payload]


_STATEMENTS_TABLE = "decided_statements"
_REQUEST_METADATA_COLUMNS = ("request_id", "batch_id", "received_at", "actor")
_BUYER_LISTING_KEY_MAPPING = {"buyer_id": "user_id", "listing_id": "listing_id"}

NEW_ACCOUNT = InsertSpec(
    tables.ACCOUNTS,
    {"university_id": "university_id"},
    ("full_name", "email", "password_hash", "registered_at"),
)
NEW_LISTING = InsertSpec(
    tables.LISTINGS,
    {"seller_id": "user_id"},
    ("item_type", "title", "description", "listed_at", "status"),
)
NEW_OFFER = InsertSpec(
    tables.OFFERS,
    _BUYER_LISTING_KEY_MAPPING,
    ("amount", "offered_at", "status"),
    strict=True,
)
NEW_LOAN = InsertSpec(
    tables.LOANS,
    _BUYER_LISTING_KEY_MAPPING,
    ("requested_at", "started_at", "due_at", "returned_at", "status"),
)
NEW_PURCHASE = InsertSpec(
    tables.PURCHASES,
    _BUYER_LISTING_KEY_MAPPING,
    ("amount", "payment_method", "purchased_at"),
)
NEW_BARTER = InsertSpec(
    tables.BARTERS,
    {
        "buyer_id": "user_id",
        "wanted_listing_id": "listing_id",
        "offered_listing_id": "offered_listing_id",
    },
    ("proposed_at", "status"),
)
INSERTS = (NEW_ACCOUNT, NEW_LISTING, NEW_OFFER, NEW_LOAN, NEW_PURCHASE, NEW_BARTER)


def register_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Register new users without roles. Emails must be unique, ignoring case and accents."""
    output_columns = ["university_id", "full_name", "email", "registered_at"]
    return _apply_inserts(spark, source, target, NEW_ACCOUNT, output_columns)


def insert_listings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the listings that sellers have requested."""
    return _apply_inserts(
        spark, source, target, NEW_LISTING, ["seller_id", *NEW_LISTING.payload]
    )


def insert_offers_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert requested offers atomically per statement: one invalid row rejects its entire batch.

    Each statement is evaluated once, using the rows available then. Late-arriving rows are rejected.
    """
    return _apply_inserts(spark, source, target, NEW_OFFER, [*NEW_OFFER.payload])


def insert_loans(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert requested loans whose dates are in chronological order, each with an audit event."""
    return _apply_inserts(
        spark, source, target, NEW_LOAN, [*NEW_LOAN.payload, "audit_detail"]
    )


def insert_purchases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert requested purchases that pass purchase validation, each with an audit event."""
    return _apply_inserts(spark, source, target, NEW_PURCHASE, [*NEW_PURCHASE.payload])


def insert_barters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert requested barters between two distinct listings, each with an audit event."""
    return _apply_inserts(
        spark, source, target, NEW_BARTER, [*NEW_BARTER.payload, "audit_detail"]
    )


def parse_insert_requests(spec: InsertSpec, requests: DataFrame) -> DataFrame:
    """Parse each request into a full row with defaults applied; ``conforms`` flags valid payloads."""
    parsed = parse_payloads(_map_foreign_keys(spec, requests), spec.fields)
    return apply_defaults(parsed, spec.table, col("received_at"))


def evaluate_insert_requests(
    market: Market, spec: InsertSpec, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each request with its parsed row and either a rejection ``reason`` or a new id."""
    validated = _judge(market, spec, requests, scratch)
    last_id = market.last_id(spec.table.name)
    return scratch.keep(
        assign_sequential_ids(
            validated,
            spec.table.id,
            ["request_id"],
            after=last_id,
            only=isnull("reason"),
        )
    )


def enforce_statement_atomicity(market: Market, validated: DataFrame) -> DataFrame:
    """Reject valid rows as batch_refused if they share a ``batch_id`` with a rejected row.

    The rejected row may be from an earlier run. Rows that arrive after an earlier run committed
    their statement are rejected as statement_closed.
    """
    rejected = validated.dropna(subset=["batch_id", "reason"]).withColumn(
        "carried_out", lit(False)
    )
    status_dfs = [
        rejected,
        *([market[_STATEMENTS_TABLE]] if _STATEMENTS_TABLE in market else []),
    ]
    statements = (
        union_all(status_dfs)
        .groupBy("batch_id")
        .agg(F.max("carried_out").alias("_done"))
    )
    is_committed = col("_done")
    reason = coalesce(
        when(is_committed, "statement_closed"),
        "reason",
        when(~is_committed, "batch_refused"),
    )
    joined = skew_join(validated, statements, "batch_id", "left")
    return joined.withColumn("reason", reason).select(*validated.columns)


def record_statement_outcomes(evaluated: DataFrame) -> Changes:
    """Return changes that record whether each ``batch_id`` in the evaluated rows was accepted."""
    statements = evaluated.dropna(subset="batch_id").groupBy("batch_id")
    all_accepted = bool_and(isnull("reason")).alias("carried_out")
    return Changes(append={_STATEMENTS_TABLE: statements.agg(all_accepted)})


def _apply_inserts(
    spark: SparkSession,
    source: Source,
    target: str | None,
    spec: InsertSpec,
    output_columns: list[str],
) -> DataFrame:
    """Apply the requests and return each one's rejection reason, or new id and ``output_columns``."""
    table = spec.table
    outcomes_table = f"{spec.kind}_outcomes"
    is_accepted = col("reason").isNull()

    def build_output_column(name: str) -> Column:
        value = (
            format_audit_message(table.name) if name == "audit_detail" else col(name)
        )
        return when(is_accepted, value).alias(name)

    def process_requests(
        market: Market, requests: DataFrame, scratch: Scratch
    ) -> Changes:
        evaluated = evaluate_insert_requests(market, spec, requests, scratch)
        accepted = evaluated.filter(is_accepted)
        request_columns = ["request_id", "batch_id"] if spec.strict else ["request_id"]
        appends = {
            table.name: accepted.select(*table.columns),
            outcomes_table: evaluated.select(
                *request_columns,
                "reason",
                table.id,
                *map(build_output_column, output_columns),
            ),
        }
        if table.name in AUDIT_TEMPLATES:
            audit_id = (
                col(table.id) - market.last_id(table.name) + market.last_id("audit_log")
            )
            appends["audit_log"] = audit_events(
                table.name,
                accepted,
                col("received_at"),
                col("actor"),
                audit_id=audit_id,
            )
        changes = Changes(appends) | records(requests, evaluated)
        return (
            changes | record_statement_outcomes(evaluated) if spec.strict else changes
        )

    return apply_requests(spark, source, target, [spec.kind], process_requests).read(
        outcomes_table
    )


def _judge(
    market: Market, spec: InsertSpec, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    table = spec.table
    keyed_requests = _map_foreign_keys(spec, requests)
    parsed = parse_insert_requests(spec, requests)
    if table is tables.PURCHASES:
        checked = add_purchase_rejection_reason(market, parsed, keyed_requests)
    else:
        foreign_keys = [table[name] for name in spec.ids]
        fk_violation = first_matching_label(
            (missing_parent_reason(key), ~has_parent(key)) for key in foreign_keys
        )
        checked = lookup_parents(
            market, parsed, foreign_keys, keyed_requests
        ).withColumn("refusal", fk_violation)
    reason = coalesce(
        when(~col("conforms"), "bad_payload"),
        "refusal",
        when(fails_check(*table.fields), "failed_check"),
    )
    validated = scratch.keep(
        checked.select(
            *_REQUEST_METADATA_COLUMNS, *table.columns, reason.alias("reason")
        )
    )
    for column in table.unique_columns:
        existing = market[table.name]
        validated = reject_duplicates(
            validated, "request_id", column, f"duplicate_{column}", existing
        )
        validated = scratch.keep(validated)
    return (
        scratch.keep(enforce_statement_atomicity(market, validated))
        if spec.strict
        else validated
    )


def _map_foreign_keys(spec: InsertSpec, requests: DataFrame) -> DataFrame:
    foreign_keys = [
        col(request_column).alias(column) for column, request_column in spec.ids.items()
    ]
    return requests.select(*_REQUEST_METADATA_COLUMNS, "payload", *foreign_keys)
