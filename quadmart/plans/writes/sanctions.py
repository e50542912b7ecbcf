"""Sanction late borrowers on an admin's request or in the nightly batch job."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quadmart.functions.conditions import fails_check, first_matching_label
from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.period import PERIOD_CLOSE
from quadmart.model.tables import FEE, SANCTIONS
from quadmart.operators.conform import apply_defaults, parse_payloads
from quadmart.operators.constraints import has_parent, lookup_parents
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import assign_sequential_ids
from quadmart.plans.reports.trade import loans_past_due
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import open_working_copy
from quadmart.sources.rewrites import update_rows
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, open_market

APPLY_SANCTION = "apply_sanction"
SANCTION_FIELDS = (SANCTIONS["motive"], SANCTIONS["fine"])
_OUTCOMES_TABLE = "sanction_outcomes"


def apply_sanctions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply admins' sanction requests: fine the borrower and mark the loan as delayed.

    A loan's eligibility depends only on its due date, so returned loans can still be sanctioned.
    Requests are not deduplicated by loan: two requests create two sanctions.
    """
    store = apply_requests(
        spark, source, target, [APPLY_SANCTION], _process_sanction_requests
    )
    outcomes = store.read(_OUTCOMES_TABLE)
    loans = (
        open_market(spark, store.uri)
        .rows("loans", "status")
        .toDF("loan_id", "loan_status")
    )
    return skew_join(outcomes, loans, "loan_id", "left").select(
        *outcomes.columns, "loan_status"
    )


def sanction_overdue_loans(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: datetime = PERIOD_CLOSE,
    fine: Decimal = Decimal(15_000),
    motive: str = "Préstamo vencido sin devolver",
) -> DataFrame:
    """Sanction every loan on the overdue report and mark it as delayed.

    Sanctions are attributed to the admin with the lowest id. Returns the new sanctions, each with
    its user's total active fines. The overdue report excludes delayed loans, so reruns are
    idempotent.
    """
    if fine < 0 or len(motive) > SANCTIONS["motive"].length:
        raise ValueError(
            "the fine must not be negative, and the motive must fit its column"
        )
    store = open_working_copy(spark, source, target)
    market = open_market(spark, store.uri)
    admin_id = lit(market.holders("admin").agg(F.min("admin_id")).first()[0]).cast(
        "long"
    )
    overdue = loans_past_due(market, as_of).filter(admin_id.isNotNull())
    with Scratch(spark) as scratch:
        loans = scratch.keep(
            overdue.select("loan_id", col("buyer_id").alias("user_id"))
        )
        last_id = market.last_id("sanctions")
        with_ids = assign_sequential_ids(
            loans, "sanction_id", ["loan_id"], after=last_id
        ).withColumns(
            {"admin_id": admin_id, "motive": lit(motive), "fine": lit(fine).cast(FEE)}
        )
        sanctions = apply_defaults(
            with_ids, SANCTIONS, timestamp_ntz_literal(as_of)
        ).select(*SANCTIONS.columns)
        staged = store.stage("sanctions", sanctions)
        if not loans.isEmpty():
            store.apply(
                Changes(append={"sanctions": staged})
                | _mark_loans_delayed(market, loans)
            )

    active_sanctions = store.read("sanctions").filter(
        col("status") == codes.SANCTION_ACTIVE
    )
    fines = active_sanctions.groupBy("user_id").agg(F.sum("fine").alias("open_fines"))
    output_columns = [
        "loan_id",
        "sanction_id",
        "user_id",
        "admin_id",
        "fine",
        "started_at",
        "status",
    ]
    return skew_join(staged.read(spark), fines, "user_id").select(
        *output_columns, "open_fines"
    )


def sanction_rejection_reason(
    has_admin: Column, has_loan: Column, has_borrower: Column
) -> Column:
    """Return the rejection reason for a sanction request, or null if it is valid.

    The request must already be parsed and joined to its loan's ``due_at``.
    """
    return first_matching_label(
        [
            ("unknown_admin", ~has_admin),
            ("unknown_loan", ~has_loan),
            ("not_yet_due", col("received_at") <= col("due_at")),
            ("bad_payload", ~col("conforms")),
            ("unknown_borrower", ~has_borrower),
            ("failed_check", fails_check(*SANCTION_FIELDS)),
        ]
    )


def _process_sanction_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    admin_fk = SANCTIONS["admin_id"]
    borrower_fk = SANCTIONS["user_id"]
    keyed_requests = requests.select(
        "request_id",
        "received_at",
        "payload",
        "loan_id",
        col("user_id").alias("admin_id"),
    )
    loans = market.rows("loans", "buyer_id", "due_at").select(
        "loan_id",
        "due_at",
        col("buyer_id").alias("user_id"),
        lit(True).alias("_is_loan"),
    )
    parsed = parse_payloads(keyed_requests, SANCTION_FIELDS)
    with_loans = scratch.keep(
        skew_join(parsed, loans, "loan_id", "left", sample_from=keyed_requests)
    )
    reason = sanction_rejection_reason(
        has_parent(admin_fk), col("_is_loan").isNotNull(), has_parent(borrower_fk)
    )
    validated = scratch.keep(
        lookup_parents(
            market, with_loans, [admin_fk, borrower_fk], with_loans
        ).withColumn("reason", reason)
    )

    is_accepted = col("reason").isNull()
    last_id = market.last_id("sanctions")
    with_ids = assign_sequential_ids(
        validated, "sanction_id", ["request_id"], after=last_id, only=is_accepted
    )
    evaluated = apply_defaults(scratch.keep(with_ids), SANCTIONS, col("received_at"))
    accepted = evaluated.filter(is_accepted)
    outcomes = evaluated.withColumnRenamed("user_id", "borrower_id").select(
        "request_id",
        "loan_id",
        "reason",
        *[
            when(is_accepted, col(name)).alias(name)
            for name in (
                "sanction_id",
                "borrower_id",
                "motive",
                "fine",
                "started_at",
                "status",
            )
        ],
    )
    append_changes = Changes(
        append={
            "sanctions": accepted.select(*SANCTIONS.columns),
            _OUTCOMES_TABLE: outcomes,
        }
    )
    return (
        append_changes
        | records(requests, evaluated)
        | _mark_loans_delayed(market, accepted)
    )


def _mark_loans_delayed(market: Market, sanctioned: DataFrame) -> Changes:
    updates = sanctioned.select(
        "loan_id", lit(codes.LOAN_DELAYED).alias("status")
    ).distinct()
    return update_rows(market, "loans", updates)
