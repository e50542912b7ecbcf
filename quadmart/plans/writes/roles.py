"""Grant admin, seller and buyer roles to users."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, nvl2, struct, when

from quadmart.functions.conditions import any_of, fails_check, first_matching_label
from quadmart.market import Market
from quadmart.model.rules import role_flag
from quadmart.model.tables import ACCOUNTS, FOLLOWUP_REQUESTS, ROLES, WRITE_REQUESTS
from quadmart.operators.conform import parse_payloads
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import flag_first_occurrence
from quadmart.plans.writes.inserts import register_accounts
from quadmart.plans.writes.requests import (
    apply_requests,
    records,
    resolve_generated_ids,
)
from quadmart.runtime.scratch import Scratch, resolve_output_folder
from quadmart.sources.rewrites import rewrite_affected_files
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source

_ROLES_BY_KIND = {f"grant_{role}": role for role in ROLES}
_ROLE_FIELDS = [
    *(ACCOUNTS[name] for name in ("permission_level", "support_area", "assigned_at")),
    *(ACCOUNTS[name] for name in ("rating", "completed_sales", "search_preferences")),
]
_OUTCOMES_TABLE = "grant_outcomes"


def grant_roles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Register new accounts, then apply follow-up role grants to existing and new users.

    A user may hold multiple roles, but duplicate grants are rejected. Returns each grant with
    either its rejection reason or the values of its role's columns.
    """
    target = resolve_output_folder(spark, target)
    account_outcomes = register_accounts(spark, source, target)

    def process_requests(
        market: Market, requests: DataFrame, scratch: Scratch
    ) -> Changes:
        outcomes = _judge(
            market,
            resolve_generated_ids(requests, "user_id", account_outcomes),
            scratch,
        )
        granted = outcomes.filter(col("reason").isNull())
        account_changes = rewrite_affected_files(
            market,
            [("accounts", granted.select("user_id").distinct())],
            lambda subset: {"accounts": _with_roles(subset["accounts"], granted)},
        )
        log_changes = records(requests, outcomes, FOLLOWUP_REQUESTS)
        return (
            account_changes | log_changes | Changes(append={_OUTCOMES_TABLE: outcomes})
        )

    return apply_requests(
        spark,
        source,
        target,
        _ROLES_BY_KIND,
        process_requests,
        FOLLOWUP_REQUESTS,
        unless_in=WRITE_REQUESTS,
    ).read(_OUTCOMES_TABLE)


def _judge(market: Market, requests: DataFrame, scratch: Scratch) -> DataFrame:
    keyed_requests = requests.select(
        "request_id", "kind", "received_at", "user_id", "payload"
    )

    def parse_grants(kind: str) -> DataFrame:
        payload_fields = [
            replace(field, role=None)
            for field in _ROLE_FIELDS
            if field.role == _ROLES_BY_KIND[kind]
        ]
        return parse_payloads(
            keyed_requests.filter(col("kind") == kind), payload_fields
        )

    grants = scratch.keep(union_all(map(parse_grants, _ROLES_BY_KIND)))
    accounts = market.rows("accounts", *map(role_flag, ROLES)).withColumn(
        "known", col("user_id")
    )
    has_role_conditions = [
        (col("kind") == kind) & col(role_flag(role))
        for kind, role in _ROLES_BY_KIND.items()
    ]
    reason = first_matching_label(
        [
            ("bad_payload", ~col("conforms")),
            ("unknown_user", col("known").isNull()),
            ("failed_check", fails_check(*_ROLE_FIELDS)),
            ("duplicate_role", any_of(has_role_conditions)),
        ]
    )
    validated = scratch.keep(
        skew_join(grants, accounts, "user_id", "left").withColumn("fault", reason)
    )
    ranked = flag_first_occurrence(
        validated, "request_id", ["user_id", "kind"], "wins", among=isnull("fault")
    )
    outcomes = ranked.select(
        "request_id",
        "kind",
        col("known").alias("user_id"),
        coalesce("fault", when(~col("wins"), "duplicate_role")).alias("reason"),
        *[
            when(col("wins"), col(field.name)).alias(field.name)
            for field in _ROLE_FIELDS
        ],
    )
    return scratch.keep(outcomes)


def _with_roles(accounts: DataFrame, granted: DataFrame) -> DataFrame:
    def aggregate_role_fields(kind: str) -> Column:
        values = struct(
            *[
                field.name
                for field in _ROLE_FIELDS
                if field.role == _ROLES_BY_KIND[kind]
            ]
        )
        return F.max(when(col("kind") == kind, values)).alias(_ROLES_BY_KIND[kind])

    flags = {role_flag(role): col(role_flag(role)) | isnotnull(role) for role in ROLES}
    columns = {f.name: nvl2(f.role, f"{f.role}.{f.name}", f.name) for f in _ROLE_FIELDS}
    joined = accounts.join(
        granted.groupBy("user_id").agg(*map(aggregate_role_fields, _ROLES_BY_KIND)),
        "user_id",
        "left",
    )
    return joined.withColumns(flags | columns).select(*ACCOUNTS.columns)
