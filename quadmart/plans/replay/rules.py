"""Replay rules for each request kind: the state it reads, its validation and its state updates.

The rules and rejection reasons match those of the single-kind jobs, with one difference due to
sequential processing: each loan update is validated individually, against the loan's current state.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from quadmart.functions.conditions import any_of, fails_check, first_matching_label
from quadmart.functions.numbers import mean_or_zero
from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.rules import Table, role_flag
from quadmart.model.tables import ACCOUNTS, LISTINGS, LOANS, PURCHASES, ROLES
from quadmart.operators.conform import parse_payloads, payload_has_field
from quadmart.operators.constraints import missing_parent_reason
from quadmart.operators.frames import union_all
from quadmart.operators.gate import get_listing_availability, availability_checks
from quadmart.operators.joins import flag_key_exists, skew_join
from quadmart.plans.replay import cells
from quadmart.plans.replay.cells import LOAN_STATE_FIELDS, RATING_FIELDS, cell
from quadmart.plans.writes.deletes import DELETE_TABLES_BY_KIND
from quadmart.plans.writes.inserts import INSERTS, InsertSpec, parse_insert_requests
from quadmart.plans.writes.sanctions import (
    APPLY_SANCTION,
    SANCTION_FIELDS,
    sanction_rejection_reason,
)
from quadmart.plans.writes.updates import LOAN_CHANGE_FIELDS, RATE_SELLER, UPDATE_LOAN
from quadmart.runtime.scratch import Scratch

# A view is a request's named lookup of one state key. These are the state fields each view needs.
VIEW_FIELDS = {
    "user": ("present", "holds", "email", *RATING_FIELDS),
    "listing": ("present", "holds", "owner_id", "item_type", *RATING_FIELDS),
    "offered_listing": ("present",),
    "loan": ("present", "holds", "owner_id", *LOAN_STATE_FIELDS),
    "owner": ("present",),
    "namesakes": ("present",),
    "counter": ("present",),
}

# Later requests can reference rows in these tables, so their ids are assigned in request order.
_REFERENCEABLE_TABLES = (ACCOUNTS, LISTINGS, LOANS)


def prepare(market: Market, requests: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse payloads and join the data no request can change: roles, universities and availability.

    ``request_id`` must be the sequence number. An insert's row is a struct named after its kind.
    """

    def select_requests(kind: str, *columns: str) -> DataFrame:
        matching = requests.filter(col("kind") == kind)
        return matching.select("request_id", "kind", "received_at", *columns)

    def parse_inserts(spec: InsertSpec) -> DataFrame:
        return parse_insert_requests(
            spec, requests.filter(col("kind") == spec.kind)
        ).select(
            "request_id",
            lit(spec.kind).alias("kind"),
            "received_at",
            "actor",
            *(["batch_id"] if spec.strict else []),
            *[
                col(column).alias(request_column)
                for column, request_column in spec.ids.items()
            ],
            "conforms",
            fails_check(*spec.table.fields).alias("fails_check"),
            struct(*spec.table.columns).alias(spec.kind),
        )

    parsed_by_kind = [
        *map(parse_inserts, INSERTS),
        parse_payloads(
            select_requests(APPLY_SANCTION, "user_id", "loan_id", "payload"),
            SANCTION_FIELDS,
        ),
        parse_payloads(
            select_requests(UPDATE_LOAN, "loan_id", "payload"),
            LOAN_CHANGE_FIELDS,
            new_row=False,
        ),
        select_requests(RATE_SELLER, "user_id"),
        *[
            select_requests(kind, table.id)
            for kind, table in DELETE_TABLES_BY_KIND.items()
        ],
    ]
    parsed = scratch.keep(
        union_all(parsed_by_kind).withColumnRenamed("request_id", "turn").drop("unfit")
    )
    roles = market.rows("accounts", *map(role_flag, ROLES))
    universities = market.rows("universities", "university_id")
    enriched = flag_key_exists(parsed, "university_id", universities, "is_university")
    enriched = skew_join(enriched, roles, "user_id", "left", sample_from=parsed)
    enriched = skew_join(
        enriched,
        get_listing_availability(market),
        "listing_id",
        "left",
        sample_from=parsed,
    )
    return scratch.keep(enriched.withColumn("email", fold("new_account.email")))


def prune_unused_fields(prepared: DataFrame) -> DataFrame:
    """Drop the new-row fields that validation does not need from the prepared requests."""
    listing = col("new_listing").dropFields("title", "description")
    unused = [
        "new_account",
        "new_offer",
        "new_purchase",
        "new_barter",
        "motive",
        "actor",
    ]
    return prepared.drop(*unused).withColumn("new_listing", listing)


def written_values(last_ids: Mapping[str, int]) -> dict[str, Column]:
    """Return the values a request would write, given its views: a new id, rating or loan fields."""
    last_id = _case_by_kind(
        {
            f"new_{table.noun}": lit(last_ids[table.name])
            for table in _REFERENCEABLE_TABLES
        }
    )
    loan_values = {
        name: col(f"loan_{name}") for name in LOAN_STATE_FIELDS if name != "listing_id"
    }
    loan_values["returned_at"] = get(loan_values["returned_at"], 0)
    for name in (field.name for field in LOAN_CHANGE_FIELDS):
        is_updated = (col("kind") == UPDATE_LOAN) & payload_has_field(name)
        loan_values[name] = when(is_updated, col(name)).otherwise(loan_values[name])
    return {
        "new_id": coalesce("counter_present", lit(0).cast("long")) + last_id + 1,
        "rating": mean_or_zero(col("user_rating_sum"), col("user_rated_products")),
        **loan_values,
    }


def refusal() -> Column:
    """Return a request's row-level rejection reason or null, given its views and written values."""

    def insert_checks(spec: InsertSpec) -> list[tuple[str, Column]]:
        checks = [("bad_payload", ~col("conforms"))]
        for column, request_column in spec.ids.items():
            foreign_key = spec.table[column]
            view = request_column.removesuffix("_id")
            parent_exists = (
                _exists(view, foreign_key.parent.role)
                if view in VIEW_FIELDS
                else col(f"is_{view}")
            )
            checks.append((missing_parent_reason(foreign_key), ~parent_exists))
        if spec.table is PURCHASES:
            item_type = col("listing_item_type")
            checks += availability_checks(
                item_type == codes.PRODUCT, item_type == codes.SERVICE
            )
        checks.append(("failed_check", col("fails_check")))
        unique_columns = spec.table.unique_columns
        return checks + [
            (f"duplicate_{column}", _exists("namesakes")) for column in unique_columns
        ]

    def delete_checks(view: str) -> list[tuple[str, Column]]:
        return [("unknown", ~_exists(view)), ("blocked", col(f"{view}_holds") > 0)]

    checks_by_kind = {
        **{spec.kind: insert_checks(spec) for spec in INSERTS},
        **{
            kind: delete_checks(table.id.removesuffix("_id"))
            for kind, table in DELETE_TABLES_BY_KIND.items()
        },
        UPDATE_LOAN: [
            ("bad_payload", ~col("conforms")),
            ("unknown_loan", ~_exists("loan")),
            ("failed_check", fails_check(*LOANS.fields)),
        ],
        RATE_SELLER: [
            ("unknown_seller", ~_exists("user", "seller")),
            ("failed_check", fails_check(ACCOUNTS["rating"])),
        ],
    }
    sanction_reason = sanction_rejection_reason(
        _exists("user", "admin"), _exists("loan"), _exists("owner")
    )
    reasons = {
        kind: first_matching_label(checks) for kind, checks in checks_by_kind.items()
    }
    return _case_by_kind({**reasons, APPLY_SANCTION: sanction_reason})


def entries(max_ids: Mapping[str, int | None], last_ids: Mapping[str, int]) -> Column:
    """Build a state entry for each of a request's views, with updates if its ``reason`` is null."""
    updates = _state_updates()

    def field_update(view: str, field: str) -> Column:
        by_kind = {
            kind: by_view[view][field]
            for kind, by_view in updates.items()
            if field in by_view.get(view, ())
        }
        return (
            when(col("reason").isNull(), _case_by_kind(by_kind))
            if by_kind
            else lit(None)
        )

    def build_entry(view: str, state_key: Column) -> Column:
        fields = [
            field_update(view, field).alias(field)
            for field in (*cells.ADDITIVE_FIELDS, *cells.OVERWRITE_FIELDS)
        ]
        entry_array = array(
            struct(state_key.alias("cell"), lit(view).alias("view"), *fields)
        )
        return when(state_key.isNotNull(), entry_array).otherwise(array())

    state_keys = _state_keys(max_ids, last_ids)
    return concat(
        *[build_entry(view, state_key) for view, state_key in state_keys.items()]
    )


def state_dependencies() -> dict[str, tuple[Column, Column]]:
    """Return, per field group, whether an entry writes it and whether its kind and view read it.

    Only a delete reads its row's reference count (``holds``), and only a request to rate a seller
    reads that seller's ratings.
    """
    kind, view = col("kind"), col("view")
    deleted_view = _case_by_kind(
        {
            k: lit(table.id.removesuffix("_id"))
            for k, table in DELETE_TABLES_BY_KIND.items()
        }
    )
    other_fields = [
        name
        for name in (*cells.ADDITIVE_FIELDS, *cells.OVERWRITE_FIELDS)
        if name not in ("holds", *RATING_FIELDS)
    ]
    return {
        "on_holds": (isnotnull("holds"), view == deleted_view),
        "on_ratings": (any_of(map(isnotnull, RATING_FIELDS)), kind == RATE_SELLER),
        "on_others": (any_of(map(isnotnull, other_fields)), lit(True)),
    }


def _state_keys(
    max_ids: Mapping[str, int | None], last_ids: Mapping[str, int]
) -> dict[str, Column]:
    """Return the state key for each view.

    An insert keys its row by the new id, but only if another request may reference that id.
    Otherwise every shift in the assigned ids would cost an extra pass. For the same reason, it
    reads its table's id counter only if some request references an id that is not yet assigned.
    """

    def row_key(table: Table, **ids_by_kind: Column) -> Column:
        new_id = when(col("new_id") <= max_ids.get(table.name), col("new_id"))
        id_override = _case_by_kind({f"new_{table.noun}": new_id, **ids_by_kind})
        return cell(table.name, coalesce(id_override, table.id))

    seller = col("listing_owner_id")
    borrower = col("loan_owner_id")
    owner_by_kind = {
        "delete_listing": seller,
        "delete_loan": borrower,
        APPLY_SANCTION: borrower,
    }
    email_by_kind = {"new_account": col("email"), "delete_account": col("user_email")}
    needs_counter = {
        t.name: lit(max_ids.get(t.name)) > last_ids[t.name]
        for t in _REFERENCEABLE_TABLES
    }
    counter_by_kind = {
        f"new_{table.noun}": when(needs_counter[table.name], table.name)
        for table in _REFERENCEABLE_TABLES
    }
    return {
        "user": row_key(ACCOUNTS),
        "listing": row_key(LISTINGS, delete_loan=col("loan_listing_id")),
        "offered_listing": cell(LISTINGS.name, "offered_listing_id"),
        "loan": row_key(LOANS),
        "owner": cell(ACCOUNTS.name, _case_by_kind(owner_by_kind)),
        "namesakes": cell("emails", _case_by_kind(email_by_kind)),
        "counter": cell("counters", _case_by_kind(counter_by_kind)),
    }


def _state_updates() -> dict[str, dict[str, dict[str, Column]]]:
    """Return the state deltas and overwrites an accepted request applies, by kind and view."""
    add_row = {"present": lit(1)}
    remove_row = {"present": lit(-1)}
    add_reference = {"holds": lit(1)}
    remove_reference = {"holds": lit(-1)}
    ratings = {name: col(f"listing_{name}") for name in RATING_FIELDS}
    trade_updates = {"user": add_reference, "listing": add_reference}
    return {
        "new_account": {
            "user": add_row | {"email": col("email")},
            "namesakes": add_row,
            "counter": add_row,
        },
        "new_listing": {
            "listing": cells.initial_listing_state(col("new_listing")),
            "user": add_reference | ratings,
            "counter": add_row,
        },
        "new_loan": {
            **trade_updates,
            "loan": cells.initial_loan_state(col("new_loan")),
            "counter": add_row,
        },
        "new_offer": trade_updates,
        "new_purchase": trade_updates,
        "new_barter": {**trade_updates, "offered_listing": add_reference},
        APPLY_SANCTION: {
            "user": add_reference,
            "owner": add_reference,
            "loan": add_reference | {"status": lit(codes.LOAN_DELAYED)},
        },
        UPDATE_LOAN: {
            "loan": {
                "status": when(payload_has_field("status"), col("status")),
                "due_at": when(payload_has_field("due_at"), col("due_at")),
                "returned_at": when(
                    payload_has_field("returned_at"), array("returned_at")
                ),
            }
        },
        "delete_account": {"user": remove_row, "namesakes": remove_row},
        "delete_listing": {
            "listing": remove_row,
            "owner": remove_reference
            | {name: -value for name, value in ratings.items()},
        },
        "delete_loan": {
            "loan": remove_row,
            "owner": remove_reference,
            "listing": remove_reference,
        },
    }


def _case_by_kind(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *[when(col("kind") == kind, value) for kind, value in values.items()]
    )


def _exists(view: str, role: str | None = None) -> Column:
    return expr(
        f"({view}_present > 0 AND {role_flag(role) if role else 'true'}) IS TRUE"
    )
