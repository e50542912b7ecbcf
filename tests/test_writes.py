"""Tests for write job output, including reruns, interrupted commits and incremental loads."""

import hashlib
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import ByteType

from quadmart import Store, open_market
from quadmart.model.rules import Field
from quadmart.plans.quality.integrity import orphan_rows
from quadmart.plans.quality.payloads import (
    defaulted_payload_fields,
    unfit_payload_fields,
)
from quadmart.plans.writes import audit, deletes, inserts, links, sanctions, updates
from quadmart.plans.writes.requests import QUARANTINE_TABLE
from tests.support import at, append_source_file, request, row, values

LISTING_FIELDS = {"item_type": "Producto", "title": "Lamp"}
PAYMENT_FIELDS = {"amount": "1234.5", "payment_method": "Giro"}
BASE_TABLES = {
    "universities": [row(1)],
    "accounts": [row(1, is_admin=True)],
    "listings": [row(1)],
}


def fingerprint(directory: str) -> dict:
    files = (file for file in Path(directory).rglob("*") if file.is_file())
    return {file: hashlib.sha256(file.read_bytes()).digest() for file in files}


def test_purchase_and_audit_inserts_are_atomic_and_idempotent(
    spark, market_of, target, stop_at_commit
):
    valid = request(1, "new_purchase", PAYMENT_FIELDS, user_id=1, listing_id=1)
    requests = [
        valid,
        valid,
        request(2, "new_purchase", PAYMENT_FIELDS, user_id=9, listing_id=1),
    ]
    existing_tables = {
        "products": [row(1)],
        "purchases": [row(40)],
        "audit_log": [row(7)],
    }
    source = market_of(**BASE_TABLES, **existing_tables, write_requests=requests)
    source_checksums = fingerprint(source)

    with stop_at_commit(2):
        inserts.insert_purchases(spark, source, target)
    after_failure = open_market(spark, target)
    assert (after_failure["purchases"].count(), after_failure["audit_log"].count()) == (
        1,
        1,
    )

    inserts.insert_purchases(spark, source, target)
    assert fingerprint(source) == source_checksums
    append_source_file(source, "write_requests", [valid, {**valid, "id": 3}])
    outcomes_df = inserts.insert_purchases(spark, source, target)

    market = open_market(spark, target)
    assert values(outcomes_df, "reason", "purchase_id") == [
        (None, 41),
        ("unknown_buyer", None),
        (None, 42),
    ]
    assert values(market["purchases"], "purchase_id") == [40, 41, 42]
    assert values(market["audit_log"], "audit_id", "purchase_id") == [
        (7, None),
        (8, 41),
        (9, 42),
    ]
    assert values(market["audit_log"], "event_type", "detail", "actor")[1] == (
        "NUEVA_COMPRA",
        "El comprador ID 1 realizó una compra en la publicación ID 1"
        " por un monto de $1234.50 con el método de pago: Giro",
        "app",
    )
    quarantined = values(
        Store(spark, target).read(QUARANTINE_TABLE), "payload", "reason"
    )
    assert quarantined == [(requests[2]["payload"], "unknown_buyer")]


def test_new_accounts_have_no_roles(spark, market_of, target):
    # Synthetic test data.
    user = {
        "full_name": "Ana",
        "email": "ana@example.test",
        "password_hash": "not-a-real-hash",
    }
    source = market_of(
        **BASE_TABLES, write_requests=[request(1, "new_account", user, university_id=1)]
    )

    inserts.register_accounts(spark, source, target)

    inserted = (
        open_market(spark, target)["accounts"].filter("user_id = 2").first().asDict()
    )
    assert {name: value for name, value in inserted.items() if value is not None} == {
        "user_id": 2,
        "university_id": 1,
        **user,
        "registered_at": at("2026-08-30"),
        **dict.fromkeys(["is_admin", "is_seller", "is_buyer"], False),
    }


def test_jobs_for_different_request_kinds_share_one_working_copy(
    spark, market_of, target
):
    foreign_keys = {"user_id": 1, "listing_id": 2}
    source = market_of(
        **BASE_TABLES,
        write_requests=[
            request(1, "new_listing", LISTING_FIELDS, user_id=1),
            request(2, "new_loan", {"due_at": "2026-09-09 09:05:59"}, **foreign_keys),
            request(3, "new_barter", {}, offered_listing_id=1, **foreign_keys),
            request(4, "new_offer", {"amount": "5"}, **foreign_keys),
            request(5, "new_offer", {"amount": "6"}, batch_id=6, **foreign_keys),
            request(6, "new_offer", {"amount": "0"}, **foreign_keys),
        ],
    )

    inserts.insert_listings(spark, source, target)
    for job in (
        inserts.insert_loans,
        inserts.insert_barters,
        inserts.insert_offers_strict,
    ):
        job(spark, source, target)

    market = open_market(spark, target)
    assert values(market["offers"], "listing_id", "amount") == [(2, 5)]
    assert values(
        market["audit_log"], "audit_id", "event_type", "loan_id", "barter_id"
    ) == [
        (1, "NUEVO_PRESTAMO", 1, None),
        (2, "NUEVO_TRUEQUE", None, 1),
    ]
    quarantine_df = Store(spark, target).read(QUARANTINE_TABLE)
    assert values(quarantine_df, "reason") == ["batch_refused", "failed_check"]


def test_sanction_jobs_insert_sanctions_and_update_loan_status(
    spark, market_of, target
):
    requests = [
        request(n, "apply_sanction", {"motive": "late"}, user_id=1, loan_id=1)
        for n in (1, 2)
    ]
    loans = [row(1, returned_at="2026-02-01", status="Devuelto"), row(2), row(2)]
    source = market_of(**BASE_TABLES, loans=loans, write_requests=requests)

    for _ in range(2):
        sanctions.apply_sanctions(spark, source, target)
    assert values(open_market(spark, target)["loans"], "status") == [
        "Demorado",
        "Activo",
    ]
    run_counts = [
        sanctions.sanction_overdue_loans(spark, source, target).count()
        for _ in range(2)
    ]

    market = open_market(spark, target)
    assert run_counts == [1, 0]
    assert values(market["loans"], "status") == ["Demorado", "Demorado"]
    assert values(
        market["sanctions"].dropna(subset="motive"),
        "sanction_id",
        "loan_id",
        "ended_at",
    ) == [
        (1, 1, None),
        (2, 1, None),
        (3, 2, None),
    ]


def test_only_requested_ratings_in_range_are_stored(spark, market_of, target):
    ratings = [(1, "4.0"), (1, "4.5"), (1, None), (2, "55.0"), (4, "9.0")]
    source = market_of(
        accounts=map(row, [1, 2, 3, 4]),
        listings=[row(n, seller_id=n) for n in (1, 2, 4)],
        products=[
            row(n, listing_id=seller, rating=r) for n, (seller, r) in enumerate(ratings)
        ],
        write_requests=[request(n, "rate_seller", user_id=n) for n in (1, 2, 3)],
    )

    for _ in range(2):
        updates.recompute_seller_ratings(spark, source, target)

    before_df, after_df = (
        open_market(spark, path)["accounts"] for path in (source, target)
    )
    assert values(after_df, "rating") == [Decimal("4.3"), 5, 0, 5]
    assert values(after_df.drop("rating")) == values(before_df.drop("rating"))


def test_sync_sales_counters_is_idempotent(spark, market_of, target):
    source = market_of(**BASE_TABLES, purchases=[row(1), row(1), row(2)])

    corrections = [
        values(updates.sync_sales_counters(spark, source, target)) for _ in range(2)
    ]

    assert corrections == [[(1, 0, 2, None)], []]
    assert values(open_market(spark, target)["accounts"], "completed_sales") == [2]


def test_counter_overflow_is_reported_and_not_stored(
    spark, market_of, target, monkeypatch
):
    # Use a one-byte counter, since overflowing the real type would take billions of purchases.
    monkeypatch.setattr(updates, "ACCOUNTS", {"completed_sales": Field("", ByteType())})
    source = market_of(**BASE_TABLES, purchases=map(row, range(128)))

    assert values(updates.sync_sales_counters(spark, source, target)) == [
        (1, 0, 128, "too_large")
    ]
    assert values(open_market(spark, target)["accounts"], "completed_sales") == [0]


def test_late_arriving_update_does_not_overwrite_newer_values(spark, market_of, target):
    newer = request(2, "update_loan", {"status": "Devuelto"}, loan_id=1)
    payload = {"status": "Demorado", "returned_at": None}
    older = request(1, "update_loan", payload, loan_id=1, received_at="2026-08-01")
    invalid = [
        request(3, "update_loan", {}, loan_id=9),
        request(4, "update_loan", loan_id=1),
    ]
    source = market_of(
        loans=[row(1, returned_at="2026-02-01")], write_requests=[newer, *invalid]
    )
    updates.update_loans_by_key(spark, source, target)
    append_source_file(source, "write_requests", [older])

    loans_df = updates.update_loans_by_key(spark, source, target)

    assert values(loans_df) == [(1, "Devuelto", at("2026-01-10"), None, "updated")]
    assert values(Store(spark, target).read(QUARANTINE_TABLE), "reason") == [
        "unknown_loan",
        "bad_payload",
    ]


def test_append_links_skips_duplicates_and_preserves_existing_links(
    spark, market_of, target
):
    names = ["ANO", "Nueva", "nuéva"]
    requests = [
        request(n, "link_category", {"category_name": v}, product_id=1)
        for n, v in enumerate(names)
    ]
    requests.append(request(5, "link_subject", {"subject_id": "3"}, product_id=1))
    source = market_of(
        universities=[row(1, subjects=[{"subject_id": 3}])],
        products=[row(1, category_names=["Año", None, "Año"]), row(2)],
        write_requests=requests,
    )
    links.append_links_ignoring_duplicates(spark, source, target)
    append_source_file(
        source, "write_requests", [{**req, "id": req["id"] + 10} for req in requests]
    )

    outcomes_df = links.append_links_ignoring_duplicates(spark, source, target)

    first_run = ["already_stored", "added", "repeated", "added"]
    assert values(outcomes_df, "outcome") == first_run + ["already_stored"] * 4
    market = open_market(spark, target)
    assert values(market["products"]) == values(open_market(spark, source)["products"])
    assert values(market.category_links()) == [(1, "Año"), (1, "Nueva")]
    assert values(market.subject_links("price")) == [(1, 3, 10)]


@pytest.fixture
def deletable(market_of) -> str:
    return market_of(
        universities=[row(1)],
        accounts=[row(1), row(2, is_admin=True)],
        listings=[row(1, moderator_id=2), row(2)],
        products=[row(1), row(2, listing_id=2)],
        services=[row(1, listing_id=2)],
        loans=[row(1)],
        audit_log=[row(1, loan_id=1, admin_id=2)],
        write_requests=[
            *[
                request(n, "delete_account", user_id=user)
                for n, user in enumerate([1, 2, None])
            ],
            request(4, "delete_listing", listing_id=2),
            request(5, "delete_loan", loan_id=1),
            request(6, "new_listing", LISTING_FIELDS, user_id=1),
        ],
    )


def test_delete_cascade_leaves_no_orphans_and_ids_are_not_reused(
    spark, deletable, target, tmp_path
):
    deletes.delete_cascade(spark, deletable, target)

    market = open_market(spark, target)
    counts = {
        name: market[name].count()
        for name in ("accounts", "products", "services", "loans")
    }
    assert counts == {"accounts": 1, "products": 1, "services": 0, "loans": 0}
    assert values(market["listings"], "listing_id", "moderator_id") == [(1, None)]
    assert orphan_rows(spark, target).isEmpty()
    assert values(Store(spark, target).read(QUARANTINE_TABLE), "reason") == [
        "blocked",
        "unknown",
    ]
    assert values(
        inserts.insert_listings(spark, target, tmp_path / "next"), "listing_id"
    ) == [3]


def test_delete_set_null_preserves_listings_and_audit_events(spark, deletable, target):
    deletes.delete_set_null(spark, deletable, target)

    market = open_market(spark, target)
    assert values(market["listings"], "listing_id", "moderator_id") == [
        (1, None),
        (2, None),
    ]
    assert values(market["audit_log"], "loan_id", "admin_id", "detail") == [
        (None, None, "noted")
    ]
    assert (values(market["accounts"], "user_id"), market["loans"].count()) == ([1], 0)


def test_audit_backfill_is_idempotent_and_quarantines_incomplete_trades(
    spark, market_of, target
):
    source = market_of(
        purchases=[row(1), row(2), row(3, amount=None)],
        loans=[row(1)],
        barters=[row(1)],
        audit_log=[row(5, purchase_id=1)],
    )

    run_counts = [
        audit.backfill_audit(spark, source, target, actor="night").count()
        for _ in range(2)
    ]

    backfilled_df = open_market(spark, target)["audit_log"].filter("actor = 'night'")
    assert run_counts == [3, 0]
    assert values(backfilled_df, "audit_id", "purchase_id", "loan_id", "barter_id") == [
        (6, 2, None, None),
        (7, None, 1, None),
        (8, None, None, 1),
    ]
    assert values(Store(spark, target).read(audit.UNDESCRIBED_TRADE_TABLE)) == [
        ("NUEVA_COMPRA", 3)
    ]


def test_defaults_apply_only_to_missing_payload_fields(spark, market_of):
    source = market_of(
        write_requests=[
            request(1, "new_listing", LISTING_FIELDS),
            request(1, "new_listing", LISTING_FIELDS),
            request(
                2,
                "new_listing",
                {"title": "é" * 151, "status": None, "description": None},
            ),
            request(3, "update_loan", {"due_at": "soon"}),
            request(4, "link_subject"),
        ]
    )

    assert values(
        defaulted_payload_fields(spark, source), "request_id", "field", "value"
    ) == [
        (1, "listed_at", "2026-08-30 00:00:00"),
        (1, "status", "Activa"),
    ]
    assert values(unfit_payload_fields(spark, source), "request_id", "field") == [
        (2, "item_type"),
        (2, "status"),
        (2, "title"),
        (3, "due_at"),
        (4, "payload"),
    ]
