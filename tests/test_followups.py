"""Tests for target table state after role grants, listing detail inserts and catalog deletes."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from quadmart import Store, open_market
from quadmart.plans.quality.consistency import consistency_conflicts
from quadmart.plans.quality.integrity import orphan_rows
from quadmart.plans.reports import catalog, trade
from quadmart.plans.writes import details, inserts, links, removals, roles
from tests.support import at, append_source_file, request, row, values

# Synthetic test data.
ACCOUNT_FIELDS = {
    "full_name": "Ana",
    "email": "ana@example.test",
    "password_hash": "not-a-real-hash",
}
PRODUCT_FIELDS = {"price": "70000", "item_condition": "NUEVO", "stock": "1"}


def test_seller_workflow_from_registration_to_sale(spark, market_of, target):
    payment = {"amount": "70000", "payment_method": "Giro"}
    source = market_of(
        universities=[row(1)],
        accounts=[row(1)],
        write_requests=[
            request(1, "new_account", ACCOUNT_FIELDS, university_id=1),
            request(
                2, "new_listing", {"item_type": "Producto", "title": "Lamp"}, user_id=2
            ),
            request(3, "new_purchase", payment, user_id=1, listing_id=1),
        ],
        followup_requests=[
            request(
                10, "grant_seller", {"rating": "7.5"}, user_id=1, user_request_id=1
            ),
            request(11, "new_product", PRODUCT_FIELDS, listing_request_id=2),
            request(3, "grant_buyer", {}, user_request_id=1),
        ],
    )

    for _ in range(2):
        grant_outcomes_df = roles.grant_roles(spark, source, target)
        detail_outcomes_df = details.insert_listing_details(spark, source, target)
        inserts.insert_purchases(spark, source, target)

    accounts_df = open_market(spark, target)["accounts"].filter("user_id = 2")
    assert values(grant_outcomes_df, "request_id", "user_id", "reason") == [
        (10, 2, None)
    ]
    assert values(
        accounts_df, "is_seller", "rating", "completed_sales", "is_buyer"
    ) == [(True, Decimal("7.5"), 0, False)]
    assert values(detail_outcomes_df) == [
        (11, "new_product", 1, None, 1, 70_000, None, True)
    ]
    assert values(trade.seller_revenue(spark, target)) == [(2, "Ana", 70_000)]
    assert consistency_conflicts(spark, target).isEmpty()


def test_role_is_granted_once_and_rejected_requests_do_not_block_it(
    spark, market_of, target
):
    admin_fields = {"permission_level": "Soporte", "support_area": "Pagos"}
    grant_requests = [
        request(
            1, "grant_admin", admin_fields | {"permission_level": "soporte"}, user_id=1
        ),
        request(2, "grant_admin", admin_fields, user_id=1),
        request(3, "grant_admin", admin_fields | {"support_area": "Otra"}, user_id=1),
        request(4, "grant_buyer", {}, user_id=1),
        request(5, "grant_buyer", {"search_preferences": {"nested": "7"}}, user_id=1),
        request(6, "grant_buyer", {}, user_id=1, user_request_id=99),
    ]
    source = market_of(accounts=[row(1), row(2)], followup_requests=grant_requests)

    outcomes_df = roles.grant_roles(spark, source, target)

    expected_reasons = [
        "failed_check",
        *["duplicate_role"] * 2,
        "bad_payload",
        "unknown_user",
    ]
    before_df, after_df = (
        open_market(spark, folder)["accounts"] for folder in (source, target)
    )
    admin_columns = ["is_admin", "support_area", "assigned_at"]
    assert values(outcomes_df, "user_id") == [1, 1, 1, 1, 1, None]
    assert (
        values(Store(spark, target).read("followup_quarantine"), "reason")
        == expected_reasons
    )
    unchanged_row = values(before_df, *admin_columns)[1]
    assert values(after_df, *admin_columns) == [
        (True, "Pagos", at("2026-08-30")),
        unchanged_row,
    ]
    assert values(after_df.drop(*admin_columns)) == values(
        before_df.drop(*admin_columns)
    )


def test_deletes_cascade_to_links_and_preserve_audit_events(
    spark, market_of, target, stop_at_commit
):
    source = market_of(
        universities=[row(1, subjects=[{"subject_id": 1}, {"subject_id": 2}]), row(2)],
        accounts=[row(1)],
        listings=[row(1), row(2)],
        products=[
            row(1, category_names=["Año", "ANO", None, "Arte"], subject_ids=[1, 2, 1]),
            row(2, category_names=["año", "Arte"]),
            row(3),
        ],
        purchases=[row(1), row(1), row(2)],
        barters=[row(1)],
        audit_log=[
            row(1, purchase_id=1, barter_id=1),
            row(2, purchase_id=1),
            row(3, purchase_id=2),
        ],
        write_requests=[
            request(20, "link_subject", {"subject_id": "2"}, product_id=2),
            request(21, "link_category", {"category_name": "AÑO"}, product_id=3),
            request(22, "link_subject", {"subject_id": "2"}, product_id=3),
        ],
        followup_requests=[
            request(1, "delete_category", {"category_name": "ano"}),
            request(2, "delete_category", {"category_name": "AÑO"}),
            request(3, "delete_subject", {"subject_id": "1"}),
            request(4, "delete_product", product_id=2),
            request(5, "delete_purchase", purchase_id=1),
            request(6, "delete_barter", barter_id=1),
            request(7, "delete_category", {"category_name": "Arte "}),
            request(8, "delete_subject", {"subject_id": 2}),
        ],
    )
    links.append_links_ignoring_duplicates(spark, source, target)
    with stop_at_commit(3):
        removals.delete_catalog_and_trade(spark, source, target)
    assert open_market(spark, target)["products"].count() == 3

    for _ in range(2):
        outcomes_df = removals.delete_catalog_and_trade(spark, source, target)

    market = open_market(spark, target)
    assert values(outcomes_df, "outcome", "links_removed", "events_cleared") == [
        ("deleted", 3, 0),
        ("repeated", 0, 0),
        ("deleted", 1, 0),
        ("deleted", 3, 0),
        ("deleted", 0, 2),
        ("deleted", 0, 1),
        ("unknown", 0, 0),
        ("bad_payload", 0, 0),
    ]
    assert values(
        market["products"], "product_id", "category_names", "subject_ids"
    ) == [
        (1, [None, "Arte"], [2]),
        (3, None, None),
    ]
    assert values(market["added_links"]) == [(3, 2, None)]
    assert values(market.subjects(), "subject_id") == [2]
    assert values(market["purchases"], "purchase_id") == [2]
    foreign_keys = values(market["audit_log"], "purchase_id", "barter_id")
    assert foreign_keys == [(None, None), (None, None), (2, None)]
    assert market["barters"].isEmpty() and market.last_id("barters") == 1
    assert orphan_rows(spark, target).isEmpty()


def test_adding_links_to_one_product_does_not_grow_arrays(spark, market_of, target):
    source = market_of(products=[row(1, price=30_000, category_names=["Arte"])])
    payloads = enumerate({"category_name": f"N{n}"} for n in range(5_000))
    link_requests = [
        request(n, "link_category", payload, product_id=1) for n, payload in payloads
    ]
    append_source_file(source, "write_requests", link_requests)

    links.append_links_ignoring_duplicates(spark, source, target)

    links_df = open_market(spark, target).product_links()
    assert tuple(links_df.agg(count("*"), F.max(size("category_names"))).first()) == (
        5_001,
        1,
    )
    assert (
        catalog.products_in_category_price_band(spark, target, category="ñ77").count()
        == 1
    )
    assert catalog.numbered_categories(spark, target).count() == 5_001
