"""Edge-case tests for the analytics and data quality reports, with hand-computed expectations."""

from datetime import date
from decimal import Decimal

from quadmart.plans.insights import oversight, revenue
from quadmart.plans.quality import consistency, integrity
from quadmart.plans.reports.reliability import rerated_seller_leaderboard
from tests.support import at, row, values


def january_date(day: int | None) -> str | None:
    return day and f"2026-01-{day:02d}"


def test_offer_conversion_matches_first_purchase_at_or_after_offer(spark, market_of):
    days = [1, 2, 3, 5, None]
    accepted_offers = [
        row(n, offered_at=january_date(day), status="Aceptada")
        for n, day in enumerate(days)
    ]
    sales = [(9, 2, 12), (8, 2, 7), (7, 4, None), (6, None, 1)]
    source = market_of(
        offers=[
            *accepted_offers,
            row(5, offered_at=january_date(1)),
            row(6, status="Aceptada", buyer_id=None),
        ],
        purchases=[
            row(n, purchased_at=january_date(day), amount=amount)
            for n, day, amount in sales
        ],
    )

    assert values(revenue.offer_conversion(spark, source)) == [
        (0, 8, 86_400, -3),
        (1, 8, 0, -3),
        (2, 7, 86_400, None),
        *[(n, None, None, None) for n in (3, 4, 6)],
    ]


def test_sanction_period_bounds_are_inclusive(spark, market_of):
    periods = [(5, 2, 4), (3, 4, None), (2, 4, 5), (1, 3, 1)]
    source = market_of(
        sanctions=[
            row(n, started_at=january_date(start), ended_at=january_date(end))
            for n, start, end in periods
        ],
        purchases=[
            row(day, purchased_at=january_date(day)) for day in (1, 2, 4, 4, 5, 6)
        ],
    )

    result_df = oversight.purchases_under_sanction(spark, source)

    assert values(result_df) == [(2, 1, 1, 5), (4, 1, 3, 5), (5, 1, 2, 2), (6, 1, 1, 3)]


def test_back_to_back_loans_do_not_overlap(spark, market_of):
    periods = [(1, 3), (3, 5), (4, None), (5, 6), (2, 2), (None, 9)]
    loans = [
        row(n, started_at=january_date(start), returned_at=january_date(end))
        for n, (start, end) in enumerate(periods)
    ]

    peaks_df = oversight.peak_concurrent_loans(
        spark, market_of(loans=[*loans, loans[0]])
    )

    assert values(peaks_df) == [(1, 4, 2, at(january_date(4)))]


def test_stock_is_consumed_chronologically_ignoring_duplicates(spark, market_of):
    sales = [
        (1, 1, None),
        (2, 1, 2),
        (3, 1, 2),
        (4, 1, 1),
        (5, 2, 1),
        (5, 2, 1),
        (6, 3, 1),
    ]
    stock_levels = [(1, 1, 2), (2, 1, -5), (3, 2, 1), (4, 3, 0)]
    source = market_of(
        listings=[row(1), row(2), row(3, item_type="Servicio")],
        products=[
            row(n, listing_id=listing, stock=stock)
            for n, listing, stock in stock_levels
        ],
        purchases=[
            row(n, listing_id=listing, purchased_at=january_date(day))
            for n, listing, day in sales
        ],
    )

    assert values(oversight.oversold_purchases(spark, source)) == [
        (1, 1, 4, 2),
        (3, 1, 3, 2),
    ]


def test_rollup_counts_distinct_buyers_at_each_grain(spark, market_of):
    sales = [(1, 1, 10), (1, 1, 4), (2, 1, -3), (2, None, 5), (1, 2, None), (3, 1, 99)]
    source = market_of(
        universities=[row(1), row(2)],
        accounts=[row(1), row(2, university_id=2), row(3, university_id=9)],
        listings=[row(n, seller_id=n) for n in (1, 2, 3)],
        purchases=[
            row(n, listing_id=listing, buyer_id=buyer, amount=amount)
            for n, (listing, buyer, amount) in enumerate(sales)
        ],
    )

    assert values(revenue.university_revenue_rollup(spark, source)) == [
        ("country", "Chile", None, 4, 16, 1, 14),
        ("total", None, None, 4, 16, 1, 14),
        ("university", "Chile", 1, 2, 14, 1, 14),
        ("university", "Chile", 2, 2, 2, 1, 0),
    ]


def test_scorecard_avoids_join_fanout_across_transaction_types(spark, market_of):
    source = market_of(
        accounts=[
            row(1, completed_sales=1),
            row(2, completed_sales=None),
            row(3, is_seller=False),
        ],
        listings=[row(1), row(2, status="activa")],
        purchases=[
            row(1),
            row(1),
            row(2, amount=None, buyer_id=None),
            row(3, amount=-4),
        ],
        offers=[row(1), row(2, listing_id=2)],
        loans=[row(1)],
        barters=[row(1), row(2, wanted_listing_id=9)],
    )

    assert values(revenue.seller_scorecard(spark, source)) == [
        (1, 2, 1, 3, 2, 1, 1, 6, 1, -2),
        (2, 0, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_purchase_counts_once_per_normalized_category(spark, market_of):
    source = market_of(
        products=[
            row(1, category_names=["Año", "ANO", None]),
            row(2, category_names=["año", "ano "]),
        ],
        purchases=[
            row(1, purchased_at="2026-01-31 23:59:59"),
            row(2, purchased_at="2026-03-01", amount=-4),
            row(3, purchased_at=None),
        ],
    )

    assert values(revenue.category_monthly_revenue(spark, source)) == [
        (name, date(2026, month, 1), 1, amount, running_total)
        for name in ("ano", "ano ")
        for month, amount, running_total in ((1, 10, 10), (3, -4, 6))
    ]


def test_rerating_updates_prior_and_ranks(spark, market_of):
    sellers = [(1, 8, 10), (2, 4, 10), (3, None, 10), (4, 6, 9)]
    ratings = [(1, "2.0"), (2, "9.0"), (2, "8.9"), (3, "9.0")]
    source = market_of(
        accounts=[
            row(n, rating=rating, completed_sales=sales) for n, rating, sales in sellers
        ],
        listings=[row(n, seller_id=n) for n in (1, 2, 3)],
        products=[
            row(n, listing_id=seller, rating=r) for n, (seller, r) in enumerate(ratings)
        ],
    )

    assert values(rerated_seller_leaderboard(spark, source)) == [
        (1, 2, 7, Decimal("3.5"), 1, 2, -1),
        (2, 9, 5, 7, 2, 1, 1),
        (3, 9, None, 7, None, 1, None),
    ]


def test_check_constraints_fail_on_false_but_not_on_null(spark, market_of):
    source = market_of(
        universities=[
            row(1, email_domain="a.b@c", subjects=[{"subject_id": 7, "credits": 0}])
        ],
        accounts=[row(1, rating=10), row(2, rating="10.1", is_seller=False)],
        purchases=[row(1, amount=None), row(2, amount=0), row(2, amount=0)],
        loans=[
            row(
                1, started_at=january_date(1), due_at=january_date(1), status="Activo "
            ),
            row(2, started_at=None),
        ],
    )

    assert values(integrity.check_violations(spark, source)) == [
        ("accounts", 2, "rating"),
        ("loans", 1, "started_at"),
        ("loans", 1, "status"),
        ("purchases", 2, "amount"),
        ("subjects", 7, "credits"),
        ("universities", 1, "email_domain"),
    ]


def test_duplicate_keys_compares_normalized_values_and_ignores_nulls(spark, market_of):
    source = market_of(
        accounts=[
            row(1, email="nino@x.test "),
            row(2, email="NIÑO@x.test"),
            row(3, email="nino@x.test"),
        ],
        products=[row(1, subject_ids=[4, 4, None, None]), row(2, subject_ids=[4])],
        offers=[row(5)] * 3,
    )

    assert values(integrity.duplicate_keys(spark, source)) == [
        ("accounts", "email", "nino@x.test", 2, 2),
        ("offers", "offer_id", "5", 5, 3),
        ("products", "subject_ids", "4", 1, 2),
    ]


def test_detects_cross_table_conflicts(spark, market_of):
    source = market_of(
        listings=[row(1, item_type="Servicio"), row(2), row(3, item_type="producto")],
        products=[row(1), row(2, listing_id=2), row(3, listing_id=2)],
        loans=[
            row(1, status="Demorado"),
            *[row(2, status="Demorado", buyer_id=None)] * 2,
            row(3, status="Devuelto"),
            row(4, returned_at=january_date(5)),
        ],
        sanctions=[
            row(1, loan_id=1, user_id=8, started_at=january_date(11)),
            row(2, loan_id=1, started_at=january_date(10)),
        ],
    )

    assert values(consistency.consistency_conflicts(spark, source)) == [
        ("early_sanction", 2, "sanctions", 1),
        ("missing_detail", 1, "listings", 1),
        ("missing_return", 3, "loans", 1),
        ("several_details", 2, "listings", 1),
        ("unclosed_return", 4, "loans", 1),
        ("unsanctioned_delay", 2, "loans", None),
        ("wrong_borrower", 1, "sanctions", 8),
        ("wrong_detail", 1, "listings", 1),
    ]
