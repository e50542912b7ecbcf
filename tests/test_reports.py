"""Tests for reports against hand-computed expected results."""

from decimal import Decimal

import pytest

from quadmart import Store
from quadmart.market import Market, CachedMarket
from quadmart.operators import joins
from quadmart.plans.reports import catalog, people, reliability, trade
from quadmart.plans.reports.suite import run_report_suite
from quadmart.plans.reports.tuned import tuned_seller_reports
from quadmart.runtime.scratch import Scratch
from tests.support import at, largest_task_share, row, values


def to_decimals(*strings: str) -> list[Decimal]:
    return list(map(Decimal, strings))


def test_scores_and_leaderboard(spark, market_of):
    sellers = [(1, 8, 10), (2, 2, 30), (3, 5, 0), (4, 8, 10), (5, 2, 9)]
    source = market_of(
        accounts=[row(n, rating=r, completed_sales=s) for n, r, s in sellers]
    )

    scores = values(reliability.seller_reliability(spark, source), "score")
    leaderboard_df = reliability.seller_leaderboard(spark, source)

    assert scores == to_decimals("6.5", "2.75", "5", "6.5", "3.5789")
    assert [
        (r.seller_id, r.reliability_rank, r.row_position, r.gap)
        for r in leaderboard_df.collect()
    ] == [
        (1, 1, 1, 0),
        (4, 1, 2, 0),
        (2, 2, 3, Decimal("-3.75")),
    ]
    assert spark.table("seller_leaderboard").count() == 3


@pytest.mark.parametrize(
    ("ratings", "sigma", "flagged"),
    [
        (
            [0, 10, *[5] * 8],
            1.118034,
            [reliability.HIGH_OUTLIER_LABEL, reliability.LOW_OUTLIER_LABEL],
        ),
        ([0.1, 0.1, 0.1, 0.1, 0.7], 0.12, []),
    ],
)
def test_only_scores_beyond_threshold_are_outliers(
    spark, market_of, ratings, sigma, flagged
):
    source = market_of(
        accounts=[
            row(n, rating=rating, completed_sales=10)
            for n, rating in enumerate(ratings)
        ],
        listings=[row(n, seller_id=n) for n in range(len(ratings))],
        products=[row(n, listing_id=n) for n in range(len(ratings))],
    )

    rows = reliability.product_score_outliers(spark, source).collect()

    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert {r.sigma for r in rows} == {sigma}
    assert [
        r.diagnosis for r in rows if r.diagnosis != reliability.NORMAL_LABEL
    ] == flagged


def test_tied_timestamps_share_running_total_only_in_buyer_report(spark, market_of):
    later_purchase = row(3, amount=5, purchased_at="2026-02-01")
    source = market_of(
        purchases=[later_purchase, row(2, amount=20), row(1, amount=10), later_purchase]
    )

    assert values(trade.buyer_running_spend(spark, source), "running_spend") == [
        30,
        30,
        35,
    ]
    assert values(trade.platform_running_revenue(spark, source), "running_revenue") == [
        10,
        30,
        35,
    ]


def test_thresholds_are_exclusive_and_top_spenders_include_ties(spark, market_of):
    source = market_of(
        accounts=[row(1), row(2)],
        listings=[row(1), row(2, seller_id=2)],
        purchases=[
            row(1, amount=50_000),
            row(2, amount=50_000, listing_id=2, buyer_id=2),
            row(3, amount="0.01", listing_id=2, buyer_id=3),
        ],
        loans=[row(1), row(2), row(2), *[row(n, buyer_id=2) for n in (3, 4, 5)]],
    )

    assert values(trade.seller_revenue(spark, source), "seller_id") == [2]
    assert values(
        trade.frequent_borrowers(spark, source), "buyer_id", "loan_count"
    ) == [(2, 3)]
    assert values(trade.top_spenders(spark, source), "buyer_id") == [1, 2]


def test_days_late_counts_calendar_days(spark, market_of):
    due_dates = ["2026-05-01 23:59:00", "2026-05-02 00:00:00", "2026-05-02 00:01:00"]
    source = market_of(
        accounts=[row(1)],
        listings=[row(1)],
        loans=[row(n, due_at=due_at) for n, due_at in enumerate(due_dates)],
    )

    overdue_df = trade.overdue_loans(spark, source, as_of=at("2026-05-02 00:01:00"))

    assert values(overdue_df, "days_late", "late_rank") == [(1, 1), (0, 2)]


def test_subject_coverage_counts_distinct_subjects(spark, market_of):
    source = market_of(
        universities=[
            row(1, subjects=[{"subject_id": 1}]),
            row(2, subjects=[{"subject_id": 2}, None]),
        ],
        listings=[row(1), row(2, seller_id=2)],
        products=[
            row(1, subject_ids=[1]),
            row(2, subject_ids=[2]),
            row(3, listing_id=2, subject_ids=[1, 1, 99, None]),
        ],
    )

    assert values(catalog.sellers_covering_all_subjects(spark, source)) == [1]


@pytest.mark.parametrize(
    ("report", "pushed", "columns"),
    [
        (
            people.sellers_without_active_listing,
            "EqualTo(status,Activa)",
            "seller_id:bigint,status:string",
        ),
        (
            trade.seller_revenue,
            "IsNotNull(listing_id)",
            "listing_id:bigint,seller_id:bigint",
        ),
        (
            trade.payment_method_volume,
            "GreaterThanOrEqual(purchased_at,",
            "purchase_id:bigint,amount:",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys, report, pushed, columns
):
    report(spark, small_data).explain("formatted")

    plan = capsys.readouterr().out
    assert pushed in plan
    assert f"ReadSchema: struct<{columns}" in plan


def test_subject_top_products_applies_window_limit_before_shuffle(
    spark, small_data, capsys
):
    reliability.subject_top_products(spark, small_data).explain()

    assert "row_number(), 5, Partial" in capsys.readouterr().out


def test_skew_join_with_shared_sample_balances_hot_and_null_keys_with_duplicates(
    wary_spark,
):
    listings_df = wary_spark.range(60_000).selectExpr(
        "id DIV 2 AS listing_id",
        "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS seller_id",
    )
    sellers_df = wary_spark.range(1_000).selectExpr("id AS seller_id", "id AS known")
    with Scratch(wary_spark) as scratch:
        market = CachedMarket(Market({"listings": listings_df}), scratch)
        sample = market.sample("listings")

        def join_sellers():
            return joins.skew_join(
                listings_df, sellers_df, "seller_id", "left", sample_from=sample
            )

        assert largest_task_share(wary_spark, join_sellers) < 0.1
        assert (join_sellers().count(), join_sellers().dropna().count()) == (
            60_000,
            48_000,
        )
        assert market.sample("listings").salting("seller_id") is sample.salting(
            "seller_id"
        )


def test_tuned_table_files_are_sorted_by_lookup_key(spark, small_data, target):
    tuned_seller_reports(spark, small_data, target)

    for name, sort_cols in (
        ("purchases", ["listing_id"]),
        ("listings", ["seller_id", "status"]),
    ):
        for file in Store(spark, target).read(name).inputFiles():
            keys = spark.read.parquet(file).select(*sort_cols).dropna().collect()
            assert keys == sorted(keys)
