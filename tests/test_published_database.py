"""Tests for publishing, reading, querying and deleting from the normalised database."""

from decimal import Decimal

import pytest

from quadmart import Store, open_market
from quadmart.operators.deletes import delete_rows, find_delete_blockers
from quadmart.plans.loading.database import load_database
from quadmart.plans.loading.publish import publish_market
from quadmart.plans.loading.sql import register_database, run_sql
from quadmart.plans.reports import catalog, people, reliability, trade
from quadmart.views import load_view_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    count_file_scans,
    create_df,
    largest_task_share,
    row,
    values,
    write_source_tables,
)

VIEWS = (
    catalog.service_rate_rank,
    trade.platform_running_revenue,
    trade.overdue_loans,
    people.buyer_activity,
    reliability.seller_leaderboard,
)


@pytest.fixture(scope="module")
def session(spark):
    return spark.newSession()


@pytest.fixture(scope="module")
def untidy_database(session, untidy_data, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("database"))
    publish_market(session, untidy_data, target, database="untidy")
    return target


@pytest.fixture(scope="module")
def tiny_database(spark, tmp_path_factory) -> str:
    source = write_source_tables(
        tmp_path_factory.mktemp("source"),
        universities=[row(1, subjects=[{"subject_id": 4}])],
        accounts=[
            row(1, rating=8, completed_sales=10),
            row(2, rating=2, is_admin=True),
        ],
        listings=[row(1, moderator_id=2)],
        products=[
            row(1, category_names=["Óptica", "optica", "Arte"], subject_ids=[4, 4]),
            row(2, category_names=["Óptica"]),
        ],
    )
    target = str(tmp_path_factory.mktemp("database"))
    publish_market(spark, source, target)
    return target


@pytest.mark.parametrize("view", VIEWS)
def test_views_match_reference_sql(session, untidy_database, untidy_data, view):
    assert_matches_sql(session.table(view.__name__), view, untidy_data)
    assert_matches_sql(session.table(f"untidy.{view.__name__}"), view, untidy_data)


@pytest.mark.parametrize(
    ("view", "column"),
    [
        ("platform_running_revenue", "amount"),
        ("service_rate_rank", "hourly_rate"),
        ("seller_leaderboard", "completed_sales"),
    ],
)
def test_view_scans_base_table_twice(session, untidy_database, view, column):
    assert count_file_scans(session.table(f"untidy.{view}"), column) == 2


def test_running_revenue_handles_skew_nulls_and_duplicate_ids(wary_spark):
    purchases_df = wary_spark.range(100_000).selectExpr(
        "if(id % 101 = 0, NULL, (id DIV 2 - 20000) * 500) AS purchase_id",
        """CASE WHEN id % 103 = 0 THEN NULL
                WHEN id % 5 > 0 THEN TIMESTAMP_NTZ '2026-03-08 02:30:00'
                ELSE TIMESTAMP_NTZ '2026-03-06 00:00:00' + id * INTERVAL 5 SECONDS
           END AS purchased_at""",
        "CAST(nullif(id % 107, 0) - 9.5 AS DECIMAL(15, 2)) AS amount",
    )
    global_window_sql = """
        SELECT *, sum(amount) OVER (ORDER BY purchased_at, purchase_id) AS running_revenue
        FROM {purchase} WHERE purchased_at IS NOT NULL
    """

    def query_view():
        return wary_spark.sql(
            load_view_sql("platform_running_revenue"), purchase=purchases_df
        )

    assert_same_rows(
        query_view(), wary_spark.sql(global_window_sql, purchase=purchases_df).dropna()
    )
    assert largest_task_share(wary_spark, query_view) < 0.1


def test_leaderboard_refresh_recomputes_mean_rating(spark, market_of):
    session = spark.newSession()
    source = market_of(accounts=[row(1, rating=8, completed_sales=10)])
    assert values(reliability.seller_leaderboard(session, source), "reliability") == [8]
    append_source_file(source, "accounts", [row(2**40, rating=2, completed_sales=10)])

    session.sql("REFRESH TABLE seller_leaderboard")

    assert values(session.table("seller_leaderboard"), "reliability") == [6.5, 3.5]


def test_catalog_database_reflects_incremental_loads(spark, market_of, tmp_path):
    location = str(tmp_path / "it's here")
    large_id = 2**40
    source = market_of(
        accounts=[row(1, rating=8, completed_sales=10)],
        products=[row(1, category_names=["Óptica"])],
        purchases=[row(large_id)],
    )
    load_database(spark, source, "campus", location)
    assert values(spark.table("campus.seller_leaderboard"), "reliability") == [8]
    append_source_file(
        source,
        "accounts",
        [row(n, rating=2, completed_sales=10) for n in (2, large_id)],
    )
    append_source_file(source, "products", [row(2, category_names=["optica", "Arte"])])
    append_source_file(source, "purchases", [row(large_id), row(1), row(2)])

    for _ in range(2):
        counts = dict(values(load_database(spark, source, "campus", location)))

    leaderboard = values(
        spark.table("campus.seller_leaderboard"), "reliability", "row_position", "gap"
    )
    assert (counts["seller"], counts["purchase"], counts["category_product"]) == (
        3,
        3,
        3,
    )
    assert leaderboard == [(6, 1, 0), (3, 2, -3), (3, 3, 0)]
    assert values(
        spark.table("campus.platform_running_revenue"), "running_revenue"
    ) == [10, 20, 30]
    assert values(spark.table("campus.category")) == [(1, "Óptica"), (2, "Arte")]


def test_republish_updates_catalog_table_locations(spark, market_of, target):
    for seller_count in (1, 2):
        source = market_of(
            accounts=[row(n, completed_sales=10) for n in range(seller_count)]
        )
        publish_market(spark, source, target, database="moving")

        assert spark.table("moving.seller_leaderboard").count() == seller_count


@pytest.mark.parametrize(
    "report", [catalog.subject_moderators, catalog.products_in_category_price_band]
)
def test_reports_read_published_database(session, untidy_database, untidy_data, report):
    assert_matches_sql(report(session, untidy_database), report, untidy_data)


def test_interrupted_publish_preserves_previous_version(
    spark, tiny_database, empty_data, stop_at_commit
):
    original_store = Store(spark, tiny_database)

    with stop_at_commit(original_store.version + 1):
        publish_market(spark, empty_data, tiny_database)

    assert Store(spark, tiny_database).tables == original_store.tables


def test_categories_use_most_frequent_spelling(spark, tiny_database):
    market = open_market(spark, tiny_database)

    assert values(market["category"]) == [(1, "Arte"), (2, "Óptica")]
    assert values(market["category_product"]) == [(1, 1), (2, 1), (2, 2)]


def test_run_sql_resolves_tables_views_and_functions(spark, tiny_database):
    query = """
        SELECT seller_reliability(seller_id), seller_reliability(99),
               product_sale_score(product_id), mean_or_zero(8.5, 2), mean_or_zero(0, 0)
        FROM product JOIN listing USING (listing_id) JOIN seller_leaderboard USING (seller_id)
    """

    rows = run_sql(spark, tiny_database, query).collect()

    assert list(map(tuple, rows)) == [(6.5, 5, 6.5, Decimal("4.3"), 0)] * 2


def test_register_database_rejects_unpublished_source(spark, empty_data):
    with pytest.raises(ValueError, match="not a published database"):
        register_database(spark, empty_data)


def test_deletes_apply_foreign_key_actions_across_tables(spark, tiny_database):
    market = open_market(spark, tiny_database)
    id_1_df, id_2_df = (create_df(spark, [(n,)], "id long") for n in (1, 2))

    assert values(find_delete_blockers(market, "account", id_1_df.union(id_2_df))) == [
        (1, "listing", "seller_id", 1)
    ]
    assert values(
        find_delete_blockers(market, "university", id_1_df), "child_table"
    ) == [
        "account",
        "subject",
    ]
    assert find_delete_blockers(market, "category", id_1_df).isEmpty()

    without_admin = delete_rows(market, {"account": id_2_df, "category": id_2_df})
    assert values(without_admin["listing"], "moderator_id") == [None]
    assert values(without_admin["category_product"]) == [(1, 1)]
    assert (without_admin["admin"].count(), without_admin["seller"].count()) == (0, 1)
    assert all(
        df.isEmpty() for df in delete_rows(market, {"listing": id_1_df}).values()
    )
