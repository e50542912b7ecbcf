"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from quadmart import Store
from quadmart.plans.insights.estimates import (
    approx_amount_quantiles,
    approx_seller_reach,
)
from quadmart.plans.quality.statistics import approx_table_statistics
from tests.support import run_duckdb_query, tuples, values


@pytest.fixture(params=["large_data", "untidy_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    exact_sql = """
        SELECT payment_method, list(amount ORDER BY amount)
        FROM (SELECT DISTINCT * FROM purchases WHERE amount IS NOT NULL) GROUP BY ALL
    """
    amounts = dict(tuples(run_duckdb_query(data, exact_sql)))

    actual = values(approx_amount_quantiles(spark, data))

    assert {method: count for method, count, *_ in actual} == {
        m: len(a) for m, a in amounts.items()
    }
    for method, count, *quantiles in actual:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[method], amount)
            upper_rank = bisect_right(amounts[method], amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.001) * count + 1
                and upper_rank >= (probability - 0.001) * count - 1
            )


def test_seller_reach_approximates_distinct_buyer_counts(spark, data):
    exact_sql = """
        WITH sales AS (
            SELECT DISTINCT seller_id, buyer_id, date_trunc('month', purchased_at)::DATE AS month
            FROM purchases JOIN listings USING (listing_id)
            WHERE buyer_id IS NOT NULL AND purchased_at IS NOT NULL
        ),
        marked AS (
            SELECT *, month = min(month) OVER (PARTITION BY seller_id, buyer_id) AS new FROM sales
        )
        SELECT seller_id, month, count(*),
               (sum(count_if(new)) OVER (PARTITION BY seller_id ORDER BY month))::BIGINT
        FROM marked GROUP BY seller_id, month ORDER BY ALL
    """
    expected = tuples(run_duckdb_query(data, exact_sql))

    actual = values(approx_seller_reach(spark, data))

    assert [estimate[:2] for estimate in actual] == [exact[:2] for exact in expected]
    for estimate, exact in zip(actual, expected):
        assert all(
            abs(approx - count) <= max(1, 0.05 * count)
            for approx, count in zip(estimate[2:], exact[2:])
        )


def test_table_statistics_have_exact_counts_and_approximate_cardinalities(
    spark, data, target
):
    Store(spark, target).save("approx_table_statistics", spark.range(3))

    actual = values(approx_table_statistics(spark, data, target))

    exact_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column})"
        f" FROM {table}"
        for table, column, *_ in actual
    )
    assert len(actual) == 83
    for estimate, exact in zip(
        actual, sorted(tuples(run_duckdb_query(data, exact_sql)))
    ):
        assert estimate[:4] == exact[:4]
        assert abs(estimate[4] - exact[4]) <= max(2, 0.05 * exact[4])
