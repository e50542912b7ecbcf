"""Test that range-partitioned window operators match native windows and avoid task skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, last, rank

from quadmart.operators import ordered
from quadmart.operators.ordered import with_running_aggregates, rank_low_cardinality
from quadmart.runtime.session import session_settings
from tests.support import assert_same_rows, largest_task_share


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: half in one group, a third with one value, nulls in all non-ID columns."""
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS team",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN pmod(hash(id), 400) END AS value",
        "decimal(if(id % 5 = 0, NULL, pmod(hash(id, 1), 100) - 50)) AS amount",
    )


@pytest.mark.parametrize("tasks", ["1", "50"])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_aggregates_with_ties_match_native_window(spark, rows, by, tasks):
    window = Window.partitionBy(*by).orderBy("value")
    native_exprs = {
        "a": rank(),
        "b": dense_rank(),
        "c": F.sum("amount"),
        "d": F.min("amount"),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        result_df = with_running_aggregates(
            rows,
            ["value"],
            by=by,
            a=ordered.rank(),
            b=ordered.dense_rank(),
            c=ordered.total("amount"),
            d=ordered.running_min("amount"),
        )

    expected_df = rows.withColumns(
        {name: expr.over(window) for name, expr in native_exprs.items()}
    )
    assert_same_rows(result_df, expected_df.to(result_df.schema.toNullable()))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_aggregates_over_preceding_rows_match_native_window(rows, by):
    order_cols = [-col("value"), "id"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    native_exprs = {
        "a": F.sum("amount").over(preceding_window),
        "b": last("amount", True).over(preceding_window),
    }

    result_df = with_running_aggregates(
        rows,
        order_cols,
        by=by,
        a=ordered.exclusive_running_sum("amount"),
        b=ordered.previous_non_null("amount"),
    )

    assert_same_rows(
        result_df, rows.withColumns(native_exprs).to(result_df.schema.toNullable())
    )


@pytest.mark.parametrize("sampled", ["false", "team = '8'", "value IS NULL"])
def test_biased_sample_does_not_affect_results(rows, sampled):
    result_df = with_running_aggregates(
        rows, ["value"], by=["team"], sample_from=rows.filter(sampled), n=ordered.rank()
    )

    native_rank = rank().over(Window.partitionBy("team").orderBy("value")).cast("long")
    assert_same_rows(result_df, rows.withColumn("n", native_rank))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_hot_groups_and_values_do_not_cause_task_skew(spark, rows, by):
    max_task_share = largest_task_share(
        spark, lambda: with_running_aggregates(rows, ["value"], by=by, n=ordered.rank())
    )

    assert max_task_share < 0.12


@pytest.mark.parametrize("dense", [False, True])
def test_rank_low_cardinality_matches_native_window(rows, dense):
    non_null_df = rows.dropna(subset="value")
    native_rank = (dense_rank() if dense else rank()).over(
        Window.orderBy(desc("value"))
    )

    ranked_df = rank_low_cardinality(non_null_df, "value", "n", dense=dense)

    assert_same_rows(ranked_df, non_null_df.withColumn("n", native_rank.cast("long")))
