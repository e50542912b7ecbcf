import pytest
from pyspark.sql.functions import col, lit, nullif

from quadmart.operators.joins import Salting, flag_key_exists, find_hot_keys, skew_join
from quadmart.operators.keys import (
    append_ignoring_duplicates,
    assign_sequential_ids,
    update_by_key,
)
from quadmart.runtime.scratch import Scratch
from quadmart.runtime.session import session_settings
from tests.support import assert_same_rows, create_df, largest_task_share, values


def create_skewed_join_inputs(spark):
    """Return skewed child rows (1/3 share one key, 1/6 have null keys) and aggregated parents."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 900 END AS key"
    child_df = spark.range(12_000, numPartitions=3).selectExpr("id", key_expr)
    return child_df, spark.range(1200).groupBy((col("id") % 600).alias("key")).count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(wary_spark, how):
    child_df, parent_df = create_skewed_join_inputs(wary_spark)
    duplicated_df = parent_df.union(parent_df.filter("key < 10"))

    assert_same_rows(
        skew_join(child_df, duplicated_df, "key", how),
        child_df.join(duplicated_df, "key", how),
    )


def test_skew_join_distributes_hot_and_null_keys_across_tasks(wary_spark):
    child_df, parent_df = create_skewed_join_inputs(wary_spark)

    assert find_hot_keys(child_df, "key") == {7: pytest.approx(8 / 3, rel=0.2)}
    assert (
        largest_task_share(wary_spark, lambda: child_df.join(parent_df, "key", "left"))
        > 0.33
    )
    assert (
        largest_task_share(
            wary_spark, lambda: skew_join(child_df, parent_df, "key", "left")
        )
        < 0.12
    )


def test_salting_bounds_replication_with_many_hot_keys(spark):
    child_df = spark.range(100_000).selectExpr("id", "id % 150 AS key")

    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        replicated_df = Salting(child_df, "key").copy(spark.range(150).toDF("key"))

    assert 150 < replicated_df.count() <= 8 * 200


def test_small_batch_prefilters_large_table_with_semi_join(spark):
    batch_df = create_df(spark, [(1, 5), (2, None), (3, -1)], "id long, key long")
    large_df = spark.range(3_000_000).selectExpr("id AS key", "id * 2 AS double")

    joined_df = skew_join(batch_df, large_df, "key", "left")

    assert sorted(values(joined_df, "id", "double")) == [(1, 10), (2, None), (3, None)]
    assert (
        "LeftSemi, BuildRight"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_skew_join_rejects_join_types_that_would_duplicate_parent_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(*create_skewed_join_inputs(spark), "key", "full")


def test_assigns_sequential_ids_to_matching_rows_only(spark):
    df = spark.range(1000).repartition(5)

    keyed_df = assign_sequential_ids(
        df, "key", [-col("id")], after=2**40, only=col("id") % 2 == 0
    )

    assert values(keyed_df, "key") == [
        None if n % 2 else 2**40 + 500 - n // 2 for n in range(1000)
    ]


def test_update_writes_nulls_and_ignores_unknown_keys(spark):
    existing_df = create_df(
        spark, [(1, "a", 1), (2, "b", 2)], "key long, text string, other long"
    )
    updates_df = create_df(spark, [(1, None), (3, "c")], "key long, text string")

    assert values(update_by_key(existing_df, updates_df, "key")) == [
        (1, None, 1),
        (2, "b", 2),
    ]


def test_append_preserves_existing_rows_and_ignores_duplicates(spark):
    schema = "a long, b long, text string"
    existing_df = create_df(spark, [(1, 1, "stored")], schema)
    batch_df = create_df(
        spark, [(1, 1, "new"), (1, 2, "y"), (1, 2, "x"), (1, 2, "x")], schema
    )

    merged_df = append_ignoring_duplicates(existing_df, batch_df, ["a", "b"])

    assert values(merged_df) == [(1, 1, "stored"), (1, 2, "x")]
    assert_same_rows(
        append_ignoring_duplicates(merged_df, batch_df, ["a", "b"]), merged_df
    )


def test_flag_key_exists_avoids_shuffle_when_few_keys_are_unmatched(spark, capsys):
    small_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with Scratch(spark) as scratch, session_settings(spark, small_broadcast_conf):
        df = spark.range(5_003).withColumn("parent", nullif("id", lit(7)))
        flagged_df = flag_key_exists(
            df, "parent", spark.range(5_000), "known", scratch=scratch
        )
        flagged_df.explain()

        assert "hashpartitioning" not in capsys.readouterr().out
        assert values(flagged_df.filter("NOT known"), "id") == [7, 5_000, 5_001, 5_002]
        assert flagged_df.filter("known").count() == 4_999
