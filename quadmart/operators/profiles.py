"""Column profiling with a single scan per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quadmart.operators.frames import union_all

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def profile_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every ID column."""
    key_columns = [
        (name, c)
        for name, df in tables.items()
        for c in df.columns
        if c.endswith("_id")
    ]
    unpivoted_df = union_all(
        _unpivot_keys(
            df,
            {
                column: i
                for i, (table, column) in enumerate(key_columns)
                if table == name
            },
        )
        for name, df in tables.items()
    )
    table_name, column_name = (
        lit(list(names))[col("key")] for names in zip(*key_columns)
    )
    count = col("count")
    is_not_null = col("value").isNotNull()
    return (
        unpivoted_df.groupBy("key", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(table_name.alias("table_name"), column_name.alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~is_not_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
        )
    )


def estimate_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts for non-array columns.

    Only fixed-size sketches are shuffled.
    """
    return union_all(_estimate_table_stats(name, df) for name, df in tables.items())


def _unpivot_keys(df: DataFrame, key_indexes: Mapping[str, int]) -> DataFrame:
    """Unpivot ID columns to one row per value, adding a zero-weight null so empty tables appear.

    Each value is tagged with its column's index in ``key_indexes``, which is much smaller than
    the table and column names.
    """
    weighted_dfs = [
        df.select(*key_indexes, lit(1).alias("count")),
        df.sparkSession.range(1, numPartitions=1).select(lit(0).alias("count")),
    ]
    entries = [
        struct(lit(i).alias("key"), col(c).alias("value"))
        for c, i in key_indexes.items()
    ]
    return union_all(weighted_dfs).select("count", inline(array(*entries)))


def _estimate_table_stats(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(column: str) -> Column:
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return struct(
            lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    columns = [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]
    stats_df = df.agg(array(*map(build_column_stats, columns)).alias("columns"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("columns"))
