"""Refresh statistics on table sizes, key cardinalities and skew."""

from pyspark.sql import DataFrame, SparkSession

from quadmart.model.tables import SOURCE_TABLES
from quadmart.operators.frames import bounded_tasks, estimate_size_bytes
from quadmart.operators.profiles import estimate_columns, profile_keys
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market


def table_statistics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute exact statistics for every id column, overwriting earlier results in ``target``."""
    market = open_market(spark, source)
    tables = {name: market[name] for name in SOURCE_TABLES}
    with bounded_tasks(spark, estimate_size_bytes(tables.values())):
        return Store(spark, target).save("table_statistics", profile_keys(tables))


def approx_table_statistics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the cardinality of every column, overwriting earlier results in ``target``."""
    market = open_market(spark, source)
    statistics_df = estimate_columns({name: market[name] for name in SOURCE_TABLES})
    return Store(spark, target).save("approx_table_statistics", statistics_df)
