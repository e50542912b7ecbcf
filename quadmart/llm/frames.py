"""Corpus table loading and DataFrame helpers shared by the operators."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from quadmart.runtime.scratch import Scratch
from quadmart.runtime.session import session_settings

MAX_LANGUAGES = 512

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    _add_library_to_worker_path(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables and clean up shuffle files after each action within the context.

    This limits peak disk usage to the largest step rather than the sum of all steps. Arrow batches
    are kept small because Python workers use memory in addition to the executor heap.
    """
    with Scratch(spark) as scratch, session_settings(spark, _LOW_RESOURCE_SETTINGS):
        yield scratch


def sanitize_text(column: Column | str = "text") -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key(*content_cols: str) -> Column:
    """Build a null-safe join key that sorts by ID and separates duplicate IDs by content hash."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(*content_cols).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results``, matching ``join_key`` to the first column of ``results``.

    Result columns replace existing columns with the same name.
    """
    key_col = unique_column_name(df, "result_key")
    result_cols = results.columns[1:]
    keyed_df = df.withColumn(key_col, join_key).drop(*result_cols)
    return keyed_df.join(results.toDF(key_col, *result_cols), key_col, "left").drop(
        key_col
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect ``df`` for an in-memory model or plan. Raise ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def collect_languages(documents: DataFrame) -> list[str]:
    """Return the sorted distinct values of ``lang``, which must not contain nulls."""
    rows = collect_bounded(
        documents.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    return sorted(row.lang for row in rows)


def most_frequent(counts: DataFrame, limit: int, by: str) -> pa.Table:
    """Return up to ``limit`` rows with the highest ``count`` in each ``by`` group.

    Tied rows are kept or dropped together. Only distinct counts are ranked, and there are fewer
    than sqrt(2 * total count) of them.
    """
    histogram = counts.groupBy(by, "count").agg(count("*").alias("tied"))
    running_total = F.sum("tied").over(Window.partitionBy(by).orderBy(desc("count")))
    top_counts = histogram.withColumn("so_far", running_total).filter(
        col("so_far") <= limit
    )
    return counts.join(broadcast(top_counts), [by, "count"], "left_semi").toArrow()


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Extend PYTHONPATH so local Python workers can import the library without installing it."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
