"""Key-based table operations: ID assignment, updates and deduplicated inserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from quadmart.operators.ordered import with_running_aggregates, total


def assign_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    *,
    after: int = 0,
    only: Column | None = None,
) -> DataFrame:
    """Set ``id_column`` to consecutive IDs starting at ``after + 1``, sorted by ``order_by``.

    The ordering must have no ties. If ``only`` is given, rows that do not match it get a null ID
    and leave no gap in the sequence.
    """
    needs_id = lit(True) if only is None else only
    numbered_df = with_running_aggregates(
        df, order_by, _ordinal=total(needs_id.cast("long"))
    )
    return numbered_df.withColumn(
        id_column, when(needs_id, col("_ordinal") + after)
    ).drop("_ordinal")


def update_by_key(existing_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update rows matched on ``key`` with the column values in ``updates_df``, including nulls.

    ``key`` must be unique on both sides. Updates with no matching row are ignored.
    """
    update_columns = [column for column in updates_df.columns if column != key]
    update = col("_change")
    merged_columns = {
        c: when(update.isNotNull(), update[c]).otherwise(col(c)) for c in update_columns
    }
    return (
        existing_df.join(
            updates_df.select(key, struct(*update_columns).alias("_change")),
            key,
            "left",
        )
        .withColumns(merged_columns)
        .select(*existing_df.columns)
    )


def append_ignoring_duplicates(
    existing_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append the rows of ``batch_df`` whose key is not already in ``existing_df``.

    Existing rows take precedence. The batch is deduplicated by keeping the row that sorts first
    for each key, so reruns are deterministic.
    """
    deduplicated_df = batch_df.groupBy(*key_columns).agg(
        F.min(struct(*existing_df.columns)).alias("_row")
    )
    return existing_df.unionByName(
        deduplicated_df.join(existing_df, list(key_columns), "left_anti").select(
            "_row.*"
        )
    )


def flag_first_occurrence(
    df: DataFrame,
    id_column: str,
    group_by: Sequence[Column | str],
    flag_column: str,
    *,
    among: Column,
) -> DataFrame:
    """Add ``flag_column``, true for the lowest-ID row matching ``among`` in each group.

    The lowest IDs are computed by aggregation and joined back on ``id_column``, so a skewed group
    is never concentrated in a single task.
    """
    first_ids = (
        df.filter(among).groupBy(*group_by).agg(F.min(id_column).alias(id_column))
    )
    flagged_df = df.join(
        first_ids.select(id_column, lit(True).alias(flag_column)), id_column, "left"
    )
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())
