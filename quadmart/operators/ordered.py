"""Scalable ranks and running aggregates for window partitions too large for one task.

A standard window processes each group in one task, and a global window processes all rows in one
task. This module range-partitions rows into buckets of similar size using sampled boundaries. The
window runs within each bucket, and a small summary table supplies the offset from earlier buckets.

Rows whose key equals a boundary get their own bucket. They all have the same result, so that
bucket can be salted across many tasks and even a heavily skewed key is not a bottleneck.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    rand,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quadmart.operators.frames import SAMPLE_SEED, iter_growing_samples
from quadmart.runtime.session import get_shuffle_partitions

_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLED_ROWS_PER_BOUNDARY = 16
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# The parts of a bucket, in order: the group continued from the previous bucket, fully contained
# groups, the group continuing into the next bucket, and rows equal to the upper boundary.
_PARTS = 4
_CONTINUED, _UNCUT, _CONTINUING, _TIED = range(_PARTS)


@dataclass(frozen=True)
class RunningAggregate:
    """Definition of a running aggregate computed across range buckets.

    ``within`` is the window function applied within a bucket, and ``summary`` aggregates a whole
    bucket. ``carry`` aggregates the summaries of preceding buckets, and ``combine`` merges that
    result with the bucket-local value. ``includes_ties`` includes tied rows in the window frame.
    ``earlier_only`` excludes the current row and requires an ordering without ties.
    """

    within: Column
    summary: Column
    carry: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_ties: bool = False
    earlier_only: bool = False


def rank() -> RunningAggregate:
    """Build a 1-based rank, equivalent to a row number if the ordering has no ties."""
    return RunningAggregate(F.rank(), count("*"), F.sum, _add)


def dense_rank() -> RunningAggregate:
    """Build a dense rank: the number of distinct preceding keys plus one."""
    return RunningAggregate(F.dense_rank(), count_distinct("_key"), F.sum, _add)


def total(value: Column | str) -> RunningAggregate:
    """Build a running sum of ``value``, including the current row and its ties."""
    return RunningAggregate(F.sum(value), F.sum(value), F.sum, _add, includes_ties=True)


def running_min(value: Column | str) -> RunningAggregate:
    """Build a running minimum of non-null ``value``, including the current row and its ties."""
    return RunningAggregate(
        F.min(value), F.min(value), F.min, least, includes_ties=True
    )


def exclusive_running_sum(value: Column | str) -> RunningAggregate:
    """Build a sum of ``value`` over preceding rows only. The ordering must have no ties."""
    return RunningAggregate(F.sum(value), F.sum(value), F.sum, _add, earlier_only=True)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Build a lookup of the previous non-null ``value``. The ordering must have no ties."""
    last = partial(F.last, ignorenulls=True)
    summary = max_by(value, when(isnotnull(value), col("_key")))
    return RunningAggregate(last(value), summary, last, coalesce, earlier_only=True)


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``by`` and sorted by ``order``.

    Sorting is ascending with nulls first; negate a numeric column to sort descending. ``df`` is
    scanned several times, so materialize it first if it is expensive. Range boundaries are sampled
    from ``df``, or from ``sample_from``, a cheaper DataFrame with the same key distribution. They
    only affect load balancing, never the result.
    """
    num_buckets = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    bucketed_df = _slice(
        df, by, order, df if sample_from is None else sample_from, num_buckets
    )
    is_tied = col("_part") % _PARTS == _TIED

    preceding_window = (
        Window.partitionBy(*by).orderBy("_part").rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    carry_cols = {
        f"_before_{name}": agg.carry(f"_whole_{name}").over(preceding_window)
        for name, agg in aggregates.items()
    }
    summaries = (
        bucketed_df.filter(col("_part") % _PARTS != _UNCUT)
        .groupBy("_part", *by)
        .agg(*[agg.summary.alias(f"_whole_{name}") for name, agg in aggregates.items()])
        .withColumns(carry_cols)
        .drop(*by)
    )

    salt = when(is_tied, pmod(F.hash(*df.columns), lit(num_buckets)))
    bucket_window = Window.partitionBy(*by, "_part", "_salt").orderBy(*order)
    windows = {
        False: bucket_window,
        True: bucket_window.rowsBetween(*_PRECEDING_ROWS_FRAME),
    }
    local_cols = {
        f"_within_{name}": agg.within.over(windows[agg.earlier_only])
        for name, agg in aggregates.items()
    }

    def finalize_aggregate(name: str, agg: RunningAggregate) -> Column:
        local_value = col(f"_within_{name}")
        if agg.includes_ties:
            local_value = when(is_tied, col(f"_whole_{name}")).otherwise(local_value)
        return agg.combine(local_value, col(f"_before_{name}")).alias(name)

    # Safe to broadcast: there are at most four summaries per bucket, regardless of data size.
    return (
        bucketed_df.withColumn("_salt", salt)
        .withColumns(local_cols)
        .join(broadcast(summaries), "_part", "left")
        .select(
            *df.columns,
            *[finalize_aggregate(name, agg) for name, agg in aggregates.items()],
        )
    )


def rank_low_cardinality(
    df: DataFrame, column: str, output_col: str, *, dense: bool = False
) -> DataFrame:
    """Add the descending rank of the non-null ``column`` as ``output_col``.

    Use only for inherently low-cardinality columns, such as calendar days. The distinct values
    are ranked in one task and broadcast, so the input rows are never shuffled.
    """
    step = lit(1) if dense else col("count")
    running_count = F.sum(step).over(Window.orderBy(desc(column)))
    ranks = (
        df.groupBy(column)
        .count()
        .select(column, (running_count - step + 1).alias(output_col))
    )
    return df.join(broadcast(ranks), column).select(*df.columns, output_col)


def _add(own: Column, before: Column) -> Column:
    return coalesce(own + before, own, before)


def _slice(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sample_from: DataFrame,
    num_buckets: int,
) -> DataFrame:
    """Add the sort key ``_key`` and ``_part``, which encodes a row's bucket and part within it.

    The boundaries form a binary search tree with one literal array per level. The search uses one
    projection per level so that it is compiled with the rest of the stage.
    """
    columns = [
        col(column) if isinstance(column, str) else column for column in (*by, *order)
    ]
    keys = [column.alias(f"k{i}") for i, column in enumerate(columns)]
    depth = (num_buckets - 1).bit_length()
    keys_df = sample_from.select(*keys)
    boundaries = _sample_range_boundaries(keys_df, (1 << depth) - 1)
    key_type = keys_df.schema.toNullable()
    key, bucket_id = col("_key"), col("_slice")

    df = df.withColumns({"_key": struct(*keys).cast(key_type), "_slice": lit(0)})
    for level in range(depth):
        stride = 1 << (depth - level)
        boundary = get(
            _boundaries_literal(boundaries[stride // 2 - 1 :: stride], key_type),
            bucket_id,
        )
        df = df.withColumn("_slice", bucket_id * 2 + (boundary < key).cast("int"))

    def build_same_group_predicate(boundary_col: str) -> str:
        conditions = [f"{boundary_col}.k{i} <=> _key.k{i}" for i in range(len(by))]
        return " AND ".join(conditions) or "true"

    part_id = expr(
        f"_slice * {_PARTS} + CASE WHEN _upper = _key THEN {_TIED}"
        f" WHEN _slice > 0 AND {build_same_group_predicate('_lower')} THEN {_CONTINUED}"
        f" WHEN _upper IS NOT NULL AND {build_same_group_predicate('_upper')} THEN {_CONTINUING}"
        f" ELSE {_UNCUT} END"
    )
    sorted_boundaries = _boundaries_literal(boundaries, key_type)
    bounds = {
        "_lower": get(sorted_boundaries, bucket_id - 1),
        "_upper": get(sorted_boundaries, bucket_id),
    }
    # The single-element explode is an optimization barrier. Without it, Catalyst would trace this
    # join key back through the search and inline each step, growing the expression exponentially.
    return df.withColumns(bounds).withColumn("_part", explode(array(part_id)))


def _sample_range_boundaries(keys_df: DataFrame, num_boundaries: int) -> list[dict]:
    """Return ``num_boundaries`` sorted, evenly spaced keys, as strings to preserve precision."""
    sample_size = num_boundaries * _SAMPLED_ROWS_PER_BOUNDARY
    for sample_df in iter_growing_samples(keys_df, sample_size):
        sample_df = (
            sample_df.withColumn("_lot", rand(SAMPLE_SEED + 1))
            .orderBy("_lot")
            .limit(sample_size)
        )
        sorted_df = sample_df.orderBy(*keys_df.columns)
        rows = sorted_df.select(
            *[col(name).cast("string") for name in keys_df.columns]
        ).collect()
        if len(rows) >= sample_size / 4:
            break
    sample = [row.asDict() for row in rows] or [{}]
    return [
        sample[len(sample) * i // (num_boundaries + 1)]
        for i in range(1, num_boundaries + 1)
    ]


def _boundaries_literal(boundaries: list[dict], key_type: StructType) -> Column:
    string_schema = StructType(
        [StructField(name, StringType()) for name in key_type.names]
    )
    return from_json(lit(json.dumps(boundaries)), ArrayType(string_schema)).cast(
        ArrayType(key_type)
    )
