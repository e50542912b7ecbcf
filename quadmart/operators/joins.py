"""Skew-aware joins for data where a few hot keys account for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case once the lookup side is aggregated. Salting the hot keys works for any plan.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from quadmart.operators.frames import (
    broadcast_if_small,
    iter_growing_samples,
    is_broadcastable,
)
from quadmart.runtime.parallel import ResultCache
from quadmart.runtime.scratch import Scratch
from quadmart.runtime.session import get_shuffle_partitions

_SAMPLED_ROWS_PER_TASK = 200
_SALTS_PER_TASK = 4
_SALT = "_salt"


class Salting:
    """Salts the hot values of ``key``, detected by sampling ``df``, for a join on ``keys``.

    Each hot key gets salt buckets in proportion to its row count, rounded up to a power of two.
    Across all hot keys, this gives at most about eight buckets per shuffle partition.
    """

    def __init__(self, df: DataFrame, key: str):
        keys_by_salt_count = defaultdict(list)
        for value, partition_load in find_hot_keys(df, key).items():
            keys_by_salt_count[
                1 << math.ceil(math.log2(partition_load * _SALTS_PER_TASK))
            ].append(value)
        hot_key_cases = [
            when(col(key).isin(values), salt_count)
            for salt_count, values in keys_by_salt_count.items()
        ]
        self.keys = [key, _SALT]
        self._salts = coalesce(*hot_key_cases, lit(1))
        self._null_salts = when(
            isnull(key), get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column derived from the row's hash, so task retries are deterministic."""
        salt_count = coalesce(self._null_salts, self._salts)
        salt = when(salt_count > 1, pmod(F.hash(*df.columns), salt_count)).otherwise(0)
        return df.withColumn(_SALT, salt)

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        return lookup_df.withColumn(_SALT, explode(sequence(lit(0), self._salts - 1)))


class KeySample:
    """A sample shared across joins for hot key detection. Results are cached per key column."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._saltings = ResultCache()

    def salting(self, key: str) -> Salting:
        return self._saltings.get(key, lambda: Salting(self.rows, key))


def materialize_key_sample(df: DataFrame, scratch: Scratch) -> KeySample:
    """Materialize a sample of ``df`` in a single scan, for reuse across all its key columns."""
    target_size = _SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return KeySample(scratch.keep(next(iter_growing_samples(df, target_size))))


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sample_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, spreading hot and null keys across partitions.

    Identical rows get the same salt, so ``df`` should include a unique ID. Hot keys are detected
    by sampling ``df``. If it is expensive to compute, pass a cheaper DataFrame with the same key
    distribution as ``sample_from``. The sample never affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps no unmatched parents, so it cannot be a {how} join"
        )
    if is_broadcastable(lookup_df):
        return df.join(broadcast_if_small(lookup_df), key, how)
    if is_broadcastable(df):
        # Pre-filter the large lookup table by the small batch's keys to avoid shuffling all of it.
        filtered_lookup_df = lookup_df.join(
            broadcast_if_small(df.select(key).distinct()), key, "left_semi"
        )
        return df.join(filtered_lookup_df, key, how)
    if isinstance(sample_from, KeySample):
        salting = sample_from.salting(key)
    else:
        salting = Salting(df if sample_from is None else sample_from, key)
    return (
        salting.spread(df).join(salting.copy(lookup_df), salting.keys, how).drop(_SALT)
    )


def flag_key_exists(
    df: DataFrame,
    key: str,
    ids: DataFrame,
    flag_column: str,
    *,
    sample_from: DataFrame | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``flag_column``, true where ``key`` is in ``ids`` (a single column of distinct values).

    With ``scratch``, the unmatched keys are materialized first and ``df`` is joined to those, which
    avoids shuffling ``df`` if there are few. ``sample_from`` must then contain every key in ``df``.
    """
    if scratch and not is_broadcastable(ids) and not is_broadcastable(df):
        distinct_keys = (
            (df if sample_from is None else sample_from).select(key).dropna().distinct()
        )
        unmatched_keys = scratch.keep(
            distinct_keys.join(ids.toDF(key), key, "left_anti")
        )
        flagged_df = flag_key_exists(
            df, key, unmatched_keys, flag_column, sample_from=sample_from
        )
        return flagged_df.withColumn(
            flag_column, col(key).isNotNull() & ~col(flag_column)
        )
    lookup_df = ids.toDF(key).withColumn(flag_column, lit(True))
    flagged_df = skew_join(df, lookup_df, key, "left", sample_from=sample_from)
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each hot value of ``key`` to the estimated number of shuffle partitions it would fill.

    A value is hot if it fills at least half a partition, so there are at most two hot keys per
    shuffle partition regardless of data size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target_size = _SAMPLED_ROWS_PER_TASK * num_partitions
    for sample in iter_growing_samples(df.select(key), target_size):
        counts = (
            sample.rollup(key)
            .count()
            .orderBy(desc("count"))
            .limit(2 * num_partitions + 1)
            .collect()
        )
        sample_size = counts[0][1] if counts else 0
        if sample_size >= target_size / 4:
            break
    load_by_key = {
        value: count * num_partitions / max(sample_size, target_size / 4)
        for value, count in counts
    }
    return {
        value: load
        for value, load in load_by_key.items()
        if value is not None and load >= 0.5
    }
