"""Exact arithmetic, so that results do not depend on how rows are partitioned."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

SCORE = DecimalType(10, 4)


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return ``dividend / divisor`` rounded half away from zero, or null if the divisor is zero.

    The dividend must have at most four decimal places and the divisor must be an integer. The
    intermediate quotient has 20 places, enough to avoid double-rounding errors for ``scale <= 4``.
    """
    quotient = try_divide(dividend.cast("decimal(22,4)"), divisor.cast("decimal(15,0)"))
    return F.round(quotient, scale)


def mean_or_zero(total: Column, count: Column) -> Column:
    """Return the mean rating ``total / count`` to one decimal place, or 0.0 with no ratings."""
    return coalesce(rounded_quotient(total, count, 1), lit(0)).try_cast("decimal(3,1)")


def bayesian_average(
    rating: Column, votes: Column, prior: Column, prior_votes: int
) -> Column:
    """Return the average of ``rating`` and ``prior``, weighted by ``votes`` and ``prior_votes``.

    Null votes count as zero. The result is 0 when the total weight is not positive.
    """
    votes = coalesce(votes, lit(0)).cast("long")
    weight = votes + prior_votes
    average = rounded_quotient(
        votes * rating + prior_votes * prior, weight, SCORE.scale
    )
    return when(weight > 0, average).otherwise(0).cast(SCORE)


def count_below(value: Column, sorted_values: list[int]) -> Column:
    """Count the integers below ``value`` in ascending ``sorted_values``, using binary search."""
    numbers = from_json(lit(json.dumps(sorted_values)), "array<long>")
    steps = [
        1 << bit for bit in reversed(range(max(len(sorted_values), 1).bit_length()))
    ]

    def advance(count: Column, step: Column) -> Column:
        return when(get(numbers, count + step - 1) < value, count + step).otherwise(
            count
        )

    return aggregate(lit(steps), lit(0), advance)
