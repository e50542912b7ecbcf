"""Deterministic pseudo-random column values."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array, col, date_sub, element_at, lit, pmod, xxhash64
from pyspark.sql.types import DecimalType

_PROBABILITY_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class DeterministicRandom:
    """Generator of uniform, independent random values for the rows of one table.

    Each value is a hash of the seed, the table, the ``name`` argument and the row ID. Unlike
    ``rand()``, it is unaffected by partitioning and task retries.
    """

    seed: int
    table: str
    row_id: str = "id"

    def bits(self, name: str) -> Column:
        """Return a random 64-bit integer."""
        return xxhash64(col(self.row_id), lit(f"{self.seed}:{self.table}:{name}"))

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer in ``[low, high]``, or null if the range is empty."""
        if high < low:
            return lit(None).cast("long")
        return pmod(self.bits(name), lit(high - low + 1)) + low

    def decimal(
        self, name: str, low: float, high: float, data_type: DecimalType
    ) -> Column:
        """Return a random decimal of type ``data_type`` in ``[low, high]``."""
        scale_factor = 10**data_type.scale
        unscaled = self.integer(
            name, round(low * scale_factor), round(high * scale_factor)
        )
        return (unscaled * lit(Decimal(1) / scale_factor)).cast(data_type)

    def choice(self, name: str, options: Sequence[str | Column]) -> Column:
        """Return a random element of ``options``."""
        index = self.integer(name, 1, len(options)).cast("int")
        return element_at(array(*map(lit, options)), index)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(name, 1, _PROBABILITY_RESOLUTION) <= round(
            probability * _PROBABILITY_RESOLUTION
        )

    def days_before(
        self, name: str, base_date: date, min_days: int, max_days: int
    ) -> Column:
        """Return midnight on a random day ``min_days`` to ``max_days`` before ``base_date``."""
        days = self.integer(name, min_days, max_days).cast("int")
        return date_sub(lit(base_date), days).cast("timestamp_ntz")
