"""Keyed tables maintained by streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from quadmart.sources.store import Changes, Store
from quadmart.streaming.runner import TriggerConfig, run_stream

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, filtered by the SQL predicate ``live``.

    Each micro-batch writes only its changed rows, as a new version. After ``merge_after``
    batches the versions are compacted into one.
    """

    name: str
    key: tuple[str, ...]
    live: str = "true"
    merge_after: int = 16

    def follow(
        self, aggregate_df: DataFrame, store: Store, pace: TriggerConfig
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregate, and return the table."""
        run_stream(
            aggregate_df,
            store,
            self.name,
            lambda df, _: self.upsert(store, df),
            pace,
            "update",
        )
        return self.read(store)

    def upsert(self, store: Store, df: DataFrame) -> Changes:
        """Return the changes that upsert ``df`` by key."""
        versioned_df = df.withColumn(_VERSION_COLUMN, lit(store.version))
        if self.name in store:
            if self._versions(store) < self.merge_after:
                return Changes(append={self.name: versioned_df})
            versioned_df = self._latest(store.read(self.name).unionByName(versioned_df))
        return Changes(replace={self.name: versioned_df.filter(self.live)})

    def read(self, store: Store) -> DataFrame:
        """Return the table's current rows."""
        return self._current(store, store.read(self.name))

    def matching(self, store: Store, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``, using null-safe equality."""
        keys_df = df.select(*[col(column).alias(f"_{column}") for column in self.key])
        join_condition = [
            col(column).eqNullSafe(col(f"_{column}")) for column in self.key
        ]
        return self._current(
            store, store.read(self.name).join(keys_df, join_condition, "left_semi")
        )

    def _current(self, store: Store, stored_df: DataFrame) -> DataFrame:
        latest_df = self._latest(stored_df) if self._versions(store) > 1 else stored_df
        return latest_df.filter(self.live).drop(_VERSION_COLUMN)

    def _versions(self, store: Store) -> int:
        return len(store.tables[self.name].paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(c, _VERSION_COLUMN).alias(c) for c in df.columns if c not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*df.columns)
