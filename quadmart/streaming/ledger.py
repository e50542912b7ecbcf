"""Streaming state, range-partitioned by id so that a micro-batch reads only the files it needs."""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from quadmart.functions.numbers import count_below
from quadmart.sources.store import Changes, Files, Store

_MERGE_AFTER = 8
_ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table that tracks the min/max ``key`` of each file, except for recently appended files.

    Recent files are periodically compacted with the files whose ranges contain their keys. During
    compaction, ``settle`` may drop rows that are no longer needed.
    """

    name: str
    key: str
    settle: Callable[[DataFrame], DataFrame] = lambda df: df

    def near(self, store: Store, df: DataFrame) -> DataFrame:
        """Read the files that may contain keys from ``df``. The result can include other keys."""
        return self._split(store, df)[0].read(store.spark)

    def add(self, store: Store, df: DataFrame) -> Changes:
        """Return the changes that append ``df`` and, when due, compact earlier batches."""
        append_changes = Changes(append={self.name: df})
        if self.name not in store or len(self._unsorted(store).paths) < _MERGE_AFTER:
            return append_changes

        affected, unaffected = self._split(
            store, self._unsorted(store).read(store.spark)
        )
        affected_df = affected.read(store.spark)
        num_files = max(1, math.ceil(affected_df.count() / _ROWS_PER_FILE))
        sort_columns = dict.fromkeys([self.key, *affected_df.columns])
        partitioned_df = self.settle(affected_df).repartitionByRange(
            num_files, *sort_columns
        )
        compacted = store.stage(
            self.name, partitioned_df.sortWithinPartitions(*sort_columns)
        ).pinned(store.spark)
        by_file = compacted.read(store.spark).groupBy("_metadata.file_name")
        new_ranges = by_file.agg(array(F.min(self.key), F.max(self.key))).collect()

        all_ranges = self._ranges(store) | dict(new_ranges)
        paths = tuple(
            path
            for path in unaffected.paths + compacted.paths
            if basename(path) in all_ranges
        )
        ranges = {basename(path): all_ranges[basename(path)] for path in paths}
        replacement = {self.name: Files(paths, unaffected.schema)}
        return Changes(replace=replacement, notes={self._note: ranges}) | append_changes

    @property
    def _note(self) -> str:
        return f"ranges of {self.name}"

    def _ranges(self, store: Store) -> dict[str, list[int]]:
        return store.notes.get(self._note, {})

    def _unsorted(self, store: Store) -> Files:
        table = store.tables[self.name]
        ranges = self._ranges(store)
        return table.split(
            path for path in table.paths if basename(path) not in ranges
        )[0]

    def _split(self, store: Store, df: DataFrame) -> tuple[Files, Files]:
        """Split the table's files into those that may contain a key from ``df`` and the rest.

        Keys are bucketed by the range boundaries, so at most two values per file are collected.
        """
        table = store.tables[self.name]
        ranges = self._ranges(store)
        if not ranges:
            return table.split(table.paths)
        boundaries = sorted(
            {bound for low, high in ranges.values() for bound in (low - 1, high)}
        )
        bucket_rows = (
            df.select(count_below(col(self.key), boundaries)).distinct().collect()
        )
        buckets = sorted(bucket for (bucket,) in bucket_rows)

        def may_contain_keys(path: str) -> bool:
            if basename(path) not in ranges:
                return True
            first, last = (
                bisect_left(boundaries, key) for key in ranges[basename(path)]
            )
            return bisect_left(buckets, first) < bisect_left(buckets, last + 1)

        return table.split(filter(may_contain_keys, table.paths))
