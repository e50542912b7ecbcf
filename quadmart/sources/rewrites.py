"""Partial table rewrites: copy-on-write updates and small-file compaction."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from quadmart.market import Market
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.operators.keys import update_by_key
from quadmart.runtime.parallel import run_in_parallel
from quadmart.sources.store import Changes, Files, Store, plain_path


def rewrite_affected_files(
    market: Market,
    affected_keys: Iterable[tuple[str, DataFrame]],
    rewrite: Callable[[Market], Mapping[str, DataFrame]],
) -> Changes:
    """Build changes that rewrite only the working copy's files containing ``affected_keys``.

    Each entry of ``affected_keys`` pairs a table name with the distinct values to match in one of
    its columns. ``rewrite`` receives those tables pruned to the matching files and returns the
    replacement rows.
    """
    key_dfs = defaultdict(list)
    for name, key_df in affected_keys:
        key_dfs[name].append(key_df)
    if not key_dfs:
        return Changes()
    spark = market[next(iter(key_dfs))].sparkSession
    splits = run_in_parallel(
        spark, key_dfs, lambda name: _split_files_by_match(market[name], key_dfs[name])
    )
    rewritten = rewrite(
        market.replace(
            {name: matched.read(spark) for name, (matched, _) in splits.items()}
        )
    )
    return Changes(
        append=rewritten, replace={name: splits[name][1] for name in rewritten}
    )


def update_rows(market: Market, table_name: str, updates: DataFrame) -> Changes:
    """Build changes that overwrite the columns in ``updates``, keyed on its first column."""
    key = updates.columns[0]
    return rewrite_affected_files(
        market,
        [(table_name, updates.select(key))],
        lambda pruned: {
            table_name: update_by_key(pruned.rows(table_name), updates, key)
        },
    )


def compact_appended_folders(
    store: Store, table_names: Iterable[str], threshold: int
) -> dict[str, int]:
    """Compact tables with over ``threshold`` appended folders and return the merged folder counts.

    A table's first folder, which usually holds most of its data, is skipped. Compacted output is
    registered as individual files rather than a folder, so it is never compacted again.
    """
    appended_paths = {
        name: [
            path
            for path in store.tables[name].paths[1:]
            if store.is_staged_folder(path)
        ]
        for name in table_names
    }
    folder_counts = {
        name: len(paths)
        for name, paths in appended_paths.items()
        if len(paths) > threshold
    }

    def compact_table(name: str) -> Files:
        to_compact, retained = store.tables[name].split(appended_paths[name])
        df = to_compact.read(store.spark)
        compacted = store.stage(name, df.repartitionByRange(*df.columns)).pinned(
            store.spark
        )
        return Files(retained.paths + compacted.paths, retained.schema)

    if folder_counts:
        store.commit(replace=run_in_parallel(store.spark, folder_counts, compact_table))
    return folder_counts


def _split_files_by_match(
    df: DataFrame, key_dfs: list[DataFrame]
) -> tuple[Files, Files]:
    """Split a table's files into those containing any key in ``key_dfs`` and the rest."""
    files = Files.behind(df)
    if len(files.paths) <= 1:
        return files.split(files.paths)

    def find_matching_files(key_df: DataFrame) -> DataFrame:
        (column,) = key_df.columns
        with_file_path = df.select(*{df.columns[0], column}, "_metadata.file_path")
        return skew_join(with_file_path, key_df, column, "left_semi").select(
            "file_path"
        )

    matches = union_all(map(find_matching_files, key_dfs)).distinct().collect()
    return files.split(plain_path(row.file_path) for row in matches)
