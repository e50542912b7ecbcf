"""Exact Jaccard similarity self-join of documents on their word shingles.

Given the document-by-shingle incidence matrix A, the intersection sizes are the product A * A'.
The product is computed in tiles, and only where the set sizes can meet the threshold:

1. Pruning: A is shuffled by column and then by row. Columns with a single entry contribute nothing
   off the diagonal and are dropped, as are rows left with too few entries to meet the threshold.
2. Prefix filtering: columns are sorted by ascending frequency. Similar rows must share a column in
   their prefixes (Bayardo, Ma and Srikant, 2007), so rows that do form the candidate groups.
3. Block multiplication: each group is split into row blocks, and its diagonal tiles are computed
   first. For a cluster of near-duplicates, these connect almost the whole group, so only the
   remaining rows are multiplied with the other blocks.

When computing connected components, each tile emits only a spanning forest of its edges, so the
output stays linear in the number of documents regardless of group size.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quadmart.llm.arrays import lengths_to_offsets, expand_runs
from quadmart.llm.frames import join_results, workspace
from quadmart.llm.incidence import build_incidence_rows
from quadmart.operators.frames import union_all
from quadmart.operators.graphs import connected_components
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import Scratch, materialize

_ENTRIES_PER_BLOCK = 400_000
_ANCHORS = 8
_DENSE_SHARE = 1 / 32
_PANEL_COLUMNS = 2_048


class SimilarPairs(NamedTuple):
    """Similar distinct sets (``links``), and exact duplicates mapped to their minimum id (``copies``)."""

    links: DataFrame
    copies: DataFrame


def similarity_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in each row's connected component.

    Each document is the set of ``shingle_words``-word shingles of its full text, with ASCII letters
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two sets
    are connected if their Jaccard similarity is at least ``threshold``. ``block_rows`` only affects
    task size.

    Null texts and texts without words have an empty set and match nothing. Rows with the same id
    are treated as one document with the union of their shingles, so duplicate rows have no effect.
    Rows with a null id are excluded from matching and get 0 shingles and a null component. Existing
    columns with the output names are overwritten, and all others are preserved. Empty input returns
    an empty DataFrame.
    """
    min_similarity = _as_fraction(threshold)
    with workspace(documents.sparkSession) as scratch:
        matrix = scratch.keep(
            build_incidence_rows(documents, shingle_words, min_similarity, scratch)
        )
        rows, duplicates = _deduplicate_sets(
            matrix.filter(size("columns") > 0), scratch
        )
        edges = _multiply_groups(
            rows,
            _build_candidate_groups(rows, min_similarity, scratch),
            min_similarity,
            block_rows,
            scratch,
        )
        components = connected_components(
            union_all([duplicates, *edges]).select("src", "dst")
        )
        component_ids = components.select(col("node").alias("doc_id"), "lowest")
        results = matrix.join(component_ids, "doc_id", "left").select(
            "doc_id", "n_shingles", "lowest"
        )
        results = materialize(results.withColumnRenamed("lowest", "component_id"))

    doc_id = col("doc_id").cast("long")
    return join_results(documents, doc_id, results).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": coalesce("component_id", doc_id),
        }
    )


def similar_pairs(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, using the same rules as ``similarity_components``.

    Each row of ``links`` has a ``src``, a smaller ``dst`` and their ``similarity``. Each row of
    ``copies`` has a ``src`` with the same set as ``dst``; that ``src`` is omitted from ``links``.
    A cluster of near-duplicates produces a quadratic number of pairs, so prefer
    ``similarity_components`` unless the individual pairs are needed.
    """
    min_similarity = _as_fraction(threshold)
    with workspace(documents.sparkSession) as scratch:
        matrix = build_incidence_rows(documents, shingle_words, min_similarity, scratch)
        rows, duplicates = _deduplicate_sets(
            scratch.keep(matrix.filter(size("columns") > 0)), scratch
        )
        members = scratch.keep(
            _assign_blocks(
                _build_candidate_groups(rows, min_similarity, scratch), block_rows
            )
        )
        assignments = _seats_across(
            members.filter("can_be_smaller"), members, block_rows, scratch
        )
        edges = _multiply_tiles(
            rows,
            assignments,
            min_similarity,
            lambda linked: np.tril(linked, -1).nonzero(),
        )
        return SimilarPairs(
            materialize(edges.drop("group").distinct()), materialize(duplicates)
        )


def compute_overlap_matrix(lengths: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute A * A' for a sparse binary matrix, given row lengths and flattened column indices.

    Outer products of sparse columns are accumulated entry by entry. Dense columns are multiplied
    in panels that are narrow enough to keep the float32 counts exact.
    """
    n_rows = len(lengths)
    order = np.argsort(columns, kind="stable")
    row_idx = np.repeat(np.arange(n_rows), lengths)[order]
    column_counts = np.unique(columns, return_counts=True)[1]
    is_dense = column_counts > max(2, n_rows * _DENSE_SHARE)
    dense_mask = np.repeat(is_dense, column_counts)

    upper = np.zeros(n_rows * n_rows, np.int64)
    sparse_rows = row_idx[~dense_mask]
    positions = expand_runs(column_counts[~is_dense])[1]
    for lag in range(1, positions.max(initial=0) + 1):
        idx = np.flatnonzero(positions >= lag)
        upper += np.bincount(
            sparse_rows[idx - lag] * n_rows + sparse_rows[idx],
            minlength=n_rows * n_rows,
        )
    product = upper.reshape(n_rows, n_rows) + upper.reshape(n_rows, n_rows).T

    dense_rows = row_idx[dense_mask]
    dense_cols = expand_runs(column_counts[is_dense])[0]
    offsets = lengths_to_offsets(column_counts[is_dense])
    for start in range(0, len(offsets) - 1, _PANEL_COLUMNS):
        end = min(start + _PANEL_COLUMNS, len(offsets) - 1)
        panel_slice = slice(offsets[start], offsets[end])
        panel = np.zeros((n_rows, end - start), np.float32)
        panel[dense_rows[panel_slice], dense_cols[panel_slice] - start] = 1
        product += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(product, lengths)
    return product


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _deduplicate_sets(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return one canonical row per distinct set, and an edge to it from each exact duplicate."""
    fully_shared = rows.filter(size("columns") == col("n_shingles"))
    digest = unhex(md5(col("columns").cast("string"))).alias("digest")
    digests = scratch.keep(fully_shared.select(col("doc_id").alias("src"), digest))
    canonical_ids = digests.groupBy("digest").agg(F.min("src").alias("dst"))
    duplicates = scratch.keep(
        skew_join(digests, canonical_ids, "digest")
        .filter("src != dst")
        .select("src", "dst")
    )
    distinct_rows = rows.join(
        duplicates.select(col("src").alias("doc_id")), "doc_id", "left_anti"
    )
    return scratch.keep(distinct_rows), duplicates


def _build_candidate_groups(
    rows: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Return one row per candidate ``group`` and ``doc_id``, with the document's ``entries`` count.

    For a threshold ``t``, the overlap of a similar pair covers at least ``t`` of the larger set and
    ``2 * t / (1 + t)`` of the smaller, all at or after their first common column. For each column,
    rows with enough remaining entries join the group keyed by their minimum id. Near-duplicates
    share most of these columns, so each row belongs to few groups. ``can_be_smaller`` flags rows
    with enough remaining entries to be the smaller set of a pair.
    """

    def meets_min_overlap(entries: Column, ratio: Fraction) -> Column:
        return (
            entries.cast("long") * ratio.denominator
            >= col("n_shingles") * ratio.numerator
        )

    prefix_length = (
        size("columns") - floor(col("n_shingles") * float(min_similarity)) + 1
    )
    prefixes = rows.select(
        "doc_id",
        "n_shingles",
        size("columns").alias("entries"),
        posexplode(F.slice("columns", 1, prefix_length.cast("int"))).alias(
            "place", "column"
        ),
    )
    remaining = col("entries") - col("place")
    can_be_smaller = meets_min_overlap(
        remaining, 2 * min_similarity / (1 + min_similarity)
    )
    prefixes = prefixes.filter(meets_min_overlap(remaining, min_similarity)).withColumn(
        "can_be_smaller", can_be_smaller
    )
    any_can_be_smaller = bool_or("can_be_smaller").alias("can_be_smaller")
    column_groups = prefixes.groupBy("column").agg(
        F.min("doc_id").alias("group"),
        ((F.count("*") > 1) & any_can_be_smaller).alias("can_link"),
    )
    members = skew_join(
        prefixes, column_groups.filter("can_link").drop("can_link"), "column"
    )
    return scratch.keep(
        members.groupBy("group", "doc_id", "entries").agg(any_can_be_smaller)
    )


def _multiply_groups(
    rows: DataFrame,
    members: DataFrame,
    min_similarity: Fraction,
    block_rows: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield edges that give the same connected components as the full product of each group."""
    members, metrics = scratch.keep_measured(
        _assign_blocks(members, block_rows), most=F.max("blocks")
    )

    # Replicate a few anchor rows to every diagonal tile of a group to merge components across tiles.
    is_anchor = pmod(xxhash64("group", "doc_id"), col("members")) < _ANCHORS
    tile = explode(when(is_anchor, _index_range("blocks")).otherwise(array("block")))
    assignments = members.select(
        "group", "doc_id", is_anchor.alias("first"), tile.alias("tile")
    )
    edges = scratch.keep(
        _multiply_tiles(rows, assignments, min_similarity, _spanning_forest)
    )
    yield edges
    if (metrics["most"] or 1) > 1:
        multi_block_members = members.filter("blocks > 1")
        unresolved, n_unresolved = scratch.keep_counted(
            _filter_unresolved_members(multi_block_members, edges, scratch)
        )
        if n_unresolved:
            assignments = _seats_across(
                unresolved, multi_block_members, block_rows, scratch
            )
            yield scratch.keep(
                _multiply_tiles(rows, assignments, min_similarity, _spanning_forest)
            )


def _filter_unresolved_members(
    members: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return members that include an endpoint of every edge that could still merge two components.

    Every such edge has an endpoint outside the group's largest component. It also has an endpoint
    flagged ``can_be_smaller``, which excludes documents that only share a long passage. Either
    subset is sufficient, so the smaller one is used for each group.
    """
    component_sizes = edges.groupBy("group", "dst").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "dst"))["dst"].alias("core")
    )
    core_edges = skew_join(edges, largest_components, "group").filter("dst = core")
    resolved = core_edges.select(
        "group", explode(array("src", "dst")).alias("doc_id"), "core"
    )
    members = scratch.keep(
        members.join(resolved.distinct(), ["group", "doc_id"], "left")
    )

    use_non_core = count_if(isnull("core")) <= count_if("can_be_smaller")
    flagged = skew_join(
        members, members.groupBy("group").agg(use_non_core.alias("few_strays")), "group"
    )
    return flagged.filter("if(few_strays, core IS NULL, can_be_smaller)")


def _seats_across(
    some: DataFrame, members: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Assign rows to tiles that pair each block of the subset ``some`` with each block of its group."""
    some = some.select("group", "doc_id", "entries", col("blocks").alias("across"))
    some = scratch.keep(_assign_blocks(some, block_rows))
    block_counts = some.select("group", col("blocks").alias("down")).distinct()
    row_tiles = transform(
        _index_range("across"), lambda j: col("block") * col("across") + j
    )
    column_tiles = transform(
        _index_range("down"), lambda i: i * col("blocks") + col("block")
    )
    return union_all(
        side.select(
            "group", "doc_id", lit(False).alias("first"), explode(tiles).alias("tile")
        )
        for side, tiles in [
            (some, row_tiles),
            (skew_join(members, block_counts, "group"), column_tiles),
        ]
    ).distinct()


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Add each group's ``members`` and ``blocks`` counts, and hash each member to a ``block``."""
    required_blocks = greatest(
        F.count("*") / block_rows, F.sum("entries") / _ENTRIES_PER_BLOCK
    )
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"),
        least(ceil(required_blocks), F.count("*")).alias("blocks"),
    )
    block = pmod(xxhash64("doc_id"), col("blocks"))
    return skew_join(members, group_sizes, "group").withColumn("block", block)


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _multiply_tiles(
    rows: DataFrame,
    assignments: DataFrame,
    min_similarity: Fraction,
    select_edges: Callable,
) -> DataFrame:
    """Apply ``select_edges`` to each tile's adjacency matrix, with ``first`` rows sorted to the top."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("first", "descending"), ("doc_id", "ascending")])
        columns = tile["columns"].combine_chunks()
        sizes = tile["n_shingles"].to_numpy()
        overlaps = compute_overlap_matrix(
            columns.value_lengths().to_numpy(), columns.flatten().to_numpy()
        )
        union_sizes = sizes[:, None] + sizes - overlaps
        src, dst = select_edges(
            overlaps * min_similarity.denominator
            >= union_sizes * min_similarity.numerator
        )
        return pa.table(
            {
                "group": tile["group"].take(src),
                "src": tile["doc_id"].take(src),
                "dst": tile["doc_id"].take(dst),
                "similarity": overlaps[src, dst] / union_sizes[src, dst],
            }
        )

    tiles = assignments.join(rows, "doc_id").groupBy("group", "tile")
    return tiles.applyInArrow(
        multiply_tile, "group long, src long, dst long, similarity double"
    )


def _spanning_forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an adjacency matrix and their roots (the lowest reachable index)."""
    roots = np.arange(len(linked), dtype=np.int32)
    while True:
        next_roots = np.where(linked, roots, roots[:, None]).min(axis=1)
        next_roots = np.minimum(next_roots[next_roots], roots)
        if np.array_equal(next_roots, roots):
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return non_roots, roots[non_roots]
        roots = next_roots
