"""Exact top-k vector search with a KD-tree in each shard (Friedman, Bentley and Finkel, 1977).

Each query probes one shard first, then a growing number of shards per round. Its k-th best score so
far is a lower bound, so later shards prune nodes that cannot beat it and return only improvements.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from quadmart.llm.arrays import expand_runs
from quadmart.llm.frames import workspace
from quadmart.runtime.scratch import materialize

_WIDENING = 8
_LONG = np.iinfo(np.int64)

# A match is (score, -id), so that better matches compare greater.
Match = tuple[float, float]
_NO_LOWER_BOUND: Match = (-math.inf, -math.inf)


@dataclass(frozen=True)
class Metric:
    """A similarity ``score``, and the ``best_corner`` of a bounding box that maximizes it."""

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_corner: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


INNER_PRODUCT = Metric(
    lambda points, query: points @ query,
    lambda low, high, query: np.where(query > 0, high, low),
)
NEGATIVE_SQUARED_DISTANCE = Metric(
    lambda points, query: -((points - query) ** 2).sum(axis=-1),
    lambda low, high, query: np.clip(query, low, high),
)


class KDTree:
    """A KD-tree node with a tight bounding box, split at the median of its widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.least_id = int(ids.min())
        if len(ids) <= leaf_size:
            self.ids = ids
            self.points = points
            self.halves = []
        else:
            order = np.lexsort((ids, points[:, np.argmax(self.high - self.low)]))
            splits = np.array_split(order, 2)
            self.halves = [
                KDTree(ids[indices], points[indices], leaf_size) for indices in splits
            ]

    def search(
        self,
        query: np.ndarray,
        metric: Metric,
        k: int,
        threshold: Match,
        excluded_id: int | None,
    ) -> list[Match]:
        """Return the top ``k`` matches above ``threshold``, visiting nodes best bound first."""
        matches: list[Match] = []
        frontier = [(-math.inf, self.least_id, self)]
        while frontier:
            cost, min_id, node = heapq.heappop(frontier)
            if (-cost, -min_id) <= threshold:
                break
            for child in node.halves:
                corner = metric.best_corner(child.low, child.high, query)
                (upper_bound,) = metric.score(corner[None], query).tolist()
                heapq.heappush(frontier, (-upper_bound, child.least_id, child))
            if not node.halves:
                scores = metric.score(node.points, query)
                candidates = np.flatnonzero(scores >= threshold[0])
                pairs = zip(scores[candidates].tolist(), node.ids[candidates].tolist())
                matches += [
                    (s, -i)
                    for s, i in pairs
                    if i != excluded_id and (s, -i) > threshold
                ]
                matches = sorted(matches, reverse=True)[:k]
                threshold = matches[-1] if len(matches) == k else threshold
        return matches


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    metric: Metric = INNER_PRODUCT,
    skip_own_id: bool = True,
    shard_size: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id. Scores are
    exact longs if both embeddings are integral, and doubles otherwise. Integer scores are clamped
    to the long range. Each task holds about ``shard_size`` vectors and up to about as many queries.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Extra columns
    are ignored. The result is empty if either input is empty.
    """
    types = [df.schema["embedding"].dataType.elementType for df in (vectors, queries)]
    numeric_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in types) else "double"
    )
    search = _make_search_function(metric, k, skip_own_id, leaf_size)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    with workspace(vectors.sparkSession) as scratch:
        vectors, vector_count = scratch.keep_counted(
            _prepare_vectors(vectors, numeric_type)
        )
        queries, query_count = scratch.keep_counted(
            _prepare_vectors(queries, numeric_type)
        )
        queries = queries.withColumnRenamed("vec_id", "query_id")
        num_shards = max(1, math.ceil(vector_count / shard_size))
        schema = f"query_id long, vec_id long, score {numeric_type}"
        top_matches = vectors.sparkSession.createDataFrame(
            [], f"{schema}, rank int"
        ).limit(0)

        hop_start = 0
        while hop_start < num_shards:
            hop_end = min(num_shards, max(1, hop_start * _WIDENING))
            num_blocks = max(
                1,
                math.ceil(
                    query_count * (hop_end - hop_start) / num_shards / shard_size
                ),
            )
            probes = (
                queries.join(top_matches.filter(col("rank") == k), "query_id", "left")
                .withColumn("hop", explode(sequence(lit(hop_start), lit(hop_end - 1))))
                .withColumn(
                    "shard",
                    pmod(F.hash("query_id") + col("hop").cast("long"), num_shards),
                )
                .withColumn("block", pmod(xxhash64("query_id"), num_blocks).cast("int"))
            )
            replicas = vectors.withColumn(
                "shard", pmod(xxhash64("vec_id"), num_shards)
            ).withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
            cogrouped = replicas.groupBy("shard", "block").cogroup(
                probes.groupBy("shard", "block")
            )
            matches = cogrouped.applyInArrow(search, schema).union(
                top_matches.drop("rank")
            )
            ranked = matches.withColumn("rank", row_number().over(rank_window))
            materialize_fn = materialize if hop_end == num_shards else scratch.keep
            top_matches, hop_start = (
                materialize_fn(ranked.filter(col("rank") <= k)),
                hop_end,
            )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vector = col("embedding").cast(f"array<{numeric_type}>")
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite)
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(vec_id).agg(F.min(vector).alias("embedding"))


def _make_search_function(
    metric: Metric, k: int, skip_own_id: bool, leaf_size: int
) -> Callable:
    def search_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
        """Search a shard. A probe's ``score`` and ``vec_id`` hold its k-th best so far, if any."""
        thresholds = probes.select(["query_id", "vec_id", "score"])
        rows = []
        if shard.num_rows and probes.num_rows:
            points, queries = _to_padded_matrices(
                shard["embedding"], probes["embedding"]
            )
            tree = KDTree(shard["vec_id"].to_numpy(), points, leaf_size)
            for query, probe in zip(queries, thresholds.to_pylist()):
                query_id, vec_id, score = probe.values()
                threshold = _NO_LOWER_BOUND if vec_id is None else (score, -vec_id)
                safe_metric = _overflow_safe_metric(metric, tree, query)
                matches = tree.search(
                    query, safe_metric, k, threshold, query_id if skip_own_id else None
                )
                rows += [
                    {"query_id": query_id, "vec_id": -i, "score": s} for s, i in matches
                ]
        return pa.Table.from_pylist(rows, thresholds.schema)

    return search_shard


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = []
    for vectors, row_lengths in zip(arrays, lengths):
        values = vectors.flatten().to_numpy()
        matrices.append(np.zeros((len(vectors), width), values.dtype))
        matrices[-1][expand_runs(row_lengths)] = values
    return matrices


def _overflow_safe_metric(metric: Metric, tree: KDTree, query: np.ndarray) -> Metric:
    """Return ``metric``, using arbitrary-precision integers if its scores could overflow int64."""
    extent = np.abs(np.array([tree.low, tree.high, query], float)).sum(axis=0)
    if query.dtype.kind == "f" or extent @ extent < _LONG.max / 2:
        return metric

    def score(points: np.ndarray, query: np.ndarray) -> np.ndarray:
        exact = metric.score(points.astype(object), query.astype(object))
        return np.clip(exact, _LONG.min, _LONG.max)

    return Metric(score, metric.best_corner)
