"""Graph algorithms built from joins and aggregations on edges with ``src`` and ``dst`` columns.

Iterative algorithms checkpoint each iteration to scratch storage. This truncates lineage,
tolerates executor loss, and gives Spark accurate size statistics for the next join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from quadmart.operators.frames import is_broadcastable, union_all
from quadmart.operators.joins import Salting, skew_join
from quadmart.runtime.scratch import Scratch, materialize

# Stop trimming once a pass removes less than this fraction of the edges.
_MIN_TRIM_FRACTION = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``lowest`` ID and ``size`` of its weakly connected component.

    Each iteration merges every node into its neighbour with the lowest random priority (randomised
    contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor each
    time, so even a long chain converges in a logarithmic number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions: list[DataFrame] = []
        edges, edge_count = scratch.keep_counted(_to_undirected(edges))
        while edge_count or not contractions:
            endpoints = explode(array("src", "dst"))
            neighbours = edges.withColumn("node", endpoints).withColumn(
                "label", endpoints
            )
            representative = _min_priority_node("label", seed=len(contractions))
            contractions.append(
                scratch.keep(
                    neighbours.groupBy("node").agg(representative.alias("label"))
                )
            )
            contracted_edges = _join_endpoint_labels(edges, contractions[-1]).select(
                col("src_label").alias("src"), col("dst_label").alias("dst")
            )
            edges, edge_count = scratch.keep_counted(_to_undirected(contracted_edges))

        labels = contractions.pop()
        for previous_labels in reversed(contractions):
            joined_df = skew_join(
                previous_labels, labels.toDF("label", "final"), "label", "left"
            )
            labels = joined_df.select("node", coalesce("final", "label").alias("label"))
        return materialize(_add_component_stats(scratch.keep(labels)))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a directed cycle with its component's ``lowest`` ID and ``size``.

    Each node is labelled with its ancestor and descendant of lowest random priority. If both are
    the same node, that node identifies a complete component. Edges between differently labelled
    nodes cannot be on a cycle and are dropped; the process repeats on the remaining edges.
    """
    with Scratch(edges.sparkSession) as scratch:
        components: list[DataFrame] = []
        edges, edge_count = _trim_sources_and_sinks(edges, scratch)
        while edge_count or not components:
            reachability = _find_min_priority_reachable(
                edges, scratch, seed=len(components)
            )
            is_resolved = col("ancestor") == col("descendant")
            components.append(
                reachability.filter(is_resolved).select(
                    "node", col("ancestor").alias("label")
                )
            )
            labels = reachability.filter(~is_resolved).select(
                "node", struct("ancestor", "descendant")
            )
            same_label_edges = _join_endpoint_labels(edges, labels).filter(
                col("src_label") == col("dst_label")
            )
            edges, edge_count = _trim_sources_and_sinks(same_label_edges, scratch)
        return materialize(
            _add_component_stats(union_all(components)).filter(col("size") > 1)
        )


def find_short_cycles(edges: DataFrame) -> DataFrame:
    """Return each directed ``cycle`` of two or three nodes as an array starting at its lowest ID.

    ``edges`` must have no duplicates or self-loops. Triangles are enumerated only from their
    lowest-degree node, which avoids pairing a hub's neighbours: no node expands more than
    sqrt(2 * edges) of its edges.
    """
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    two_cycles = edges.filter(col("src") < col("dst")).join(
        reversed_edges, ["src", "dst"], "left_semi"
    )

    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    edges_with_degrees = _join_endpoint_labels(
        edges, degrees.select("node", struct("count", "node"))
    )
    is_ascending = (col("src_label") < col("dst_label")).alias("rises")
    oriented_edges = materialize(edges_with_degrees.select("src", "dst", is_ascending))
    outgoing = oriented_edges.filter("rises").select(
        col("src").alias("pivot"), col("dst").alias("src")
    )
    incoming = oriented_edges.filter("NOT rises").select(
        col("dst").alias("pivot"), col("src").alias("dst")
    )
    triangles = outgoing.join(incoming, "pivot").join(
        edges, ["src", "dst"], "left_semi"
    )
    canonical_cycle = least(
        array("pivot", "src", "dst"),
        array("src", "dst", "pivot"),
        array("dst", "pivot", "src"),
    )
    return two_cycles.select(array("src", "dst").alias("cycle")).union(
        triangles.select(canonical_cycle)
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``rank``.

    Edges must have a ``weight`` column and both endpoints in ``nodes``. Each rank is a shared base
    rank plus the node's inflow, so only nodes with incoming edges take part in the iteration.
    Iteration stops when no rank changes by more than ``tolerance / 3`` times the base rank, which
    bounds the relative error of every rank by ``tolerance``.
    """
    node_count = max(nodes.count(), 1)
    inflow = col("inflow")
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.keep(edges)
        out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
        transition_weight = (damping * col("weight") / col("sent")).alias("share")
        transitions = scratch.keep(
            skew_join(edges, out_weights, "src").select("src", "dst", transition_weight)
        )
        in_weights = scratch.keep(
            transitions.groupBy("dst").agg(F.sum("share").alias("share"))
        )
        active_edges = skew_join(
            transitions, in_weights.select(col("dst").alias("src")), "src", "left_semi"
        )

        salting = Salting(transitions, "src")
        active_edges = salting.spread(active_edges)
        if not is_broadcastable(active_edges):
            # Partition the edges once so that each iteration shuffles only the inflows.
            active_edges = active_edges.repartition(*salting.keys).sortWithinPartitions(
                *salting.keys
            )
        active_edges.persist()
        try:
            base_rank, max_delta = 1 / node_count, float("inf")
            state = in_weights.select("dst", lit(0.0).alias("inflow"))
            while max_delta > base_rank * tolerance / 3:
                src_inflows = salting.copy(
                    state.select(col("dst").alias("src"), inflow)
                )
                # A broadcast join would send all inflows through the driver on every iteration.
                messages = active_edges.join(src_inflows.hint("merge"), salting.keys)
                parts = [
                    in_weights.select(
                        "dst", (col("share") * base_rank).alias("inflow")
                    ),
                    messages.select("dst", (col("share") * inflow).alias("inflow")),
                    state.select("dst", inflow.alias("before")),
                ]
                next_state = (
                    union_all(parts)
                    .groupBy("dst")
                    .agg(
                        F.sum(inflow).alias("inflow"),
                        (F.sum(inflow) - F.sum("before")).alias("change"),
                    )
                )
                state, metrics = scratch.keep_measured(
                    next_state, flowed=F.sum(inflow), change=F.max(F.abs("change"))
                )
                previous_base_rank, base_rank = (
                    base_rank,
                    (1 - (metrics["flowed"] or 0.0)) / node_count,
                )
                max_delta = abs(base_rank - previous_base_rank) + (
                    metrics["change"] or 0.0
                )
        finally:
            active_edges.unpersist()

        node_inflows = nodes.join(state, col("node") == col("dst"), "left")
        return materialize(
            node_inflows.select(
                "node", (coalesce(inflow, lit(0)) + base_rank).alias("rank")
            )
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _min_priority_node(node_column: str, seed: int) -> Column:
    priority = when(col(node_column).isNotNull(), xxhash64(lit(str(seed)), node_column))
    return min_by(node_column, priority)


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, dropping edges with an unlabelled endpoint."""
    labelled_edges = edges
    for endpoint in ("src", "dst"):
        labelled_edges = skew_join(
            labelled_edges,
            labels.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            sample_from=edges,
        )
    return labelled_edges


def _add_component_stats(labels: DataFrame) -> DataFrame:
    stats = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return skew_join(labels, stats, "label").select("node", "lowest", "size")


def _trim_sources_and_sinks(
    edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Drop edges from source nodes or to sink nodes; return the remaining edges and their count."""
    edges, edge_count = scratch.keep_counted(edges.select("src", "dst"))
    while edge_count:
        nodes_with_in_edges = edges.select(col("dst").alias("src")).distinct()
        nodes_with_out_edges = edges.select(col("src").alias("dst")).distinct()
        trimmed_edges = skew_join(edges, nodes_with_in_edges, "src", "left_semi")
        trimmed_edges = skew_join(
            trimmed_edges, nodes_with_out_edges, "dst", "left_semi", sample_from=edges
        )
        previous_count = edge_count
        edges, edge_count = scratch.keep_counted(trimmed_edges.select("src", "dst"))
        if previous_count - edge_count < previous_count * _MIN_TRIM_FRACTION:
            break
    return edges, edge_count


def _find_min_priority_reachable(
    edges: DataFrame, scratch: Scratch, seed: int
) -> DataFrame:
    """Find each node's lowest-priority ``ancestor`` and ``descendant``, including the node itself.

    Each node pulls labels from its neighbours and from its current best candidate (pointer
    jumping), so labels can propagate more than one edge per iteration along a long cycle.
    """
    directions = ("ancestor", "descendant")

    def build_lookups(
        df: DataFrame, requester_column: str, target_column: str, direction: str
    ) -> DataFrame:
        return df.select(
            col(requester_column).alias("asker"),
            col(target_column).alias("node"),
            lit(direction).alias("side"),
        )

    edge_lookups = [
        build_lookups(edges, "dst", "src", "ancestor"),
        build_lookups(edges, "src", "dst", "descendant"),
    ]
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    state = nodes.withColumns({direction: col("node") for direction in directions})
    while True:
        pointer_lookups = [
            build_lookups(state, "node", direction, direction)
            for direction in directions
        ]
        candidates = skew_join(
            union_all([*edge_lookups, *pointer_lookups]), state, "node"
        ).select(
            col("asker").alias("node"),
            *[
                when(col("side") == direction, col(direction)).alias(direction)
                for direction in directions
            ],
        )
        previous_state = state.withColumns(
            {f"old_{direction}": col(direction) for direction in directions}
        )
        best_labels = {
            direction: _min_priority_node(direction, seed) for direction in directions
        }
        change_count = sum(
            (best_labels[direction] != F.max(f"old_{direction}")).cast("int")
            for direction in directions
        )
        next_state = (
            union_all([previous_state, candidates])
            .groupBy("node")
            .agg(
                *[best_labels[direction].alias(direction) for direction in directions],
                change_count.alias("changes"),
            )
        )
        next_state, metrics = scratch.keep_measured(
            next_state, changes=F.sum("changes")
        )
        state = next_state.drop("changes")
        if not metrics["changes"]:
            return state
