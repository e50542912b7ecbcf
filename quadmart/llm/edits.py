"""Bounded edit distance for verifying near-duplicate texts."""

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate number of DP cells that Myers' algorithm computes in the time of one diagonal step.
_CELLS_PER_STEP = 5_000


def edit_distance(left: Sequence, right: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Tracks the furthest-reaching point on each diagonal for each edit count (Ukkonen, 1985), so
    runtime is linear in the input length for a fixed bound. It is quadratic in the edit count, so
    large counts fall back to computing the full DP matrix with Myers' algorithm.
    """
    if left == right:
        return 0
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return None
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        if edits**2 > len(left) // 2 + len(left) * len(right) // _CELLS_PER_STEP:
            distance = _myers_distance(left, right)
            return distance if distance <= max_edits else None
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            moves = [(diagonal - 1, 0), (diagonal, 1), (diagonal + 1, 1)]
            end = min(len(left), len(right) - diagonal)
            pos = min(
                end, max(previous[src] + step for src, step in moves if src in previous)
            )
            while pos < end and left[pos] == right[pos + diagonal]:
                pos += 1
            furthest[diagonal] = pos
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def _myers_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with bit vectors of DP column deltas (Myers, 1999)."""
    match_masks = defaultdict(int)
    for pos, token in enumerate(left):
        match_masks[token] |= 1 << pos
    mask = (1 << len(left)) - 1
    v_pos, v_neg = mask, 0
    for token in right:
        match_or_neg = match_masks[token] | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos) ^ v_pos | match_or_neg
        h_pos = (v_neg | (diag_zero | v_pos) ^ mask) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | (diag_zero | h_pos) ^ mask) & mask
        v_neg = h_pos & diag_zero & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def bounded_edit_distance(
    left: Column,
    right: Column,
    max_edits: int,
    tokenize: Callable[[bytes], Sequence],
    max_ratio: float = 0,
) -> Column:
    """Compute the ``edit_distance`` of two text columns, applying ``tokenize`` to their UTF-8 bytes.

    The bound is the larger of ``max_edits`` and ``max_ratio`` times the longer text's token count.
    Returns null if either text is null or the distance exceeds the bound.
    """

    def compute_distance(a: Sequence, b: Sequence) -> int | None:
        return edit_distance(a, b, max(max_edits, int(max_ratio * max(len(a), len(b)))))

    def compute_batch_distances(
        left_texts: pa.Array, right_texts: pa.Array
    ) -> pa.Array:
        distances = [
            None if None in pair else compute_distance(*map(tokenize, pair))
            for pair in zip(left_texts.to_pylist(), right_texts.to_pylist())
        ]
        return pa.array(distances, pa.int32())

    return arrow_udf(compute_batch_distances, "int")(
        left.cast("binary"), right.cast("binary")
    )
