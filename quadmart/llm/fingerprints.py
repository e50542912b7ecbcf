"""Text fingerprints whose Hamming distance tracks edit distance.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016): a random walk scans the text and
either stays or advances, based on a random bit that depends only on the step and the current
character. An insertion or deletion misaligns two walks until they resynchronize on the same
character, after which they agree again.

Each fingerprint bit hashes the character that one walk reads at one step. Steps are chosen from the
whole walk by reservoir sampling with shared randomness, so texts of similar length sample the same
steps.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    char_length,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    lower,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

from quadmart.llm.arrays import lengths_to_offsets, hash_keys
from quadmart.llm.edits import bounded_edit_distance
from quadmart.llm.frames import sanitize_text, workspace
from quadmart.llm.texts import make_text_udf
from quadmart.operators.graphs import connected_components
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import Scratch, materialize

_NUM_WALKS = 4
_BITS_PER_WALK = 128
_FINGERPRINT_BITS = _NUM_WALKS * _BITS_PER_WALK
_END_SYMBOL = 0
_STEPS_PER_BATCH = 256
_SCALAR_WALKER_THRESHOLD = 24
_CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class EditBound:
    """Edit distance threshold: the larger of ``least`` and ``share`` times the longer length."""

    least: int = 16
    share: float = 0.2

    def __post_init__(self):
        if self.least < 0 or not 0 <= self.share < 1:
            raise ValueError(
                "a bound is at least 0 edits, and a share from 0 to below 1"
            )

    def at(self, length: Column) -> Column:
        """Return the maximum edits allowed when the longer text has ``length`` characters."""
        return greatest(lit(self.least), floor(length * self.share))

    def cell(self, length: Column) -> Column:
        """Return the index of the bin containing ``length``. Bins widen as the bound grows."""
        scaled = length / (2 * self.least + 1)
        return floor(log1p(scaled * self.share) / self.share if self.share else scaled)

    def reach(self, length: Column) -> Column:
        """Return the few length bins that can contain near duplicates of a text of ``length``."""
        min_length = greatest(length - self.at(length), lit(0))
        max_length = greatest(length + self.least, ceil(length / (1 - self.share)))
        return sequence(self.cell(min_length), self.cell(max_length))


def fingerprint(text: Column | str, seed: int = 0) -> Column:
    """Return a 128-digit hex fingerprint of a full text of any length. Null is treated as empty.

    The result depends only on the text and ``seed``, so equal texts have equal fingerprints.
    """
    embed = make_text_udf(
        lambda texts: _compute_fingerprints(texts, seed), "binary", _CHUNK_BYTES
    )
    return lower(F.hex(embed(sanitize_text(text))))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the chance-corrected Hamming similarity of two fingerprints, from 0 to 1."""
    hex_pairs = zip(_split_fingerprints(left, 32), _split_fingerprints(right, 32))
    int_pairs = [
        [conv(part, 16, 10).cast("long") for part in pair] for pair in hex_pairs
    ]
    hamming_distance = sum(bit_count(a.bitwiseXOR(b)) for a, b in int_pairs)
    return greatest(1 - 2 * hamming_distance / _FINGERPRINT_BITS, lit(0.0))


def lsh_band_keys(fingerprints: Column, band_bits: int = 32) -> Column:
    """Return an LSH key per band of ``band_bits`` bits. Near duplicates are likely to share one."""
    bands = enumerate(_split_fingerprints(fingerprints, band_bits))
    return array(*[concat(lit(f"{index}:"), band) for index, band in bands])


def char_edit_distance(left: Column, right: Column, bound: EditBound) -> Column:
    """Return the edit distance of two texts in code points, or null if it exceeds ``bound``."""
    return bounded_edit_distance(left, right, bound.least, bytes.decode, bound.share)


def cluster_by_edit_distance(
    documents: DataFrame,
    *,
    max_edits: int | None = None,
    band_bits: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id`` (its cluster's lowest ID).

    Clusters are connected components. Two texts have an edge if they share an LSH bucket and are
    within an ``EditBound``: by default, the larger of 16 edits and 20% of the longer text's length.
    Pass ``max_edits`` to use a fixed bound for all lengths.

    Each distinct text is first verified against the representative of each of its buckets. Only
    texts left outside the representative's cluster are then compared with other bucket members,
    and only with those of similar length. Use wider bands for billions of documents, where narrow
    bands start to collide by chance.

    Null text is treated as empty. Rows with null or duplicate IDs are clustered by text as usual,
    and ``class_id`` is null if every ID in the cluster is null. Extra columns are ignored, and
    empty input produces empty output.
    """
    bound = EditBound() if max_edits is None else EditBound(max_edits, share=0)
    with workspace(documents.sparkSession) as scratch:
        node = unhex(sha2(sanitize_text(), 256)).alias("node")
        docs = documents.select("doc_id", node, sanitize_text().alias("text"))
        texts = docs.drop("doc_id").dropDuplicates(["node"])
        texts = scratch.keep(texts.withColumn("fingerprint", fingerprint("text", seed)))
        band = explode(lsh_band_keys(col("fingerprint"), band_bits)).alias("band")
        members = texts.select("node", char_length("text").alias("size"), band)
        agg_exprs = [F.min("node").alias("first"), count("*").alias("texts")]
        buckets = members.groupBy("band").agg(*agg_exprs)
        members = scratch.keep(
            skew_join(members, buckets.filter("texts > 1").drop("texts"), "band")
        )
        edges = _verify_pairs(members.select("node", "first"), texts, bound, scratch)

        clusters = connected_components(edges)
        labeled = _label(
            _label(members, "node", clusters, "class"), "first", clusters, "first_class"
        )
        pairs = _unmatched_candidate_pairs(scratch.keep(labeled), bound)
        clusters = connected_components(
            edges.union(_verify_pairs(pairs, texts, bound, scratch))
        )

        labels = _label(texts.select("node", "fingerprint"), "node", clusters, "class")
        docs = scratch.keep(skew_join(scratch.keep(docs.drop("text")), labels, "node"))
        cluster_ids = docs.groupBy("class").agg(F.min("doc_id").alias("class_id"))
        return materialize(
            skew_join(docs, cluster_ids, "class").select(
                "doc_id", "fingerprint", "class_id"
            )
        )


def _split_fingerprints(fingerprints: Column, bits: int) -> list[Column]:
    if bits % 4 or _BITS_PER_WALK % bits:
        raise ValueError(f"a band is 4, 8, ... or {_BITS_PER_WALK} bits")
    return [
        substring(fingerprints, offset // 4 + 1, bits // 4)
        for offset in range(0, _FINGERPRINT_BITS, bits)
    ]


def _unmatched_candidate_pairs(members: DataFrame, bound: EditBound) -> DataFrame:
    """Pair each unmatched text (``stray``) with every candidate ``node`` in its LSH bucket.

    A text is unmatched if it is outside the cluster of its bucket's representative. Buckets are
    split into length bins, and only a few bins can contain a match, so the join skips the rest of
    the bucket without missing any edges.
    """
    length = col("size")
    unmatched_length = col("stray_size")
    bin_key = xxhash64("band", bound.cell(length))
    probe_key = explode(
        transform(bound.reach(length), lambda bin_id: xxhash64("band", bin_id))
    )
    unmatched = members.filter("class != first_class").select(
        probe_key, "node", "class", "size"
    )
    candidates = members.filter("node != first").select(
        bin_key.alias("cell"), "node", "class", "size"
    )
    pairs = skew_join(
        candidates, unmatched.toDF("cell", "stray", "stray_class", "stray_size"), "cell"
    )
    pairs = pairs.filter(
        F.abs(length - unmatched_length) <= bound.at(greatest(length, unmatched_length))
    )
    return pairs.filter("class != stray_class").select("node", "stray")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, bound: EditBound, scratch: Scratch
) -> DataFrame:
    """Deduplicate the node ``pairs`` and keep those whose edit distance is within ``bound``."""
    endpoints = [
        F.least(*pairs.columns).alias("src"),
        greatest(*pairs.columns).alias("dst"),
    ]
    joined = pairs = scratch.keep(
        pairs.select(*endpoints).filter("src != dst").distinct()
    )
    for endpoint in ("src", "dst"):
        endpoint_texts = texts.select("node", "text").toDF(endpoint, f"{endpoint}_text")
        joined = skew_join(joined, endpoint_texts, endpoint, sample_from=pairs)
    edits = char_edit_distance(col("src_text"), col("dst_text"), bound).alias("edits")
    return scratch.keep(joined.select("src", "dst", edits)).dropna().drop("edits")


def _label(
    df: DataFrame, node_col: str, clusters: DataFrame, label_col: str
) -> DataFrame:
    joined = skew_join(
        df,
        clusters.select("node", "lowest").toDF(node_col, label_col),
        node_col,
        "left",
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))


def _compute_fingerprints(texts: pa.Array, seed: int) -> pa.Array:
    """Fingerprint all texts in lockstep. Each walker runs one walk to the end of one text."""
    symbols, starts = _encode_symbols(texts)
    walker_ids = np.arange(len(texts) * _NUM_WALKS)
    positions = np.repeat(starts, _NUM_WALKS)
    bits = np.zeros((_BITS_PER_WALK, len(walker_ids)), np.uint8)
    for step, move_bits, sampled in _iter_random_batches(seed):
        is_active = np.frombuffer(symbols, np.uint8)[positions] != _END_SYMBOL
        walker_ids = walker_ids[is_active]
        positions = positions[is_active]
        if not len(walker_ids):
            break
        walk_offsets = walker_ids % _NUM_WALKS * 256
        if len(sampled):
            symbol_idx = walk_offsets + np.frombuffer(symbols, np.uint8)[positions]
            keys = (step * _BITS_PER_WALK + sampled[:, None]) * (
                256 * _NUM_WALKS
            ) + symbol_idx
            bits[sampled[:, None], walker_ids] = hash_keys(keys) & 1
        positions = _advance_walkers(symbols, positions, walk_offsets, move_bits)
    return pa.array(
        [row.tobytes() for row in np.packbits(bits.T).reshape(len(texts), -1)]
    )


def _encode_symbols(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Encode the texts into one buffer and return it with each text's start offset.

    Code points are mapped to 1..255, and each text is terminated by ``_END_SYMBOL``.
    """
    parts = []
    for text in texts:
        code_points = np.frombuffer(text.as_py().encode("utf-32-le"), "<u4")
        parts.append(
            (code_points - code_points // 255 * 255 + 1).astype(np.uint8).tobytes()
            + bytes([_END_SYMBOL])
        )
    return b"".join(parts), lengths_to_offsets([len(part) for part in parts])[:-1]


def _iter_random_batches(seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches of shared randomness indefinitely.

    Each batch holds its start step, the move bits for its steps, and the indices of the fingerprint
    bits to sample at the start step.
    """
    rng = np.random.default_rng(seed)
    step = 0
    next_sample_step = np.zeros(_BITS_PER_WALK, np.int64)
    while True:
        sampled = np.flatnonzero(next_sample_step == step)
        next_sample_step[sampled] = (step + 1) / (1 - rng.random(len(sampled)))
        num_steps = min(next_sample_step.min() - step, _STEPS_PER_BATCH)
        random_bytes = np.frombuffer(
            rng.bytes(num_steps * _NUM_WALKS * 256 // 8), np.uint8
        )
        move_bits = np.unpackbits(random_bytes).reshape(num_steps, _NUM_WALKS * 256)
        move_bits[:, _END_SYMBOL::256] = 0
        yield step, move_bits, sampled
        step += num_steps


def _advance_walkers(
    symbols: bytes,
    positions: np.ndarray,
    walk_offsets: np.ndarray,
    move_bits: np.ndarray,
) -> np.ndarray:
    """Run one step per row of ``move_bits``. A scalar loop is faster when few walkers remain."""
    if len(positions) > _SCALAR_WALKER_THRESHOLD:
        read_symbols = np.frombuffer(symbols, np.uint8).take
        for row in move_bits:
            positions = positions + row.take(walk_offsets + read_symbols(positions))
        return positions
    flat_bits, new_positions = move_bits.tobytes(), []
    for pos, walk_offset in zip(positions.tolist(), walk_offsets.tolist()):
        for row in range(walk_offset, len(flat_bits), move_bits.shape[1]):
            pos += flat_bits[row + symbols[pos]]
        new_positions.append(pos)
    return np.array(new_positions)
