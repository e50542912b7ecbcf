"""Remove lines that duplicate an earlier line, either exactly or within a few word edits.

Near-duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A
variant of a line contains wildcards, each replacing a word or inserted between words. Two lines are
within k edits if and only if they share a variant with k wildcards. All lines that share a variant
are therefore near-duplicates, so each is compared only with the earliest, avoiding an all-pairs
comparison within the group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quadmart.llm.arrays import GOLDEN, lengths_to_offsets
from quadmart.llm.edits import bounded_edit_distance
from quadmart.llm.frames import join_results, document_key, workspace
from quadmart.llm.texts import Words, iter_chunks
from quadmart.operators.joins import skew_join
from quadmart.runtime.scratch import Scratch, materialize

_WILDCARD = np.ones(1, np.int64)
_VARIANTS_PER_BATCH = 500_000
_MAX_BROADCAST_LINES = 500_000


def deduplicate_lines(
    documents: DataFrame, *, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record them in ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is removed if
    any earlier line, even one that is itself removed, has the same words. It is also removed if
    both have at least ``min_words`` words and differ by at most ``max_edits`` word insertions,
    deletions or substitutions. Each ``removed_lines`` entry has the zero-based ``line_no``, the
    ``earlier_doc_id`` and ``earlier_line_no`` of the matching line, and the number of ``edits``.

    Lines without words are always retained, so null and empty texts are unchanged. Lines are
    compared in full regardless of length. Null ids sort first. Duplicate rows are treated as one
    document and get the same result, while different texts with the same id are ordered by hash.
    An existing ``removed_lines`` column is overwritten, and other columns are preserved. Empty
    input returns an empty DataFrame.
    """
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError("min_words must be more than twice max_edits")
    texts = documents.select(document_key("text").alias("document"), "text")

    with workspace(documents.sparkSession) as scratch:
        lines = scratch.keep(_compute_line_signatures(texts, max_edits, min_words))
        distinct_lines = scratch.keep(
            lines.groupBy("digest").agg(
                F.min("place").alias("place"),
                first("probes").alias("probes"),
                count("*").alias("copies"),
            )
        )
        duplicate_digests = distinct_lines.filter("copies > 1").select(
            "digest", col("place").alias("earlier")
        )
        duplicates = (
            skew_join(lines.select("digest", "place"), duplicate_digests, "digest")
            .filter(col("place") != col("earlier"))
            .select("place", "earlier", lit(0).alias("edits"))
        )
        if max_edits:
            candidates = _find_candidate_lines(texts, distinct_lines, scratch)
            duplicates = duplicates.union(
                _find_near_duplicates(candidates, max_edits, scratch)
            )
        entry = struct(
            "place.line_no",
            col("earlier.document.doc_id").alias("earlier_doc_id"),
            col("earlier.line_no").alias("earlier_line_no"),
            "edits",
        )
        removed_lines = sort_array(collect_set(entry)).alias("removed_lines")
        removals = materialize(duplicates.groupBy("place.document").agg(removed_lines))

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines.line_no"
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    text = when(isnull("removed_lines"), col("text")).otherwise(
        _apply_to_lines(drop_duplicate_lines)
    )
    return join_results(documents, document_key("text"), removals).withColumns(
        {"text": text, "removed_lines": coalesce("removed_lines", array())}
    )


def _compute_line_signatures(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the position (``place``), ``digest`` and blocking keys (``probes``) of non-blank lines."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row_indices = []
            line_nos = []
            digests = []
            probes = []
            for row_idx, text in enumerate(chunk["text"].cast(pa.binary()).to_pylist()):
                for line_no, line in enumerate((text or b"").split(b"\n")):
                    if words := line.split():
                        row_indices.append(row_idx)
                        line_nos.append(line_no)
                        digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                        probes.append(
                            _probe_hashes(words, max_edits)
                            if len(words) >= min_words
                            else []
                        )
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(
                        pa.array(row_indices, pa.int64())
                    ),
                    "line_no": pa.array(line_nos, pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                    "probes": pa.array(probes, pa.list_(pa.int64())),
                }
            )

    document_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {document_type}, line_no int, digest binary, probes array<long>"
    position = struct("document", "line_no").alias("place")
    return texts.mapInArrow(compute_signatures, schema).select(
        position, "digest", "probes"
    )


def _probe_hashes(words: list[bytes], max_edits: int) -> list[int]:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, one of them is unchanged and has
    either no more edits than segments before it, or no edits after it (Li et al., 2011).
    """
    probes = set()
    for width in {
        len(words) // (max_edits + 1),
        (len(words) - max_edits) // (max_edits + 1),
    }:
        starts = [
            (n, n * width + shift)
            for n in range(max_edits)
            for shift in range(-n, n + 1)
        ]
        for segment_idx, start in [*starts, (max_edits, len(words) - width)]:
            segment_text = b" ".join(words[start : start + width])
            probes.add(xxhash.xxh3_64_intdigest(segment_text, segment_idx) >> 1)
    return list(probes)


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return distinct lines that share a probe, with their ``text`` and an order-preserving ``rank``.

    Other lines cannot share a variant, and filtering them out avoids shuffling two keys per word.
    """
    probes = distinct_lines.select("place", explode("probes").alias("probe"))
    shared_probes = probes.groupBy("probe").count().filter("count > 1").select("probe")
    candidate_line_nos = (
        skew_join(probes, shared_probes, "probe", "left_semi")
        .groupBy("place.document")
        .agg(collect_set("place.line_no").alias("line_nos"))
    )

    def extract_candidates(lines: Column) -> Column:
        def build_line_struct(line_no: Column) -> Column:
            position = struct("document", line_no.alias("line_no"))
            return struct(position.alias("place"), get(lines, line_no).alias("text"))

        return transform("line_nos", build_line_struct)

    candidate_line_nos, metrics = scratch.keep_measured(
        candidate_line_nos, lines=F.sum(size("line_nos"))
    )
    if (metrics["lines"] or 0) <= _MAX_BROADCAST_LINES:
        candidate_line_nos = broadcast(candidate_line_nos)
    candidates = texts.join(candidate_line_nos, "document").select(
        inline(_apply_to_lines(extract_candidates))
    )
    sorted_candidates = scratch.keep(candidates).distinct().orderBy("place", "text")
    return scratch.keep(
        sorted_candidates.withColumn("rank", monotonically_increasing_id())
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Match each line to the earliest preceding line within ``max_edits``.

    Return the two positions as ``place`` and ``earlier``, and their edit distance as ``edits``.
    """

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            ranks = []
            keys = []
            n_buffered = 0
            lines = np.split(words.hashes(), words.first[1:-1])
            for rank, line in zip(chunk["rank"].to_pylist(), lines):
                for hashes in _variant_hashes(line, max_edits):
                    if n_buffered > _VARIANTS_PER_BATCH:
                        yield _build_variant_batch(ranks, keys)
                        ranks, keys, n_buffered = [], [], 0
                    ranks.append(rank)
                    keys.append(hashes)
                    n_buffered += len(hashes)
            yield _build_variant_batch(ranks, keys)

    variant_rows = candidates.select("rank", "text").mapInArrow(
        generate_variants, "rank long, variant long"
    )
    variants = scratch.keep(variant_rows)
    rank_ranges = variants.groupBy("variant").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high")
    )
    shared_variants = skew_join(
        variants, rank_ranges.filter("low < high").drop("high"), "variant"
    )
    pairs = scratch.keep(
        shared_variants.filter("low < rank").select("rank", "low").distinct()
    )

    earlier_lines = candidates.select("rank", "place", "text").toDF(
        "low", "earlier", "earlier_text"
    )
    text_pairs = skew_join(
        pairs.join(candidates, "rank"), earlier_lines, "low", sample_from=pairs
    )
    edit_distance = bounded_edit_distance(
        col("text"), col("earlier_text"), max_edits, bytes.split
    )
    verified_match = when(isnotnull("edits"), struct("earlier", "edits"))
    earliest_matches = (
        text_pairs.withColumn("edits", edit_distance)
        .groupBy("place")
        .agg(F.min(verified_match).alias("match"))
    )
    return earliest_matches.filter(isnotnull("match")).select("place", "match.*")


def _variant_hashes(word_hashes: np.ndarray, n_wildcards: int) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all variants of a line with ``n_wildcards`` wildcards."""
    if n_wildcards > 1:
        for i in range(len(word_hashes) + 1):
            for n_deleted in (0, 1):
                variant = np.concatenate(
                    [word_hashes[:i], _WILDCARD, word_hashes[i + n_deleted :]]
                )
                yield from _variant_hashes(variant, n_wildcards - 1)
        return
    powers = np.cumprod(np.full(len(word_hashes) + 1, GOLDEN))
    prefix = lengths_to_offsets(word_hashes * powers[:-1])
    prefix_with_wildcard = prefix + _WILDCARD * powers
    suffix = prefix[-1] - prefix
    yield np.concatenate(
        [prefix_with_wildcard[:-1] + suffix[1:], prefix_with_wildcard + suffix * GOLDEN]
    )


def _build_variant_batch(ranks: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    rank = np.repeat(ranks, [len(hashes) for hashes in keys])
    return pa.record_batch({"rank": rank, "variant": np.concatenate(keys)})


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``text``.

    Binding the array to a lambda variable ensures the text is split only once.
    """
    return get(transform(array(split("text", "\n")), func), 0)
