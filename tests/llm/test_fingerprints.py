import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, avg, col

from quadmart.llm.edits import edit_distance
from quadmart.llm.fingerprints import (
    EditBound,
    cluster_by_edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from quadmart.llm.queries import edit_duplicate_classes
from tests.llm.corpus import (
    brute_force_component_ids,
    levenshtein,
    generate_text,
    read_table_rows,
    create_documents_df,
)
from tests.support import create_df, values


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "ж", "ж" + text[pos]]) + text[pos + 1 :]
    return text


def mean_similarity(spark, pairs: list[tuple[str, str]]) -> float:
    fingerprints_df = create_df(spark, pairs, "one string, other string").select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    return fingerprints_df.agg(
        avg(fingerprint_similarity(col("one"), col("other")))
    ).first()[0]


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_text(n, 600) for n in range(40)]
    pair_groups = [
        [(text, apply_random_edits(text, k, k)) for text in texts]
        for k in (0, 2, 40, 400)
    ]
    similarities = [mean_similarity(spark, pairs) for pairs in pair_groups]

    assert similarities[0] == 1 and similarities[1] > 0.95
    assert similarities == sorted(similarities, reverse=True) and similarities[3] < 0.6
    assert mean_similarity(spark, list(zip(texts, texts[1:]))) < 0.25


def test_fingerprint_tolerates_prefix_insertion_and_detects_suffix_changes(spark):
    texts = [generate_text(n, 30_000) for n in range(3)]

    assert mean_similarity(spark, [(text, "x" + text) for text in texts]) > 0.95
    half_changed = [
        (text, text[: len(text) // 2] + text[len(text) // 2 :].upper())
        for text in texts
    ]
    assert mean_similarity(spark, half_changed) == pytest.approx(0.5, abs=0.12)


def test_fingerprint_is_independent_of_partitioning(spark):
    texts = [generate_text(n, 5 * n) for n in range(30)]
    documents_df = create_documents_df(spark, texts)
    fingerprint_col = fingerprint("text").alias("f")
    coalesced_df = documents_df.coalesce(1).select("doc_id", fingerprint_col)
    repartitioned_df = documents_df.repartition(16).select("doc_id", fingerprint_col)

    assert values(coalesced_df) == values(repartitioned_df)
    assert len({*values(coalesced_df, "f")}) == len(texts)


def test_clusters_contain_every_verified_pair_that_shares_a_band(spark):
    texts = [generate_text(n, 12) for n in range(4)]
    for n in range(70):
        texts.append(apply_random_edits(texts[n // 2], n % 5, n))
    rows = values(
        cluster_by_edit_distance(
            create_documents_df(spark, texts), max_edits=2, band_bits=8
        )
    )
    bands = np.array([list(bytes.fromhex(row[1])) for row in rows])
    similar_pairs = {
        (a, b)
        for a in range(74)
        for b in range(a)
        if levenshtein(texts[a], texts[b]) <= 2
    }
    band_matches = {(a, b) for a, b in similar_pairs if (bands[a] == bands[b]).any()}

    assert [row[2] for row in rows] == brute_force_component_ids(
        len(texts), lambda *pair: pair in band_matches
    )
    assert len(band_matches) >= 0.9 * len(similar_pairs) > 30


def test_clusters_near_duplicates_with_a_common_prefix_at_every_length(spark):
    prefix = generate_text(1, 2_000)
    suffixes = [chr(ord("A") + n) * (20 + n) for n in range(14)]
    texts = [prefix + suffix + extra for suffix in suffixes for extra in ("", "???")]
    clusters_df = cluster_by_edit_distance(
        create_documents_df(spark, texts), max_edits=3
    )

    assert values(clusters_df, "class_id") == [n - n % 2 for n in range(len(texts))]


def test_edit_distance_is_exact_for_small_and_large_distances():
    for n in range(200):
        text = generate_text(n, 1 + n % 25)
        edited = apply_random_edits(text, n % len(text), n)
        distance = levenshtein(text, edited)

        assert (
            edit_distance(text, edited, distance)
            == edit_distance(edited, text, 999)
            == distance
        )
        assert not distance or edit_distance(text, edited, distance - 1) is None


def test_length_buckets_cover_every_length_within_the_edit_bound(spark):
    bound = EditBound()
    left = col("one")
    right = col("other")
    lengths_df = (
        spark.range(1_500).toDF("one").crossJoin(spark.range(1_500).toDF("other"))
    )
    within_bound_df = lengths_df.filter(
        "abs(one - other) <= greatest(16, greatest(one, other) div 5)"
    )

    assert (
        within_bound_df.filter(
            ~array_contains(bound.reach(left), bound.cell(right))
        ).count()
        == 0
    )


def test_near_duplicates_that_share_a_band_are_clustered_at_any_length(
    spark, medium_data
):
    results = {
        row.doc_id: row for row in edit_duplicate_classes(spark, medium_data).collect()
    }
    shingles, bands = {}, {}
    for row in read_table_rows(medium_data, "documents"):
        words, fingerprint_hex = row["text"].split(), results[row["doc_id"]].fingerprint
        shingles[row["doc_id"]] = {*zip(*(words[n:] for n in range(5)))}
        bands[row["doc_id"]] = {
            (pos, fingerprint_hex[pos : pos + 8]) for pos in range(0, 128, 8)
        }
    near_duplicates = [
        (a, b)
        for a, b in combinations(results, 2)
        if bands[a] & bands[b]
        and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) > 0
    ]

    assert len(near_duplicates) > 10
    assert [
        (a, b) for a, b in near_duplicates if results[a].class_id != results[b].class_id
    ] == []


def test_handles_null_empty_duplicate_and_long_documents(wary_spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, "ka"),
        (3, "ka"),
        (4, long_text),
        (5, f"é{long_text}"),
    ]
    documents_df = create_df(
        wary_spark, [(*row, 1) for row in rows], "doc_id long, text string, node int"
    )
    results = values(cluster_by_edit_distance(documents_df))

    assert [class_id for *_, class_id in results] == [None, 1, 1, 3, 3, 4, 4]
    assert results[1][1] == results[2][1] == "0" * 128


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_edit_distance(create_documents_df(spark, [])).collect() == []


def test_query_clusters_exact_duplicates(spark, small_data):
    class_ids = dict(
        values(edit_duplicate_classes(spark, small_data), "doc_id", "class_id")
    )
    pairs = {
        (row["text"], class_ids[row["doc_id"]])
        for row in read_table_rows(small_data, "documents")
    }

    assert (
        len(pairs) == len(dict(pairs)) >= len({*class_ids.values()}) > 0.9 * len(pairs)
    )
