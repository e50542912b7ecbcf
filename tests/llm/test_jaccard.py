import random
from fractions import Fraction

import numpy as np
import pytest

from quadmart.llm import incidence, jaccard, shards
from quadmart.llm.jaccard import (
    compute_overlap_matrix,
    similar_pairs,
    similarity_components,
)
from quadmart.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    assert_query_matches_sql,
    brute_force_component_ids,
    generate_text,
    create_documents_df,
    tokenise,
)
from tests.support import create_df, values


def shingles(text: str, width: int = 5) -> frozenset:
    words = tokenise(text.encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_clusters(texts: list[str], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(threshold)

    def is_similar(i: int, j: int) -> bool:
        return len(shingle_sets[i] & shingle_sets[j]) >= max(
            1, min_similarity * len(shingle_sets[i] | shingle_sets[j])
        )

    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_component_ids(len(texts), is_similar),
        )
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Repeatedly copy and mutate a few base texts so that many pairs are near any threshold."""
    rng = random.Random(seed)
    passage = tokenise(generate_text(99, 45))
    texts = [passage + tokenise(generate_text(n, 4 * n)) for n in range(6)]
    for _ in range(260):
        words = list(rng.choice(texts[: rng.choice([2, len(texts)])]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choice(
                [[], ["KA"], ["ka"], ["É"], ["é"]]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(5, "0.8", 512), (5, "0.8", 12), (2, "0.93", 20)],
)
def test_components_match_brute_force(
    wary_spark, monkeypatch, width, threshold, block_rows
):
    monkeypatch.setattr(shards, "_ENTRIES_PER_SHARD", 1_000)
    monkeypatch.setattr(incidence, "_SAMPLED_ONE_IN", 4)
    texts = generate_near_duplicates(block_rows)
    components_df = similarity_components(
        create_documents_df(wary_spark, texts),
        shingle_words=width,
        threshold=float(threshold),
        block_rows=block_rows,
    )

    expected = brute_force_clusters(texts, width, threshold)
    assert values(components_df.drop("text")) == expected
    assert 10 < len({component for *_, component in expected}) < 200


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(3)
    shingle_sets = list(map(shingles, texts))
    canonical_ids = [
        n
        for n, shingle_set in enumerate(shingle_sets)
        if shingle_sets.index(shingle_set) == n
    ]
    pairs = [(a, b) for a in canonical_ids for b in canonical_ids if a > b]
    scored = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]

    edges_df, duplicates_df = similar_pairs(
        create_documents_df(spark, texts), block_rows=30
    )

    assert values(edges_df) == [(a, b, score) for a, b, score in scored if score >= 0.8]
    assert values(duplicates_df) == [
        (n, shingle_sets.index(shingle_set))
        for n, shingle_set in enumerate(shingle_sets)
        if n not in canonical_ids
    ]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text(1, 100)
    original_fn = jaccard._seats_across
    assignment_counts = []
    texts = [
        f"{passage} {' '.join(f'{n}.{k}' for k in range(20))}" for n in range(2_000)
    ]
    texts.append(texts[7].rsplit(maxsplit=10)[0])

    def assignment_spy(*args):
        assignments_df = original_fn(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard, "_seats_across", assignment_spy)
    components_df = similarity_components(
        create_documents_df(spark, texts), block_rows=50
    )

    assert values(
        components_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == [(2_000, 7)]
    assert 2_000 < sum(assignment_counts) < 2_100


def test_overlap_matrix_matches_dense_product(monkeypatch):
    monkeypatch.setattr(jaccard, "_PANEL_COLUMNS", 16)
    rng = np.random.default_rng(5)
    dense = (rng.random((200, 300)) < rng.random(300) ** 6).astype(np.int64)

    assert np.array_equal(
        compute_overlap_matrix(dense.sum(axis=1), dense.nonzero()[1] * 7),
        dense @ dense.T,
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_text(1, 400_000)
    letters = "a b c d e f g h i".split()
    rows = [
        (None, "ka lo"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "ka lo"),
        (4, "ka lo"),
        (5, "KA\n\nLo "),
        (6, " ".join(letters)),
        (7, " ".join(letters[:8])),
        (8, " ".join(letters[:7])),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    schema = "doc_id long, text string, component_id string, columns int"
    documents_df = create_df(spark, [(*row, "x", 1) for row in rows], schema)
    actual = values(
        similarity_components(documents_df).drop("text"), "n_shingles", "component_id"
    )

    assert actual[:7] == [(0, None), (0, 1), (0, 2), (0, 3), (1, 4), (1, 4), (1, 4)]
    assert actual[7:10] == [(5, 6), (4, 6), (3, 8)]
    assert actual[11] == (actual[10][0] + 1, 9)


def test_handles_empty_input(spark):
    assert similarity_components(create_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_data):
    assert_query_matches_sql(spark, near_duplicate_components, medium_data)
