from collections import Counter, defaultdict

import numpy as np
import pytest

from quadmart.llm.mixing import mix_sources, permute, source_targets
from quadmart.llm.queries import source_mix_usage
from tests.llm.corpus import generate_text, read_table_rows, tokenise
from tests.support import create_df, values

SCHEMA = "doc_id long, source string, text string"
# Each word encodes its document ID and its position in that document.
ROWS = [
    (n, source, " ".join(f"{n}.{pos}" for pos in range(n * 7 % 60)))
    for n, source in enumerate(["big", "big", "big", "small", None] * 40)
]
SETTINGS = {
    "weights": {"big": 1, "small": 5, None: 1},
    "block_words": 16,
    "shard_blocks": 50,
}


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(create_df(spark, ROWS, SCHEMA), **SETTINGS)


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 35, "c": 155, None: 0}

    assert source_targets(sizes, (3, 1, 2), 1.5, 2) == {
        "a": 20,
        "b": 70,
        "c": 210,
        None: 0,
    }
    assert source_targets(sizes, {"a": 1, "b": 1}, 1, 1) == {
        "a": 10,
        "b": 35,
        "c": 0,
        None: 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000])
def test_permute_is_bijective_and_depends_on_key(size):
    index = np.arange(size)
    first, second = (
        permute(index, np.full(size, size), np.full(size, key)) for key in (1, 9)
    )

    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_each_source_meets_exact_target_word_count(mixture):
    totals = (
        mixture.usage()
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )

    assert all(sampled_words == round(target) for *_, target, sampled_words in totals)
    assert {
        source: round(sampled_words / size, 1)
        for source, size, _, sampled_words in totals
    } == {
        "big": 0.5,
        "small": 2,
        None: 1.5,
    }


def test_block_and_document_word_counts_match_plan(mixture):
    blocks = values(mixture.blocks())
    block_word_counts = Counter(
        word for *_, texts in blocks for text in texts for word in tokenise(text)
    )
    document_word_counts = Counter(
        tokenise(" ".join(values(mixture.documents(), "text")))
    )
    counts_by_doc_id = Counter(
        int(word.partition(".")[0]) for word in block_word_counts.elements()
    )

    assert (
        block_word_counts == document_word_counts
        and max(block_word_counts.values()) == 2
    )
    assert counts_by_doc_id == Counter(dict(values(mixture.usage(), "doc_id", "taken")))
    assert [block[:2] for block in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert sum(len(tokenise(" ".join(texts))) != 16 for *_, texts in blocks) <= 6

    sources_by_shard = defaultdict(list)
    for shard, _, source, *_ in blocks:
        sources_by_shard[shard].append(source)
    small_source_counts = [
        sources.count("small")
        for sources in sources_by_shard.values()
        if len(sources) == 50
    ]
    assert 5 < min(small_source_counts) < max(small_source_counts) < 35


def test_plan_depends_on_seed_but_not_partitioning(wary_spark, mixture):
    shuffled_df = create_df(wary_spark, ROWS[::-1], SCHEMA).repartition(7)

    assert values(mix_sources(shuffled_df, **SETTINGS).spans) == values(mixture.spans)
    assert values(mix_sources(shuffled_df, **SETTINGS, seed=1).spans) != values(
        mixture.spans
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (None, None, " é\tb\n"),
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "c d"),
        (3, "a", "c d"),
    ]
    rows += [(3, "a", "e f"), (4, "b", long_text), (5, "empty", None)]
    documents_df = create_df(
        spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, document int, size int"
    )
    mixture = mix_sources(documents_df, [1], volume=2)

    usage = values(mixture.usage(), "doc_id", "size", "taken")
    assert usage[:5] == [(None, 2, 4), (1, 0, 0), (2, 0, 0), (3, 2, 4), (3, 2, 4)]
    assert usage[5:] == [(4, 300_000, 600_000), (5, 0, 0)]
    assert values(mixture.documents()) == [
        (*rows[n], 1, 2) for n in (0, 0, 3, 3, 5, 5, 6, 6)
    ]

    empty_mixture = mix_sources(documents_df.limit(0), [1])
    assert empty_mixture.usage().collect() == empty_mixture.documents().collect() == []


def test_query_meets_source_targets(spark, medium_data):
    usage = source_mix_usage(spark, medium_data).collect()
    rows = read_table_rows(medium_data, "documents")
    sizes = {row["doc_id"]: len(tokenise(row["text"])) for row in rows}
    targets = {row.source: row.target for row in usage}

    assert {row.doc_id: row.size for row in usage} == sizes
    assert all(row.taken <= 2 * row.size for row in usage)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
