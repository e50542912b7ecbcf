from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadmart.llm import arrays
from quadmart.llm.edits import edit_distance
from quadmart.llm.frames import collect_bounded, most_frequent
from quadmart.llm.shards import BLOCK_SCHEMA, Shards, unpack
from quadmart.llm.texts import Words, iter_chunks
from tests.llm.corpus import levenshtein, tokenise
from tests.support import create_df, values


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é語\u00a0 \t\n\x0b\x0c\r\x1c", max_size=40), max_size=6
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenise(text)]

    assert words.counts.tolist() == [len(tokenise(text)) for text in texts]
    assert [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert (
        len({*zip(expected, words.hashes())})
        == len({*expected})
        == len({*words.hashes()})
    )


def test_chunking_does_not_split_texts():
    texts = ["a" * 30, None, "b" * 4, "", "c" * 4, "d" * 4, "e"]
    chunks = [
        c["text"].to_pylist()
        for c in iter_chunks([pa.record_batch({"text": texts})], size=8)
    ]

    assert sum(chunks, []) == texts
    assert len(chunks) == 3


def test_partial_counts_sum_to_total_counts(monkeypatch):
    monkeypatch.setattr(arrays, "_TALLIED_KEYS", 20)
    chunks = np.random.default_rng(1).integers(-15, 15, (9, 12))
    total = Counter()
    for keys, counts in arrays.iter_partial_counts(chunks):
        total.update(dict(zip(keys, counts)))

    assert total == Counter(chunks.ravel())


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab", max_size=9), st.text("abc", max_size=9), st.integers(0, 10))
def test_bounded_edit_distance(left, right, bound):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, bound) == (
        distance if distance <= bound else None
    )


@pytest.mark.parametrize("shards", [Shards(1), Shards(11), Shards(29, fan_out=4)])
def test_records_are_routed_to_their_shard_for_any_number_of_shuffle_rounds(
    spark, shards
):
    def partition_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shards.deal(ids % shards.count, ids, -(ids << 40))

    def to_record_batch(shard, ids, payload):
        return pa.record_batch(
            {"id": ids, "shard": np.full_like(ids, shard), "payload": payload}
        )

    blocks_df = spark.range(500, numPartitions=3).mapInArrow(
        partition_batches, BLOCK_SCHEMA
    )
    result_df = shards.apply(
        blocks_df, to_record_batch, "id long, shard long, payload long"
    )

    assert values(result_df) == [(n, n % shards.count, -(n << 40)) for n in range(500)]


def test_most_frequent_drops_ties_that_span_the_limit(spark):
    rows = [(1, "a", 9), (1, "b", 5), (1, "c", 5), (2, "d", 1), (2, "e", 1)]
    result = most_frequent(
        create_df(spark, rows, "kind int, name string, count long"), 2, by="kind"
    )

    assert sorted(result["name"].to_pylist()) == ["a", "d", "e"]


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_packing_omits_high_bytes_for_small_codes_mixed_with_hashes():
    rng, count = np.random.default_rng(0), 50_000
    hashes = rng.integers(-(2**63), 2**63, count)
    codes = rng.integers(0, 9_000, count) * 512
    column = np.where(rng.random(count) < 0.35, hashes, codes)
    column[:6] = 0, -1, 2**24 - 1, 2**24, -(2**63), 2**63 - 1

    blocks = Shards(1).deal(np.zeros_like(column), column)["block"]

    assert unpack(blocks)[0].tolist() == column.tolist()
    assert blocks.nbytes < 4.5 * count
