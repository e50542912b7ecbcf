import json
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from quadmart.llm import tokenizer as tokenizer_module
from quadmart.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from quadmart.llm.token_counts import CACHE_TABLE, count_tokens
from quadmart.llm.tokenizer import Tokenizer
from quadmart.sources.store import Store
from tests.llm.corpus import generate_text, read_table_rows, create_documents_df
from tests.support import create_df, values

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,.,  '!1aZsΣİßé語😀\0\x1c\x7f\x85\u00a0\u0301\u2003\u2028\u3000",
    *["'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>", "<|", "\n\n", "..."],
]


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    if tokenizer.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content
        ).encode(texts)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def awkward_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(2_000)
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "piece_bpe_32k.model"]
)
def test_token_ids_match_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_FRAGMENTS", 4_000)
    tokenizer = Tokenizer.load(name)
    encode = tokenizer.encoder()

    for texts in [[""], ["a"], *map(awkward_texts, range(5))]:
        assert encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer, texts
        )


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Tokenizer.load(COUNTING_TOKENIZER).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer("tokenizers", json.dumps(config).encode())
    texts = awkward_texts(9)

    assert tokenizer.encoder()(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, target):
    counting_tokenizer = Tokenizer.load(COUNTING_TOKENIZER)
    packing_tokenizer = Tokenizer.load(PACKING_TOKENIZER)

    def count_and_get_cache_state(tokenizer: Tokenizer, *texts: str) -> tuple[int, int]:
        counts = values(
            count_tokens(create_documents_df(spark, texts), tokenizer, target),
            "n_tokens",
        )
        assert counts == list(map(len, reference_token_ids(tokenizer, texts)))
        store = Store(spark, target)
        return store.read(CACHE_TABLE).count(), store.version

    assert count_and_get_cache_state(
        counting_tokenizer, "Ka  lo", "Ka  lo", "mi ren tu"
    ) == (2, 1)
    assert count_and_get_cache_state(counting_tokenizer, "mi ren tu", "Ka  lo") == (
        2,
        1,
    )
    assert count_and_get_cache_state(counting_tokenizer, "mi ren tu", "sa", "sa") == (
        3,
        2,
    )
    assert count_and_get_cache_state(packing_tokenizer, "Ka  lo") == (4, 3)


def test_cache_hit_returns_cached_count(spark, target):
    documents_df = create_documents_df(spark, ["ka lo"])
    tokenizer = Tokenizer.load(COUNTING_TOKENIZER)
    count_tokens(documents_df, tokenizer, target)
    store = Store(spark, target)
    # Store an intentionally wrong count to verify that the result comes from the cache.
    modified_cache_df = store.read(CACHE_TABLE).selectExpr(
        "digest", "99L AS n_tokens", "tokenizer"
    )
    store.save(CACHE_TABLE, modified_cache_df)

    assert values(count_tokens(documents_df, tokenizer, target), "n_tokens") == [99]


def test_handles_edge_case_rows(wary_spark):
    tokenizer = Tokenizer.load(COUNTING_TOKENIZER)
    long_text = generate_text(1, 400_000)
    rows = [
        (None, "é", 1),
        (1, None, 1),
        (2, "", 1),
        (3, "a b", 1),
        (3, "a b", 1),
        (4, long_text, None),
    ]
    documents_df = create_df(wary_spark, rows, "doc_id long, text string, digest int")

    assert values(count_tokens(documents_df, tokenizer)) == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 2),
        (3, 3, 2),
        (4, len(long_text), len(reference_token_ids(tokenizer, [long_text])[0])),
    ]
    assert count_tokens(documents_df.limit(0), tokenizer).collect() == []


def test_query_counts_match_reference_tokenizer(spark, small_data):
    rows = read_table_rows(small_data, "documents")
    expected_ids = reference_token_ids(
        Tokenizer.load(COUNTING_TOKENIZER), [row["text"] for row in rows]
    )

    assert values(document_token_counts(spark, small_data)) == sorted(
        (row["doc_id"], len(row["text"].encode()), len(token_ids), len(token_ids) > 512)
        for row, token_ids in zip(rows, expected_ids)
    )
