import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_if, expr

from quadmart.llm.language_id import LanguageIdentifier
from quadmart.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, generate_text, create_documents_df
from tests.support import create_df, values

SCHEMA = "lang string, text string"
TRAINING = [
    (lang, generate_text(n, 1 + 9 * n, lang)) for lang in SYLLABLES for n in range(8)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM-C code length in bits, byte by byte, with explicit exclusion after each escape."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                context_counts[data[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in reversed(range(min(order, pos) + 1)):
            if counts := context_counts[data[pos - length : pos]]:
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference(spark, order):
    model = LanguageIdentifier.fit(
        create_df(spark, TRAINING, SCHEMA).repartition(3), order=order
    )
    texts = [
        "k",
        "",
        generate_text(50, 30),
        "ka",
        generate_text(51, 30, "south"),
        "Unseen 語\0 kalo",
        "",
    ]

    for lengths, text in zip(model.code_lengths(pa.array(texts)), texts):
        corpora = [[t for lang, t in TRAINING if lang == name] for name in model.trees]
        assert lengths == pytest.approx(
            [reference_code_length(corpus, text, order) for corpus in corpora]
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    model = LanguageIdentifier.fit(create_df(spark, TRAINING, SCHEMA), max_nodes=120)
    texts = [b"kal", *[b"kal" + bytes([byte]) for byte in range(256)]]
    lengths = model.code_lengths(pa.array(texts))

    assert (2 ** (lengths[0] - lengths[1:])).sum(axis=0) == pytest.approx([1, 1])


def test_handles_edge_case_rows(spark):
    model = LanguageIdentifier.fit(
        create_df(spark, [*TRAINING, (None, "x"), ("west", None)], SCHEMA)
    )
    south_text = generate_text(60, 20, "south")
    texts = [None, "", "12 ?!", south_text, south_text, generate_text(61, 500_000)]
    rows = [(n, None, text, "x") for n, text in enumerate(texts)]
    documents_df = create_df(
        spark, rows, "n int, doc_id long, text string, Score string"
    )

    assert values(model.predict(documents_df).drop("text"), "lang_pred", "score") == [
        *[("und", 0.0)] * 3,
        *[("south", 1.0)] * 2,
        ("north", 1.0),
    ]
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_breaks_ties_alphabetically(spark):
    model = LanguageIdentifier.fit(
        create_df(spark, [("b", "kalo"), ("a", "kalo")], SCHEMA)
    )

    assert values(
        model.predict(create_documents_df(spark, ["kami"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(create_df(spark, [], SCHEMA))

    assert values(
        model.predict(create_documents_df(spark, ["kami"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy(spark, medium_data):
    documents_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out_df = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    total, correct = held_out_df.agg(
        count("*"), count_if(expr("lang = lang_pred"))
    ).first()

    assert 150 < total < 250 and correct / total > 0.98
