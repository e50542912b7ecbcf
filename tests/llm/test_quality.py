import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length

from quadmart.llm import kneser_ney, shards, word_model
from quadmart.llm.kneser_ney import TrigramModel
from quadmart.llm.quality import QualityClassifier
from quadmart.llm.queries import document_quality, trusted_documents
from tests.llm.corpus import SYLLABLES, generate_text, read_table_rows
from tests.support import create_df, values

SCHEMA = "doc_id long, lang string, text string"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney for a single language."""

    def __init__(self, texts: list[list[int]], vocabulary_size: int):
        self.size = vocabulary_size
        counts = {3: Counter(ngram for text in texts for ngram in self.trigrams(text))}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.discounts = {}
        self.following = defaultdict(dict)
        for order, ngram_counts in counts.items():
            n = Counter(ngram_counts.values())
            self.discounts[order] = [0, 0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated_discounts = [
                    k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
                ]
                if min(estimated_discounts) > 0:
                    self.discounts[order] = [0, *estimated_discounts]
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def trigrams(tokens: list[int]) -> list[tuple]:
        padded = [0, 0, *tokens, 0]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.size
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.following[ngram[:-1]]
        if not successor_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def perplexity(self, tokens: list[int]) -> float:
        return 2 ** np.mean(
            [-math.log2(self.probability(ngram)) for ngram in self.trigrams(tokens)]
        )


def corpus(first_id: int, count: int) -> list[tuple]:
    languages = list(SYLLABLES)
    ids = range(first_id, first_id + count)
    return [
        (n, languages[n % 2], generate_text(n, 1 + n * 37 % 150, languages[n % 2]))
        for n in ids
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(create_df(spark, corpus(0, 200), SCHEMA))


def test_sharded_perplexities_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(shards, "_ENTRIES_PER_SHARD", 150)
    monkeypatch.setattr(kneser_ney, "_TRIGRAMS_PER_TASK", 30)
    train_rows = corpus(0, 80)
    test_rows = [*corpus(70, 40), (500, "north", "WHAT?! 12 ka ka ka")]
    model = TrigramModel.fit(
        create_df(spark, train_rows, SCHEMA), words_per_language=150
    )
    scored_df = model.perplexities(
        create_df(spark, test_rows, SCHEMA).repartition(5), col("doc_id")
    )

    def encode(lang: str, text: str) -> list[int]:
        *_, ids = model.vocabulary.encode(
            pa.record_batch({"lang": [lang], "text": [text]})
        )
        return ids.tolist()

    reference_models = {
        name: ReferenceKneserNeyModel(
            [encode(*row[1:]) for row in train_rows if row[1] == name], size
        )
        for name, size in zip(model.vocabulary.languages, model.vocabulary.sizes)
    }
    expected = {
        n: reference_models[lang].perplexity(encode(lang, text))
        for n, lang, text in test_rows
    }
    assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-6)

    north_model = reference_models["north"]
    assert north_model.discounts[3] != [0, 0.5, 1.0, 1.5]
    assert sum(
        north_model.probability((0, 0, token)) for token in range(north_model.size)
    ) == pytest.approx(1)


class ReferenceOpenVocabularyModel(ReferenceKneserNeyModel):
    """Open-vocabulary Kneser-Ney that assigns the unigram discount mass to a byte-bigram spelling model."""

    def __init__(self, texts: list[list[str]], rare_words: list[str]):
        super().__init__(texts, 1)
        self.pairs = Counter(
            pair for word in rare_words for pair in pairwise(f" {word} ".encode())
        )
        self.firsts = Counter(first_byte for first_byte, _ in self.pairs.elements())

    def probability(self, ngram: tuple) -> float:
        if len(ngram) != 1:
            return super().probability(ngram)
        if count := self.following[()].get(ngram[0]):
            return (count - self.discounts[1][min(count, 3)]) / sum(
                self.following[()].values()
            )
        byte_pairs = pairwise(f" {ngram[0]} ".encode())
        byte_probs = [
            (self.pairs[pair] + 1 / 256) / (self.firsts[pair[0]] + 1)
            for pair in byte_pairs
        ]
        return super().probability(ngram) * 2 ** sum(
            round(4 * math.log2(p)) / 4 for p in byte_probs
        )


def test_word_model_matches_reference_with_small_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(shards, "_ENTRIES_PER_SHARD", 500)
    monkeypatch.setattr(kneser_ney, "_TRIGRAMS_PER_TASK", 200)
    monkeypatch.setattr(word_model, "_WORDS_PER_PASS", 2_000)
    train_rows = corpus(0, 80)
    test_rows = [*corpus(70, 40), (500, "north", "WHAT?! 12 ka ka ka")]
    train_df = create_df(spark, train_rows, SCHEMA)
    model = word_model.WordModel.fit(
        train_df, TrigramModel.fit(train_df, words_per_language=10)
    )
    test_df = create_df(
        spark, [(501, "north", None), *test_rows, (502, "south", " ")], SCHEMA
    )
    scored_df = model.perplexities(test_df.repartition(5), col("doc_id"))

    def build_reference_model(lang: str) -> ReferenceOpenVocabularyModel:
        texts = [text for _, name, text in train_rows if name == lang]
        batch = pa.record_batch({"lang": [lang], "text": [" ".join(texts)]})
        rare_words = np.array(" ".join(texts).split())[
            model.vocabulary.identify(batch)[-1]
        ]
        return ReferenceOpenVocabularyModel(
            [text.split() for text in texts], rare_words.tolist()
        )

    reference_models = {lang: build_reference_model(lang) for lang in SYLLABLES}
    expected = {
        n: reference_models[lang].perplexity(text.split())
        for n, lang, text in test_rows
    }
    assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-6)


def test_word_shards_average_at_most_one_third_of_configured_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "_ENTRIES_PER_SHARD", 900)
    train_df = create_df(spark, corpus(0, 80), SCHEMA)
    model = word_model.WordModel.fit(
        train_df, TrigramModel.fit(train_df, words_per_language=10)
    )

    totals = values(model.counts.filter("order = 3").select("total"))
    assert sum(totals) == sum(len(text.split()) + 1 for *_, text in corpus(0, 80))
    assert np.mean(totals) <= 300


def generate_skewed_corpus(first_id: int, count: int) -> list[tuple]:
    """Generate synthetic documents that alternate a single hot word with mostly rare words."""

    def generate_skewed_text(rng: random.Random) -> str:
        return " ".join(f"ka lo{int(3_000 * rng.random() ** 2)}" for _ in range(50))

    return [
        (n, "north", generate_skewed_text(random.Random(n)))
        for n in range(first_id, first_id + count)
    ]


@pytest.mark.parametrize("fan_out", [1024, 8])
def test_hot_word_bigrams_are_not_replicated_to_all_its_shards(
    spark, monkeypatch, fan_out
):
    train_rows = generate_skewed_corpus(0, 60)
    test_rows = generate_skewed_corpus(50, 30)
    train_df = create_df(spark, train_rows, SCHEMA)
    shape_model = TrigramModel.fit(train_df, words_per_language=10)
    monkeypatch.setattr(shards.Shards, "holding", lambda *_: shards.Shards(40, fan_out))
    monkeypatch.setattr(word_model, "_WORDS_PER_PASS", 4_000)
    model = word_model.WordModel.fit(train_df, shape_model)

    counts_table = model.counts.toArrow()
    entries_by_order = Counter()
    for order, block in zip(counts_table["order"].to_pylist(), counts_table["block"]):
        entries_by_order[order] += len(shards.unpack([block])[0])
    assert entries_by_order[1] + entries_by_order[2] < 1.5 * entries_by_order[3]

    texts = [text for *_, text in train_rows]
    batch = pa.record_batch({"lang": ["north"], "text": [" ".join(texts)]})
    rare_words = np.array(" ".join(texts).split())[model.vocabulary.identify(batch)[-1]]
    reference_model = ReferenceOpenVocabularyModel(
        [text.split() for text in texts], rare_words.tolist()
    )
    expected = {n: reference_model.perplexity(text.split()) for n, _, text in test_rows}
    scored_df = model.perplexities(create_df(spark, test_rows, SCHEMA), col("doc_id"))
    assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("name", "module"), [("shapes", kneser_ney), ("words", word_model)]
)
def test_large_corpus_is_shuffled_in_batches(
    spark, monkeypatch, classifier, name, module
):
    model = getattr(classifier.model, name)
    documents_df = create_df(spark, corpus(100, 600), SCHEMA)
    original_fn, request_sizes = kneser_ney.answer, []

    def lookup_spy(requests_df, *args):
        request_sizes.append(requests_df.agg(F.sum(length("block"))).first()[0])
        return original_fn(requests_df, *args)

    monkeypatch.setattr(module, "answer", lookup_spy)
    unbatched_scores = values(
        model.perplexities(documents_df.coalesce(2), col("doc_id"))
    )
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SLICE", 4_000)

    assert (
        values(model.perplexities(documents_df.coalesce(2), col("doc_id")))
        == unbatched_scores
    )
    assert (
        len(unbatched_scores) == 600 and max(request_sizes[1:]) < 0.7 * request_sizes[0]
    )


def test_rejects_gibberish_with_normal_word_shapes(spark, classifier):
    rng = random.Random(0)

    # Synthetic test data: intentional gibberish.
    def generate_gibberish() -> str:
        return " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(80))

    classified_df = classifier.judge(
        create_df(
            spark, [(n, "north", generate_gibberish()) for n in range(30)], SCHEMA
        )
    )

    assert classified_df.filter("perplexity <= threshold").count() == 30
    assert values(classified_df, "keep") == [False] * 30


def test_rejects_low_quality_text_and_keeps_unseen_clean_text(spark, classifier):
    words = generate_text(1_000, 80).split()
    # Synthetic test data: intentionally corrupted texts.
    corrupted_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in ("kalomi", "renturen") for _ in range(40)),
    ]
    rows = [
        *corpus(1_000, 30),
        *[(-1 - n, "north", text) for n, text in enumerate(corrupted_texts)],
    ]
    rejected_df = classifier.judge(create_df(spark, rows, SCHEMA)).filter("NOT keep")

    assert values(rejected_df, "doc_id") == [-3, -2, -1]


def test_handles_edge_case_rows(spark, classifier):
    text = generate_text(7_000, 60)
    rows = [
        (None, "north", text, "x", 1),
        (1, "north", None, "x", 2),
        (2, "north", " \n", "x", 3),
        (3, None, text, "x", 4),
        (4, "north", text, "x", 5),
        (4, "north", text, "x", 5),
        (5, "north", generate_text(7_001, 400_000), None, 6),
    ]
    classified_df = classifier.judge(
        create_df(spark, rows, f"{SCHEMA}, KEEP string, result_key int")
    )
    actual = values(classified_df.drop("text"), "result_key", "keep", "perplexity")

    score = actual[0][2]
    assert actual[:6] == [
        (1, True, score),
        (2, False, None),
        (3, False, None),
        (4, True, None),
        (5, True, score),
        (5, True, score),
    ]
    assert score > 1 and actual[6][1]

    boundary_classifier = QualityClassifier(classifier.model, {"north": score})
    assert values(
        boundary_classifier.judge(create_df(spark, [(1, "north", text)], SCHEMA)),
        "keep",
    ) == [True]


@pytest.mark.parametrize("doc_id", [None, 9])
def test_rows_with_duplicate_ids_are_classified_independently(
    spark, classifier, doc_id
):
    clean_text = generate_text(7_002, 80)
    # Synthetic test data: the second text is intentionally corrupted.
    texts = [clean_text, clean_text.upper().replace(" ", "!! "), None]

    def classify_with_ids(ids: list) -> list[tuple]:
        rows = [(ids[n], "north", text, n) for n, text in enumerate(texts)]
        classified_df = classifier.judge(create_df(spark, rows, f"{SCHEMA}, n int"))
        return values(classified_df.select("n", "keep", "perplexity"))

    duplicate_id_results = classify_with_ids([doc_id] * 3)
    assert [keep for _, keep, _ in duplicate_id_results] == [True, False, False]
    assert duplicate_id_results == classify_with_ids([1, 2, 3])


def test_handles_empty_input_and_empty_training_set(spark, classifier):
    empty_df = create_df(spark, [], SCHEMA)
    unscored_df = QualityClassifier.fit(empty_df).judge(
        create_df(spark, corpus(0, 2), SCHEMA)
    )

    assert classifier.judge(empty_df).collect() == []
    assert (
        values(unscored_df, "perplexity", "threshold", "keep")
        == [(None, None, True)] * 2
    )


def test_held_out_accuracy(spark, large_data):
    classifier = QualityClassifier.fit(
        trusted_documents(spark, large_data).filter("doc_id % 2 = 0")
    )
    classified_df = classifier.judge(
        spark.read.parquet(f"{large_data}/documents.parquet")
    )
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet").filter(
        "doc_id % 2 = 1"
    )
    keep_rates_df = (
        classified_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("keep").cast("int")))
    )

    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_query_keeps_most_documents_with_few_labels(spark, small_data):
    keep_flags = values(document_quality(spark, small_data), "keep")

    assert len(keep_flags) == len(read_table_rows(small_data, "documents"))
    assert 0.8 < np.mean(keep_flags) < 0.95
