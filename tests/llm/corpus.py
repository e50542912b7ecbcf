"""Small synthetic corpora and reference implementations for the tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quadmart.plans import load_job_sql
from tests.support import create_df, tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"north": "ka lo mi ren tu sa".split(), "south": "zé bü ñi gor wy".split()}

_WORDS = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3, 4)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate text in a synthetic language with Zipf-like word frequencies."""
    weights = [1 / (rank + 3) for rank in range(len(_WORDS[lang]))]
    return " ".join(random.Random(seed).choices(_WORDS[lang], weights, k=num_words))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def levenshtein(left: Sequence, right: Sequence) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        row = [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
        prev_row = row
    return prev_row[-1]


def brute_force_component_ids(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the smallest node id in each node's connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def assert_query_matches_sql(spark: SparkSession, query: Callable, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(load_job_sql(query)).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert sorted(tuples(actual)) == sorted(tuples(expected))
