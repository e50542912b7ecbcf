from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, read_table_rows, tokenise
from tests.support import create_df, values


def documents(spark, rows: list[tuple]):
    """Build a DataFrame from (doc_id, text) rows, plus two columns that collide with operator column names."""
    full_rows = [(doc_id, text, None, "web", None, "x", "y") for doc_id, text in rows]
    return create_df(
        spark, full_rows, f"{DOCUMENTS_SCHEMA}, keep string, component_id string"
    )


def test_each_stage_consumes_previous_stage_output(spark, small_data, tmp_path):
    df = spark.read.parquet(f"{small_data}/documents.parquet")
    results = []
    for name, stage in STAGES:
        stage(spark, df, small_data).write.parquet(str(tmp_path / name))
        assert df.dtypes == spark.read.parquet(f"{small_data}/documents.parquet").dtypes
        df = spark.read.parquet(str(tmp_path / name))
        results.append(df.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    word_counts = [sum(len(tokenise(row.text)) for row in rows) for rows in results[:4]]

    labels = read_table_rows(small_data, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.93 * len(labels)
    assert filtered > line_deduped >= doc_deduped and word_counts[0] > word_counts[1]
    assert (
        word_counts[3] == pytest.approx(1.5 * word_counts[2], abs=20)
        and max(mixed.values()) == 2
    )
    assert all(row.n_chars == len(row.text) for rows in results[:4] for row in rows)
    assert mixed.keys() == packed.keys() <= doc_deduped.keys()
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed

    token_columns = ["doc_id", "piece", "token_ids"]
    assert values(corpus_pipeline.run(spark, small_data), *token_columns) == values(
        df, *token_columns
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("ngram_jaccard_join", [None, 1, 2, 3, 4]),
        ("source_mixing", [None, 3, 4, 4, 5, 5]),
        ("best_fit_packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, name, kept):
    long_text = generate_text(1, 100_000)
    stage = dict(STAGES)[name]
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, long_text),
        (5, f"{long_text} c"),
    ]
    result_df = stage(spark, documents(spark, rows), small_data)

    if name == STAGES[-1][0]:
        assert values(result_df.filter("piece = 0"), "doc_id") == kept
    else:
        id_counts = Counter(values(result_df, "doc_id"))
        assert result_df.columns == COLUMNS and id_counts.keys() == {*kept}
        assert (
            id_counts == Counter(kept)
            or name == "source_mixing"
            and id_counts > Counter(kept)
        )
    assert stage(spark, documents(spark, []), small_data).collect() == []
