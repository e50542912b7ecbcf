import random

import pytest

from quadmart.llm.line_dedup import deduplicate_lines
from quadmart.llm.queries import documents_without_repeated_lines
from tests.llm.corpus import (
    levenshtein,
    generate_text,
    read_table_rows,
    create_documents_df,
    tokenise,
)
from tests.support import create_df, values


def generate_docs_with_similar_lines(seed: int) -> list[str]:
    """Generate documents from a few template lines, with up to three random edits per line."""
    rng = random.Random(seed)
    templates = [tokenise(generate_text(n, 1 + n)) for n in range(14)]

    def generate_line() -> str:
        words = list(rng.choice(templates))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choice([[], ["ka"], ["lo"]])
        return rng.choice([" ", " ", "\t "]).join(words)

    return [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(70)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplication_matches_brute_force(wary_spark, max_edits):
    texts = generate_docs_with_similar_lines(max_edits)
    actual = values(
        deduplicate_lines(create_documents_df(wary_spark, texts), max_edits=max_edits)
    )

    def is_duplicate(line: list[str], other: list[str]) -> bool:
        max_distance = max_edits if min(len(line), len(other)) >= 5 else 0
        return (
            abs(len(line) - len(other)) <= max_distance
            and levenshtein(line, other) <= max_distance
        )

    seen = []
    for text, (doc_id, cleaned_text, removed_lines) in zip(texts, actual, strict=True):
        lines, expected_lines = text.split("\n"), []
        for line in lines:
            words = tokenise(line)
            if not words or not any(is_duplicate(words, other) for other in seen):
                expected_lines.append(line)
            seen.append(words)
        assert cleaned_text == "\n".join(expected_lines) and len(removed_lines) == len(
            lines
        ) - len(expected_lines)
        for line_no, match_doc_id, match_line_no, edits in removed_lines:
            matched_line = texts[match_doc_id].split("\n")[match_line_no]
            assert (match_doc_id, match_line_no) < (doc_id, line_no)
            assert (
                levenshtein(tokenise(lines[line_no]), tokenise(matched_line)) == edits
            )


def test_keeps_only_first_occurrence_of_corpus_wide_template(spark):
    texts = [f"visitor number {n} of this page\n{n}" for n in range(5_000)]
    actual = values(deduplicate_lines(create_documents_df(spark, texts)), "text")

    assert actual == [texts[0], *map(str, range(1, 5_000))]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (None, "first\r\nfirst"),
        (1, None),
        (2, ""),
        (3, "\nfirst\n \nown\n"),
        (3, "\nfirst\n \nown\n"),
        (4, long_text),
        (5, f"{long_text} more\nend"),
        (6, "shared\nleft"),
        (6, "right\nshared"),
    ]
    schema = "doc_id long, text string, removed_lines int, document int, result_key int"
    documents_df = create_df(spark, [(*row, 0, 1, None) for row in rows], schema)
    result_df = deduplicate_lines(documents_df)
    texts = values(result_df, "text")

    assert texts[:7] == [
        "first\r",
        None,
        "",
        "\n \nown\n",
        "\n \nown\n",
        long_text,
        "end",
    ]
    assert sorted("\n".join(texts[7:]).split()) == ["left", "right", "shared"]
    assert result_df.columns == [
        "doc_id",
        "text",
        "document",
        "result_key",
        "removed_lines",
    ]
    assert deduplicate_lines(documents_df.limit(0)).collect() == []


def test_query_removes_duplicates_and_retains_most_distinct_lines(spark, medium_data):
    def get_nonblank_lines(texts: list[str]) -> list[str]:
        return [line for text in texts for line in text.split("\n") if tokenise(line)]

    before = {
        *get_nonblank_lines(
            [row["text"] for row in read_table_rows(medium_data, "documents")]
        )
    }
    after = get_nonblank_lines(
        values(documents_without_repeated_lines(spark, medium_data), "text")
    )

    assert len(after) == len({*after}) > 0.9 * len(before) and {*after} < before
