from pathlib import Path

import pytest

from quadmart import Store, open_market
from quadmart.model.tables import PUBLISHED_TABLES, SOURCE_TABLES
from quadmart.plans.loading.exchange import UNREADABLE_TUPLES_TABLE, load_dump
from quadmart.plans.loading.history import LOAD_REPORT_TABLE, load_market_history
from quadmart.sources.dump import read_dump, write_dump
from tests.support import assert_matches_sql, assert_same_rows, run_duckdb_query, values


def test_interrupted_load_resumes_without_data_loss(
    spark, small_data, target, stop_at_commit
):
    with stop_at_commit(6):
        load_market_history(spark, small_data, target)

    assert_matches_sql(
        load_market_history(spark, small_data, target), load_market_history, small_data
    )

    store = Store(spark, target)
    assert values(store.read(LOAD_REPORT_TABLE), "table_name") == sorted(SOURCE_TABLES)
    for name, loaded_count, rejected_count in values(store.read(LOAD_REPORT_TABLE)):
        quarantine_df = store.read(f"{name}_quarantine")
        assert (loaded_count, rejected_count) == (
            store.read(name).count(),
            quarantine_df.count(),
        )
        assert (
            loaded_count + rejected_count
            == run_duckdb_query(small_data, f"SELECT DISTINCT * FROM {name}").num_rows
        )
        assert quarantine_df.columns == [*SOURCE_TABLES[name].columns, "reason"]
    assert load_market_history(spark, target).isEmpty()


def test_dump_files_contain_complete_statements(spark, small_data, target):
    table = PUBLISHED_TABLES["purchase"]
    purchases_df = open_market(spark, small_data).rows("purchases")

    write_dump(purchases_df, table, target, statement_bytes=2000)

    file_contents = [
        file.read_text(encoding="utf-8") for file in Path(target).glob("part-*")
    ]
    assert len(file_contents) > 3
    assert all(
        text.startswith("INSERT INTO purchase (purchase_id, ") for text in file_contents
    )
    assert all(text.endswith(");\n") and "),\n(" in text for text in file_contents)
    assert_same_rows(
        read_dump(spark, target, table).filter("readable").select(*table.columns),
        purchases_df,
    )


def test_unreadable_tuples_are_reported(spark, tmp_path, target):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    # Deliberately corrupted for the test.
    malformed_tuples = [
        "(2, 'too', 'many'),",
        "(x, 'no id'),",
        "(3.5, 'half an id')",
        "(6, 'cut o",
    ]
    (dump_dir / "1.sql").write_text(
        "-- it's a comment\nINSERT INTO category (category_id, category_name) VALUES\n(1, NULL),\n"
        f"{malformed_tuples[0]}\n{malformed_tuples[1]}\n{malformed_tuples[2]},\n(4, 'NULL'), (5, 'a'');\n--b'),\n{malformed_tuples[3]}"
    )
    (dump_dir / "2.sql").write_text(
        "INSERT INTO other (a, b) VALUES\n(7, 'not a category');\n"
    )

    loaded_df = load_dump(spark, str(dump_dir), target, table="category")

    assert values(loaded_df, "category_id", "category_name") == [
        (1, None),
        (4, "NULL"),
        (5, "a');\n--b"),
    ]
    other_table_lines = ["INSERT INTO other (a, b) VALUES", "(7, 'not a category')"]
    assert values(Store(spark, target).read(UNREADABLE_TUPLES_TABLE)) == sorted(
        malformed_tuples + other_table_lines
    )


def test_read_dump_rejects_file_too_large_for_one_task(spark, tmp_path):
    (tmp_path / "large.sql").write_text("-- padding\n" * 10)

    with pytest.raises(ValueError, match="large.sql is over 100 bytes"):
        read_dump(spark, str(tmp_path), PUBLISHED_TABLES["category"], largest_file=100)


def test_loads_tables_too_large_to_broadcast(wary_spark, untidy_data):
    rejected_df = load_market_history(wary_spark, untidy_data)

    assert_matches_sql(rejected_df, load_market_history, untidy_data)
