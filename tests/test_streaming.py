"""Tests that stream results are unaffected by batch boundaries, redelivery, stops and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from quadmart import Store
from quadmart.plans.insights.oversight import audit_reconciliation
from quadmart.plans.loading.compaction import compact_tables
from quadmart.plans.reports.trade import seller_revenue
from quadmart.plans.writes.inserts import insert_purchases
from quadmart.streaming import admission, intake, ledger, runner, totals
from quadmart.streaming.runner import TriggerConfig
from quadmart.streaming.upserts import KeyedTable
from tests.support import append_source_file, create_df, request, row, values

STREAMED_TABLES = ("purchases", "offers", "loans", "barters", "audit_log")


def test_restart_without_checkpoint_processes_rows_exactly_once(
    spark, market_of, tmp_path
):
    source = market_of(purchases=[row(1, payment_method=None)])
    original_target = str(tmp_path / "first")
    restored_target = str(tmp_path / "restored")
    totals.stream_daily_payment_volume(spark, source, original_target)
    shutil.copytree(
        original_target, restored_target, ignore=shutil.ignore_patterns("_streams")
    )
    append_source_file(source, "purchases", [row(2, payment_method=None)])

    daily_df = totals.stream_daily_payment_volume(spark, source, restored_target)

    assert values(daily_df, "purchase_count", "volume") == [(2, 20)]


def test_stream_resumes_after_compaction(spark, market_of, target):
    source = market_of(purchases=[row(1)])
    for purchase_id in (2, 3):
        append_source_file(source, "purchases", [row(purchase_id)])
    totals.stream_daily_payment_volume(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )

    assert values(compact_tables(spark, target, more_than=1), "merged_folders") == [
        2,
        2,
    ]

    assert {len(files.paths) for files in Store(spark, target).tables.values()} == {2}
    append_source_file(source, "purchases", [row(2), row(4)])
    daily_df = totals.stream_daily_payment_volume(spark, source, target)
    assert values(daily_df, "purchase_count") == [4]


def test_stream_with_trigger_interval_runs_until_stopped(spark, market_of, target):
    source = market_of(offers=[row(1)])

    def wait_for_commit(version: int) -> None:
        deadline = time.monotonic() + 120
        while Store(spark, target).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            totals.stream_highest_offer, spark, source, target, pace=trigger
        )
        try:
            wait_for_commit(1)
            append_source_file(source, "offers", [row(2, amount=11)])
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    assert values(future.result(), "offer_id") == [2]


def test_malformed_trade_is_quarantined_once(spark, market_of, target):
    source = market_of(purchases=[row(1, amount=None)], loans=[row(1)])
    append_source_file(source, "purchases", [row(1, amount=None)])

    intake.stream_audit_log(
        spark, source, target, actor="feed", pace=TriggerConfig(files_per_batch=1)
    )

    store = Store(spark, target)
    events = values(
        store.read(intake.TRADE_EVENTS_TABLE),
        "purchase_id",
        "loan_id",
        "barter_id",
        "actor",
    )
    assert events == [(None, 1, None, "feed")]
    assert values(store.read(intake.QUARANTINED_TRADE_TABLE), "purchase_id") == [1]


def test_late_arriving_audit_event_resolves_alert(spark, market_of, target):
    source = market_of(
        purchases=[row(n, purchased_at="2026-01-01 10:30:00") for n in range(4)]
    )
    assert intake.stream_unaudited_purchases(spark, source, target).count() == 4

    event_times = ["10:29:59", "10:30:00", "11:30:00", "11:30:01"]
    append_source_file(
        source,
        "audit_log",
        [
            row(n, purchase_id=n, logged_at=f"2026-01-01 {t}")
            for n, t in enumerate(event_times)
        ],
    )

    assert values(
        intake.stream_unaudited_purchases(spark, source, target), "purchase_id"
    ) == [0, 3]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, target):
    source = tmp_path / "source"
    (source / "offers.parquet").mkdir(parents=True)
    assert totals.stream_highest_offer(spark, str(source), target).isEmpty()

    append_source_file(source, "offers", [row(1)])

    assert values(
        totals.stream_highest_offer(spark, str(source), target), "offer_id"
    ) == [1]


def test_keyed_table_compaction_preserves_contents(spark, target):
    store = Store(spark, target)
    table = KeyedTable("t", ("key",), live="value > 0", merge_after=2)
    batches = [
        [(1, 1), (2, 1), (None, 1)],
        [(1, 0), (None, 2)],
        [(3, 3)],
        [(1, 4), (2, 0)],
    ]
    snapshots = []

    for batch in batches:
        changes = table.upsert(store, create_df(spark, batch, "key long, value long"))
        store.commit(append=changes.append, replace=changes.replace)
        snapshots.append(dict(values(table.read(store))))

    assert snapshots[1:] == [
        {2: 1, None: 2},
        {2: 1, None: 2, 3: 3},
        {None: 2, 3: 3, 1: 4},
    ]
    assert len(store.tables["t"].paths) == 2


def test_reports_and_write_jobs_share_target_with_purchase_stream(
    spark, market_of, target
):
    payment = {"amount": "7", "payment_method": "Giro"}
    source = market_of(
        accounts=[row(1)],
        listings=[row(1), row(2)],
        products=[row(1)],
        purchases=[row(1, amount=60_000), row(0, listing_id=2)],
        write_requests=[request(1, "new_purchase", payment, user_id=1, listing_id=1)],
    )
    admission.stream_purchase_gate(spark, source, target)
    insert_purchases(spark, source, target)
    append_source_file(source, "products", [row(2, listing_id=2)])
    append_source_file(source, "purchases", [row(2), row(3, listing_id=2)])

    outcomes_df = admission.stream_purchase_gate(spark, source, target)

    rejected = values(outcomes_df.dropna(subset="reason"), "purchase_id", "reason")
    assert rejected == [(0, "out_of_stock"), (2, "id_taken")]
    assert values(seller_revenue(spark, target), "revenue") == [60_017]
    assert sum(values(audit_reconciliation(spark, target), "logged_once")) == 3
    assert values(Store(spark, target).read("audit_log"), "audit_id") == [1, 2, 3]


def test_feeds_are_validated_without_extra_writes(
    wary_spark, market_of, target, monkeypatch
):
    feeds = {name: [row(1), row(2, buyer_id=9)] for name in STREAMED_TABLES[:4]}
    source = market_of(
        accounts=[row(1)], listings=[row(1), row(2)], products=[row(1)], **feeds
    )
    original_parquet = DataFrameWriter.parquet
    written_columns = []
    row_counts = []

    def spy_parquet(writer, path):
        written_columns.append(writer._df.columns)
        original_parquet(writer, path)

    def spy_first_arrivals(*args):
        feed_dfs, changes = runner.first_arrivals(*args)
        row_counts.extend(
            wary_spark.read.parquet(*df.inputFiles()).count() for df in feed_dfs
        )
        return feed_dfs, changes

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(admission, "first_arrivals", spy_first_arrivals)
    admission.stream_trade_into_market(wary_spark, source, target)

    store = Store(wary_spark, target)
    assert row_counts == [2, 2, 2, 2]
    assert sum("payment_method" in columns for columns in written_columns) == 2
    assert written_columns.count(["buyer_id"]) == 2
    for name in feeds:
        accepted_df = store.read(name)
        rejected_df = store.read(f"{name}_quarantine")
        assert [*accepted_df.columns, "reason"] == rejected_df.columns
        assert (accepted_df.count(), values(rejected_df, "reason")) == (
            1,
            ["unknown_buyer"],
        )
        assert all(map(store.is_staged_folder, store.tables[name].paths))


def test_trade_streams_handle_null_keys_and_duplicate_ids(spark, market_of):
    rows = [row(1), row(1), row(1, buyer_id=None), row(2, listing_id=None), row(None)]
    source = market_of(accounts=[row(1)], listings=[row(1)], offers=rows, loans=rows)

    outcomes_df = admission.stream_trade_into_market(spark, source)

    expected_reasons = [(1, None), (1, "unknown_buyer"), (2, "unknown_listing")]
    assert values(outcomes_df, "row_id", "reason") == expected_reasons * 2
    assert values(outcomes_df.dropna(subset="audit_id"), "table_name", "audit_id") == [
        ("loans", 1)
    ]
    assert values(intake.stream_audit_log(spark, source), "source_id") == [None, 1]


def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, market_of, target, monkeypatch
):
    monkeypatch.setattr(ledger, "_MERGE_AFTER", 3)
    monkeypatch.setattr(ledger, "_ROWS_PER_FILE", 10)
    source = market_of(purchases=map(row, range(10)))
    file_counts = []
    original_near = ledger.RangePartitionedTable.near
    for batch in range(1, 31):
        append_source_file(
            source,
            "purchases",
            map(row, [*range(10 * batch, 10 * batch + 10), 3 * batch]),
        )

    def spy_near(*args):
        pruned_df = original_near(*args)
        file_counts.append(len(pruned_df.inputFiles()))
        return pruned_df

    monkeypatch.setattr(ledger.RangePartitionedTable, "near", spy_near)
    daily_df = totals.stream_daily_payment_volume(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )

    assert values(daily_df, "purchase_count") == [310]
    assert (
        len(Store(spark, target).tables["daily_payment_volume_purchase_ids"].paths)
        >= 30
    )
    assert (
        len(file_counts) == 30 and max(file_counts[15:]) <= max(file_counts[:15]) <= 4
    )


def test_audited_purchases_are_removed_from_alerts(
    spark, market_of, target, monkeypatch
):
    monkeypatch.setattr(ledger, "_MERGE_AFTER", 1)
    source = market_of(purchases=map(row, range(4)))
    for audited_ids in ([1], [2, 0], [], []):
        append_source_file(
            source, "audit_log", [row(n, purchase_id=n) for n in audited_ids]
        )
        append_source_file(source, "purchases", [row(1), row(3)])

    alerts_df = intake.stream_unaudited_purchases(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )

    stored_df = Store(spark, target).read(intake.AUDIT_ALERTS.name)
    assert values(alerts_df, "purchase_id") == values(stored_df, "purchase_id") == [3]


def test_stream_compacts_appended_folders(spark, market_of, target, monkeypatch):
    monkeypatch.setattr(runner, "_MERGE_FOLDERS_AFTER", 2)
    source = market_of(purchases=[row(0)])
    for purchase_id in range(1, 5):
        append_source_file(
            source, "purchases", [row(purchase_id), row(purchase_id - 1)]
        )

    events_df = intake.stream_audit_log(
        spark, source, target, pace=TriggerConfig(files_per_batch=1)
    )

    assert values(events_df, "source_id") == [0, 1, 2, 3, 4]
    assert len(Store(spark, target).tables[intake.TRADE_EVENTS_TABLE].paths) == 3
