"""Tests for rerunning jobs on an existing target with new files and out-of-order requests."""

from pathlib import Path

import pytest

from quadmart import Store, open_market
from quadmart.plans.loading.history import load_market_history
from quadmart.plans.loading.publish import publish_market
from quadmart.plans.reports.suite import run_report_suite
from quadmart.plans.writes import deletes, inserts, sanctions, updates
from quadmart.streaming.replay import replay_write_requests
from quadmart.streaming.runner import TriggerConfig
from tests.support import at, append_source_file, request, row, values

BASE_TABLES = {
    "accounts": [row(1, is_admin=True)],
    "listings": [row(1)],
    "products": [row(1)],
}


def purchase(request_id: int) -> dict:
    payment = {"amount": "5", "payment_method": "Giro"}
    return request(request_id, "new_purchase", payment, user_id=1, listing_id=1)


def offer(request_id: int, amount: str) -> dict:
    return request(
        request_id, "new_offer", {"amount": amount}, batch_id=9, user_id=1, listing_id=1
    )


def test_rerun_sanctions_new_loans_and_skips_duplicates(spark, market_of, target):
    source = market_of(**BASE_TABLES, loans=[row(1)])
    sanctions.sanction_overdue_loans(spark, source, target)
    append_source_file(source, "loans", [row(1), row(2)])
    assert values(open_market(spark, target)["loans"], "loan_id") == [1]

    sanctions_df = sanctions.sanction_overdue_loans(spark, source, target)

    assert values(sanctions_df, "loan_id", "sanction_id") == [(2, 2)]
    assert values(open_market(spark, target)["loans"], "status") == ["Demorado"] * 2


def test_source_row_cannot_reuse_generated_id(spark, market_of, target):
    source = market_of(**BASE_TABLES, purchases=[row(1)], write_requests=[purchase(1)])
    inserts.insert_purchases(spark, source, target)
    for source_ids, request_id in (([5], 2), ([2, 3, 6], 3)):
        append_source_file(source, "purchases", map(row, source_ids))
        append_source_file(source, "write_requests", [purchase(request_id)])
        outcomes_df = inserts.insert_purchases(spark, source, target)

    store = Store(spark, target)
    assert values(outcomes_df, "purchase_id") == [2, 6, 7]
    assert dict(values(store.read("purchases"), "purchase_id", "amount")) == {
        **dict.fromkeys([1, 3, 5], 10),
        **dict.fromkeys([2, 6, 7], 5),
    }
    assert store.read("purchases").count() == 6
    assert values(store.read("purchases_collisions"), "purchase_id") == [2, 6]


def test_target_rejects_layout_change_and_publish_preserves_last_id(
    spark, market_of, tmp_path
):
    requests = [request(1, "delete_loan", loan_id=2)]
    source = market_of(**BASE_TABLES, loans=[row(1), row(2)], write_requests=requests)
    working_path, published_path, new_working_path = (
        str(tmp_path / name) for name in "abc"
    )
    deletes.delete_cascade(spark, source, working_path)
    publish_market(spark, working_path, published_path)

    with pytest.raises(ValueError, match="published database"):
        inserts.insert_purchases(spark, source, published_path)
    with pytest.raises(ValueError, match="working copy"):
        publish_market(spark, source, working_path)
    sanctions.sanction_overdue_loans(spark, published_path, new_working_path)

    assert Store(spark, published_path).version == 1
    assert open_market(spark, new_working_path).last_id("loans") == 2


@pytest.mark.parametrize("job", [run_report_suite, load_market_history])
def test_restart_uses_original_input_snapshot(
    spark, market_of, target, stop_at_commit, job
):
    source = market_of(universities=[row(1)], accounts=[row(1, is_seller=False)])
    with stop_at_commit(2):
        job(spark, source, target)
    append_source_file(source, "accounts", [row(2, is_seller=False)])

    job(spark, source, target)

    output_table = "users_never_sellers" if job is run_report_suite else "accounts"
    assert values(Store(spark, target).read(output_table), "full_name") == ["User 1"]
    with pytest.raises(ValueError, match="was started from"):
        job(spark, market_of(), target)


@pytest.mark.parametrize(
    ("amounts", "reasons"),
    [
        (("0", "5"), ["failed_check", "batch_refused"]),
        (("5", "0"), [None, "statement_closed"]),
    ],
)
def test_late_request_does_not_change_statement_outcome(
    spark, market_of, target, amounts, reasons
):
    source = market_of(**BASE_TABLES)
    for request_id, amount in enumerate(amounts):
        append_source_file(source, "write_requests", [offer(request_id, amount)])
        outcomes_df = inserts.insert_offers_strict(spark, source, target)

    assert values(outcomes_df, "reason") == reasons
    assert open_market(spark, target)["offers"].count() == reasons.count(None)


def test_replay_keeps_statement_atomic_across_files_and_runs(spark, market_of, target):
    source = market_of(**BASE_TABLES, write_requests=[offer(1, "5")])
    append_source_file(source, "write_requests", [offer(2, "0")])
    replay_write_requests(spark, source, target, pace=TriggerConfig(files_per_batch=1))
    append_source_file(source, "write_requests", [offer(3, "5")])

    outcomes_df = replay_write_requests(spark, source, target)

    assert values(outcomes_df, "reason") == [
        "batch_refused",
        "failed_check",
        "batch_refused",
    ]
    assert open_market(spark, target)["offers"].isEmpty()


@pytest.mark.parametrize("runs", [[[0, 1]], [[0], [1]], [[1], [0]]])
def test_loan_update_outcome_is_independent_of_arrival_order(
    spark, market_of, target, runs
):
    due_dates = ["2026-01-20", "2025-12-01"]
    payloads = enumerate({"due_at": f"{due_date} 00:00:00"} for due_date in due_dates)
    requests = [
        request(n, "update_loan", payload, loan_id=1) for n, payload in payloads
    ]
    source = market_of(loans=[row(1)])
    for run in runs:
        append_source_file(source, "write_requests", [requests[index] for index in run])
        loans_df = updates.update_loans_by_key(spark, source, target)

    assert values(loans_df, "due_at", "outcome") == [(at("2026-01-10"), "refused")]


def test_merge_rerun_preserves_updates_from_other_jobs(spark, market_of, target):
    status_request = request(1, "update_loan", {"status": "Activo"}, loan_id=1)
    source = market_of(
        **BASE_TABLES,
        loans=[row(1, status="Solicitado")],
        write_requests=[status_request],
    )
    updates.update_loans_by_key(spark, source, target)
    sanctions.sanction_overdue_loans(spark, source, target)
    return_request = request(
        2, "update_loan", {"returned_at": "2026-03-01 00:00:00"}, loan_id=1
    )
    append_source_file(source, "write_requests", [return_request])

    loans_df = updates.update_loans_by_key(spark, source, target)

    assert values(loans_df, "status", "returned_at") == [("Demorado", at("2026-03-01"))]


def test_delete_rewrites_only_affected_files_and_is_reported_once(
    wary_spark, tmp_path, market_of
):
    source = market_of(**BASE_TABLES, loans=[row(1), row(2)])
    target = str(tmp_path / "a copy")
    append_source_file(source, "loans", [row(3)])
    append_source_file(source, "loans", [row(1)])
    for row_id in (1, 3):
        append_source_file(source, "audit_log", [row(row_id, loan_id=row_id)])
    for row_id in (1, 2):
        append_source_file(
            source, "write_requests", [request(row_id, "delete_loan", loan_id=1)]
        )
        outcomes_df = deletes.delete_cascade(wary_spark, source, target)

    store = Store(wary_spark, target)
    retained_files = {
        name: [Path(path).name for path in store.tables[name].paths if source in path]
        for name in ("loans", "audit_log")
    }
    assert values(outcomes_df, "kind", "target_id", "outcome") == [
        ("delete_loan", 1, "deleted")
    ]
    assert retained_files == {
        "loans": ["0001.parquet"],
        "audit_log": ["0000.parquet", "0002.parquet"],
    }
    assert values(store.read("audit_log"), "loan_id") == [None, 3]

    append_source_file(source, "write_requests", [request(3, "delete_loan", loan_id=2)])
    deletes.delete_cascade(wary_spark, source, target)
    assert values(open_market(wary_spark, target)["loans"], "loan_id") == [3]
