"""Tests for bulk inserts from DataFrames and Parquet batches."""

import pytest

from quadmart import open_market
from quadmart.operators.appends import BatchRejectedError, append_validated
from quadmart.plans.writes.bulk import insert_batch
from tests.support import at, create_df, row, values

NOW = at("2026-05-05 12:00:00")
PURCHASE_SCHEMA = (
    "line int, buyer_id int, listing_id string, amount double, payment_method string"
)
BATCH = [(4, 1, "1", 9.5, "Giro"), (3, 1, "2", 1.0, "Giro"), (2, 1, "one", 1.0, "Giro")]
BATCH += [(1, 1, "1", -1.0, "Giro"), (0, 1, "1", 2.0, "Giro")]


@pytest.fixture
def source(market_of) -> str:
    return market_of(
        universities=[row(1)],
        accounts=[row(1)],
        listings=[row(1), row(2)],
        products=[row(1), row(2, listing_id=2, stock=0)],
        purchases=[row(10)],
    )


def test_strict_mode_rejects_batch_with_any_invalid_row(spark, source):
    batch_df = create_df(spark, BATCH, PURCHASE_SCHEMA)

    with pytest.raises(BatchRejectedError) as exc_info:
        append_validated(
            open_market(spark, source), "purchases", batch_df, "line", as_of=NOW
        )

    assert values(exc_info.value.rejected, "reason") == [
        "failed_check",
        "bad_value",
        "out_of_stock",
    ]


def test_historical_load_skips_stock_check_and_audit_log(spark, source):
    market = open_market(spark, source)
    batch_df = create_df(spark, BATCH, PURCHASE_SCHEMA)

    result = append_validated(
        market, "purchases", batch_df, "line", as_of=NOW, strict=False, historical=True
    )

    assert values(result.outcomes, "new_id") == [11, None, None, 12, 13]
    assert (result.market["purchases"].count(), result.market["audit_log"].count()) == (
        4,
        0,
    )


def test_batch_insert_and_audit_logging_are_idempotent(spark, source, target, tmp_path):
    batch_dir = str(tmp_path / "batch")
    create_df(spark, BATCH, PURCHASE_SCHEMA).write.parquet(batch_dir)

    for _ in range(2):
        insert_batch(
            spark,
            source,
            target,
            table="purchases",
            batch=batch_dir,
            order="line",
            as_of=NOW,
            strict=False,
        )

    market = open_market(spark, target)
    assert values(market["purchases"], "purchase_id", "amount")[1:] == [
        (11, 2),
        (12, 9.5),
    ]
    assert values(market["audit_log"], "audit_id", "purchase_id", "logged_at") == [
        (1, 11, NOW),
        (2, 12, NOW),
    ]


def test_account_insert_applies_role_defaults_and_rejects_duplicate_emails(
    spark, source
):
    # Synthetic test data.
    emails = ["new@example.test", "NÉW@example.test", "User1@example.test"]
    batch_df = create_df(
        spark,
        [
            (n, 1, "Ana", email, "not-a-real-hash", True, 5.0)
            for n, email in enumerate(emails)
        ],
        "line int, university_id long, full_name string, email string, password_hash string,"
        " is_seller boolean, rating double",
    )

    result = append_validated(
        open_market(spark, source),
        "accounts",
        batch_df,
        "line",
        as_of=NOW,
        strict=False,
    )

    assert values(result.outcomes, "reason") == [None, "duplicate", "duplicate"]
    inserted_df = result.added["accounts"]
    assert values(inserted_df, "user_id", "completed_sales", "assigned_at") == [
        (2, 0, None)
    ]
