"""Tests that replaying mixed write requests is equivalent to applying them sequentially."""

from collections import Counter

from quadmart import Store, open_market
from quadmart.model.tables import SOURCE_TABLES
from quadmart.plans.writes.requests import QUARANTINE_TABLE
from quadmart.streaming.replay import replay_write_requests
from tests.one_by_one import ReferenceDatabase
from tests.support import append_source_file, request, row, values
from tests.untidy import generate_dirty_tables


def split_off_added_links(products: list[dict], source_products: list[dict]) -> Counter:
    """Truncate product link lists in place to their source lengths and count the removed links."""
    added_links = Counter()
    for product, source_product in zip(products, source_products):
        for column in ("subject_ids", "category_names"):
            source_length = len(source_product[column] or ())
            for link in (product[column] or [])[source_length:]:
                link_values = (link, None) if column == "subject_ids" else (None, link)
                added_links[product["product_id"], *link_values] += 1
                product[column] = (
                    source_product[column] and product[column][:source_length]
                )
    return added_links


def assert_same_state(
    spark, target: str, outcomes_df, reference_db: ReferenceDatabase
) -> None:
    assert values(outcomes_df) == sorted(reference_db.outcomes.values())
    market = open_market(spark, target)
    for name, table in SOURCE_TABLES.items():
        actual = market.rows(name).orderBy(table.id).toArrow().to_pylist()
        expected = [
            dict(record) for _, record in sorted(reference_db.tables[name].items())
        ]
        if name == "products":
            assert Counter(values(market["added_links"])) == split_off_added_links(
                expected, actual
            )
        assert actual == expected, name
    rejected = [
        (key, reason)
        for key, _, reason, _ in sorted(reference_db.outcomes.values())
        if reason
    ]
    assert (
        values(Store(spark, target).read(QUARANTINE_TABLE), "request_id", "reason")
        == rejected
    )


def test_conflicting_requests_of_all_kinds_match_reference(spark, market_of, target):
    tables = generate_dirty_tables(seed=2, requests=1500)
    reference_db = ReferenceDatabase(tables)
    reference_db.apply(tables["write_requests"])
    accepted_kinds = {
        kind for _, kind, reason, _ in reference_db.outcomes.values() if not reason
    }
    assert len(accepted_kinds) == 14

    outcomes_df = replay_write_requests(spark, market_of(**tables), target)

    assert_same_state(spark, target, outcomes_df, reference_db)


def test_dependent_requests_match_reference_after_restart(
    spark, market_of, target, stop_at_commit
):
    # All account details in this test are synthetic.
    account_payload = {
        "full_name": "Ana",
        "email": "USER2@example.test",
        "password_hash": "not-a-hash",
    }
    listing_payload = {"item_type": "Servicio", "title": "Lessons"}
    first_batch = [
        request(1, "new_account", account_payload, university_id=1),
        request(2, "delete_account", user_id=2),
        request(3, "delete_loan", loan_id=1),
        request(4, "delete_listing", listing_id=1),
        request(5, "delete_account", user_id=2),
        request(6, "new_account", account_payload, university_id=1),
        request(7, "make_tea"),
    ]
    second_batch = [
        first_batch[3],
        request(8, "new_listing", listing_payload, user_id=1),
    ]
    tables = {
        "universities": [row(1)],
        "accounts": [row(1), row(2)],
        "listings": [row(1, seller_id=2)],
        "loans": [row(1)],
        "audit_log": [row(1, loan_id=1)],
    }
    source = market_of(**tables, write_requests=first_batch)
    replay_write_requests(spark, source, target)
    append_source_file(source, "write_requests", second_batch)
    with stop_at_commit(Store(spark, target).version + 1):
        replay_write_requests(spark, source, target)

    outcomes_df = replay_write_requests(spark, source, target)

    assert values(outcomes_df, "reason", "new_id") == [
        ("duplicate_email", None),
        ("blocked", None),
        *[(None, None)] * 3,
        (None, 3),
        ("unknown_kind", None),
        (None, 2),
    ]
    reference_db = ReferenceDatabase(tables)
    reference_db.apply(first_batch)
    reference_db.apply(second_batch)
    assert_same_state(spark, target, outcomes_df, reference_db)


def test_rejected_insert_does_not_revalidate_independent_requests(
    spark, market_of, caplog
):
    payload = {"item_type": "Servicio", "title": "Lessons"}
    requests = [
        request(n, "new_listing", payload, user_id=1 if n > 1 else 9)
        for n in range(1, 21)
    ]
    source = market_of(
        universities=[row(1)], accounts=[row(1)], write_requests=requests
    )

    with caplog.at_level("INFO", "quadmart.plans.replay.passes"):
        outcomes_df = replay_write_requests(spark, source)

    assert values(outcomes_df, "new_id") == [None, *range(1, 20)]
    assert [record.args[0] for record in caplog.records if "judged" in record.msg] == [
        20
    ]
