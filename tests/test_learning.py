"""Test that the models are accurate on held-out data and free of target leakage."""

from collections import defaultdict

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr, lit, reverse

from quadmart import Store, open_market
from quadmart.plans import load_job_sql
from quadmart.plans.learning import outcomes, recommendations, segments
from quadmart.runtime.scratch import Scratch
from tests.support import assert_matches_sql, run_duckdb_query, row, tuples, values


def without_later_trade(market):
    timestamp_cols = {"purchases": "purchased_at", "offers": "offered_at"}
    return {
        name: market[name].where(f"{column} < '2026-06-01'")
        for name, column in timestamp_cols.items()
    }


def without_later_returns(market):
    masked_returned_at = expr(
        "if(greatest(requested_at, due_at) < '2026-03-01', returned_at, NULL)"
    )
    return {
        "loans": market["loans"].withColumns(
            {"returned_at": masked_returned_at, "status": lit("Activo")}
        )
    }


def without_later_decisions(market):
    is_held_out_decision = (
        "offered_at >= '2026-03-01' AND status IN ('Aceptada', 'Rechazada')"
    )
    masked_status = expr(f"if({is_held_out_decision}, 'Pendiente', status)")
    return {"offers": market["offers"].withColumn("status", masked_status)}


@pytest.mark.parametrize(
    ("model", "least_area", "hide_answers", "expected_rows"),
    [
        (outcomes.product_sale_model, 0.75, without_later_trade, "products_sold"),
        (outcomes.loan_delay_model, 0.6, without_later_returns, "loans_returned_late"),
        (
            outcomes.offer_acceptance_model,
            0.72,
            without_later_decisions,
            "offers_accepted",
        ),
    ],
)
def test_held_out_accuracy(
    spark, medium_data, target, model, least_area, hide_answers, expected_rows
):
    market = open_market(spark, medium_data)

    scores_df = model(spark, market, target)
    masked_scores_df = model(spark, market.replace(hide_answers(market)))

    _, label_col, probability_col = scores_df.columns
    assert_matches_sql(
        scores_df.drop(probability_col), model, medium_data, expected_rows
    )
    assert values(masked_scores_df, probability_col) == pytest.approx(
        values(scores_df, probability_col), abs=1e-9
    )
    labeled = scores_df.dropna(subset=label_col).toPandas()
    num_pos = labeled[label_col].sum()
    num_neg = (~labeled[label_col]).sum()
    auc = (
        labeled[probability_col].rank()[labeled[label_col]].sum()
        - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)
    assert auc >= least_area
    assert labeled[probability_col].mean() == pytest.approx(
        labeled[label_col].mean(), abs=0.05
    )

    store = Store(spark, target)
    metrics = store.read(f"{model.__name__}_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-12)
    assert LogisticRegressionModel.load(store.notes[model.__name__]).numClasses == 2


def test_recommendations_outperform_popularity_baseline(spark, medium_data, target):
    recommended_pairs = set(
        values(
            recommendations.listing_recommendations(spark, medium_data, target),
            "buyer_id",
            "listing_id",
        )
    )

    held_out_purchases = run_duckdb_query(
        medium_data,
        "SELECT buyer_id, listing_id FROM purchases WHERE purchased_at >= '2026-06-01'",
    )
    hits = dict(
        values(
            Store(spark, target).read(recommendations.QUALITY_TABLE), "method", "hits"
        )
    )
    assert hits["recommended"] == len(
        {
            buyer
            for buyer, _ in recommended_pairs.intersection(tuples(held_out_purchases))
        }
    )
    assert hits["recommended"] > hits["most_bought"]


def test_every_buyer_gets_ranked_candidates_up_to_top_k(
    spark, untidy_data, monkeypatch
):
    monkeypatch.setattr(recommendations, "_SLOTS_PER_ROW", 4)
    job = recommendations.listing_recommendations
    candidates = dict(
        tuples(
            run_duckdb_query(untidy_data, load_job_sql(job, "recommendable_listings"))
        )
    )
    top_k = max(map(len, candidates.values())) - 2

    recommendations_by_buyer = defaultdict(list)
    for buyer, *recommendation in values(job(spark, untidy_data, places=top_k)):
        recommendations_by_buyer[buyer].append(recommendation)

    assert recommendations_by_buyer.keys() == candidates.keys()
    for buyer, ranked in recommendations_by_buyer.items():
        ranks, listings, _ = zip(*ranked)
        assert list(ranks) == list(range(1, min(top_k, len(candidates[buyer])) + 1))
        assert len(set(listings)) == len(listings) and set(listings) <= set(
            candidates[buyer]
        )
        assert ranked == sorted(ranked, key=lambda entry: (-entry[2], entry[1]))


def test_recommendations_are_invariant_to_category_order_and_pruning(
    spark, small_data, monkeypatch
):
    market = open_market(spark, small_data)
    pruned_rows = values(recommendations.listing_recommendations(spark, market))
    products_df = market["products"].withColumn(
        "category_names", reverse("category_names")
    )
    monkeypatch.setattr(recommendations, "_promising", lambda interests, *_: interests)

    unpruned_df = recommendations.listing_recommendations(
        spark, market.replace({"products": products_df})
    )

    assert values(unpruned_df) == pruned_rows


def test_recommendations_do_not_materialize_buyer_category_fanout(
    spark, market_of, monkeypatch
):
    buyer_ids = range(1, 41)
    timestamp = "2026-01-01 00:00:00"
    source = market_of(
        accounts=[row(n, search_preferences="anything") for n in (*buyer_ids, 99)],
        listings=[
            row(n, seller_id=99, status="Activa", listed_at=timestamp)
            for n in range(1, 81)
        ],
        products=[
            row(n, listing_id=n, category_names=[f"topic {n % 40}"])
            for n in range(1, 81)
        ],
        purchases=[
            row(n, buyer_id=n, listing_id=n, purchased_at=timestamp) for n in buyer_ids
        ],
    )
    original_keep, row_counts = Scratch.keep, []

    def materialize_and_count(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", materialize_and_count)
    recommendations_df = recommendations.listing_recommendations(
        spark, source, places=1
    )

    assert values(recommendations_df, "buyer_id", "listing_id") == [
        (n, n + 40) for n in buyer_ids
    ]
    assert max(row_counts) < 10 * len(buyer_ids)


def test_segments_recover_synthetic_buyer_clusters(spark, market_of, target):
    purchaser_ids = range(20)
    barterer_ids = range(20, 40)
    inactive_ids = range(40, 45)
    source = market_of(
        accounts=[*map(row, range(45)), row(50, is_buyer=False)],
        purchases=[
            row(buyer * 100 + n, buyer_id=buyer, amount=5000, purchased_at="2026-08-20")
            for buyer in [*purchaser_ids, 50, 51]
            for n in range(20 + buyer % 5)
        ],
        barters=[
            row(b * 100 + n, buyer_id=b) for b in barterer_ids for n in range(5 + b % 3)
        ],
        offers=[row(1, buyer_id=None), row(2, buyer_id=40, offered_at=None)],
    )

    segments_df = segments.buyer_segments(spark, source, target, segments=2)

    assert values(segments_df, "segment") == [2] * len(purchaser_ids) + [1] * len(
        barterer_ids
    ) + [0] * len(inactive_ids)
    assert values(Store(spark, target).read(segments.PROFILES_TABLE), "buyers") == [
        5,
        20,
        20,
    ]
