"""Run all standard reports against a single snapshot of the marketplace."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadmart.market import Market, CachedMarket
from quadmart.model.period import PERIOD_CLOSE
from quadmart.operators.frames import row_counts
from quadmart.plans.reports import catalog, people, reliability, trade
from quadmart.runtime.parallel import run_in_parallel
from quadmart.runtime.scratch import Scratch
from quadmart.sources.copies import get_input_snapshot
from quadmart.sources.store import Store
from quadmart.sources.tables import Source

_FEEDS = ("purchases", "offers", "loans")


def get_standard_reports(
    as_of: datetime,
) -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the 25 standard report functions, keyed by name."""
    date_independent_reports = (
        catalog.products_for_subject,
        catalog.products_in_category_price_band,
        catalog.active_product_listings,
        catalog.subject_moderators,
        catalog.sellers_for_subject,
        catalog.moderated_services,
        catalog.products_without_active_listing,
        catalog.sellers_covering_all_subjects,
        catalog.product_price_rank,
        catalog.service_rate_rank,
        trade.self_purchases,
        trade.seller_revenue,
        trade.highest_offer_per_listing,
        trade.frequent_borrowers,
        trade.top_spenders,
        trade.buyer_running_spend,
        trade.platform_running_revenue,
        people.users_never_sellers,
        people.sellers_without_active_listing,
        people.users_per_university,
        people.buyer_activity,
        reliability.product_score_outliers,
        reliability.seller_leaderboard,
    )
    as_of_reports = (trade.payment_method_volume, trade.overdue_loans)
    return {report.__name__: report for report in date_independent_reports} | {
        report.__name__: partial(report, as_of=as_of) for report in as_of_reports
    }


def run_report_suite(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Write all 25 reports to ``target`` and return the stored row count of each.

    Each report is committed when it finishes, so a restart runs only the missing ones. All reports
    read the first run's input snapshot and share one sample per table for partitioning.
    """
    store = Store(spark, target)
    market = _without_copies(get_input_snapshot(store, source), store, as_of)
    # Scratch data must outlive this call because the reports' temp views read from it.
    cached_market = CachedMarket(market, Scratch(spark))
    reports = get_standard_reports(as_of)
    missing = [name for name in reports if name not in store]
    run_in_parallel(
        spark,
        missing,
        lambda name: store.save(name, reports[name](spark, cached_market)),
    )
    return row_counts({name: store.read(name) for name in reports}, "report_name")


def _without_copies(market: Market, store: Store, as_of: datetime) -> Market:
    """Write the deduplicated feeds once, for reuse across reports and restarts."""
    if "as_of" not in store.notes:
        feeds = {f"input_{feed}": market.rows(feed) for feed in _FEEDS}
        store.commit(replace=feeds, notes={"as_of": as_of.isoformat()})
    if store.notes["as_of"] != as_of.isoformat():
        raise ValueError(f"{store.uri} holds reports as of {store.notes['as_of']}")
    stored_feeds = {feed: store.read(f"input_{feed}") for feed in _FEEDS}
    return market.replace(stored_feeds, without_copies=True)
