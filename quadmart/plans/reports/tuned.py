"""Write purchases and listings in a sort order optimized for the seller reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quadmart.operators.frames import union_all
from quadmart.operators.layouts import deduplicate_and_sort
from quadmart.plans.reports.people import find_inactive_sellers
from quadmart.plans.reports.trade import seller_revenue
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market

_SORTED_TABLES = ("purchases", "listings")


def tuned_seller_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    above: int = 10_000,
) -> DataFrame:
    """Write purchases sorted by listing and listings by seller, then run both seller reports.

    The reports cover revenue exceeding ``above`` and sellers with no active listing. They read the
    sorted tables, so need no deduplication, and each scan task aggregates whole listings or sellers.
    """
    market = open_market(spark, source)
    store = Store(spark, target)
    store.commit(
        replace={name: deduplicate_and_sort(market, name) for name in _SORTED_TABLES}
    )
    sorted_market = market.replace(
        {name: store.read(name) for name in _SORTED_TABLES}, without_copies=True
    )
    reports = {
        "revenue": seller_revenue(spark, sorted_market, above=above),
        "no_active_listing": find_inactive_sellers(sorted_market),
    }
    return union_all(
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )
