"""Models that predict product sales, late returns and offer acceptance from historical data."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    exp,
    explode,
    greatest,
    least,
    lit,
    sin,
    tanh,
    to_date,
    when,
)

from quadmart.functions.times import timestamp_ntz_literal, seconds_between
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.period import PERIOD_CLOSE
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.plans.learning.classifier import fit_and_score, log_size
from quadmart.sources.store import Store
from quadmart.sources.tables import Source, open_market

_SECONDS_PER_DAY = timedelta(days=1).total_seconds()
_LOOKBACK_DAYS = {"month": 30, "quarter": 90, "year": 365, "ever": None}

# Smooth a new listing's demand rate with a prior of this many days without activity.
_PRIOR_DAYS = 14
# Smooth a borrower's late-return rate with a prior of this many loans at the global rate.
_PRIOR_LOANS = 3


def product_sale_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoff: datetime = datetime(2026, 6, 1),
    days: int = 90,
    earlier_cutoffs: int = 2,
) -> DataFrame:
    """Predict the probability that each product listed before ``cutoff`` sells in ``days`` days.

    Training examples come from earlier cutoffs, spaced ``days`` apart, whose labels are known by
    ``cutoff``. Each product contributes at most ``earlier_cutoffs`` training rows. Features include
    recent and all-time purchase and offer counts, listing age and status, and seller attributes.
    """
    market = open_market(spark, source)
    horizon = timedelta(days=days)
    cutoff_literals = [
        timestamp_ntz_literal(cutoff - horizon * i) for i in range(earlier_cutoffs + 1)
    ]
    cutoffs = explode(array(*cutoff_literals))
    sellers = market.holders("seller", "rating", "completed_sales")
    listings = skew_join(
        market.rows("listings", "seller_id", "listed_at", "status"),
        sellers.withColumnRenamed("rating", "seller_rating"),
        "seller_id",
        "left",
    )
    listing_features = (
        listings.withColumn("cutoff", cutoffs)
        .filter(col("listed_at") < col("cutoff"))
        .join(
            _build_demand_features(market, cutoffs, horizon),
            ["listing_id", "cutoff"],
            "left",
        )
    )
    products = market.rows("products", "listing_id", "price", "rating", "stock")
    examples = skew_join(products, listing_features, "listing_id").withColumns(
        {
            "outcome": col("sold").eqNullSafe(True),
            "is_history": col("cutoff") < timestamp_ntz_literal(cutoff),
        }
    )

    age = _days_between("listed_at", "cutoff")
    demand_cols = [
        f"{feed}_{period}"
        for feed in ("purchases", "offers")
        for period in _LOOKBACK_DAYS
    ]
    exposure_days = least(age, lit(365)) + _PRIOR_DAYS
    annualised_demand = (
        (col("purchases_year") + col("offers_year")) * 365 / exposure_days
    )
    features = [
        *map(
            log_size, [*demand_cols, annualised_demand, age, "price", "completed_sales"]
        ),
        exp(-age / days),
        col("status") == codes.LISTING_ACTIVE,
        col("stock") > 0,
        *[least(col(rating), lit(10)) for rating in ("rating", "seller_rating")],
        col("rating").isNull(),
    ]
    scores = fit_and_score(
        Store(spark, target), "product_sale_model", examples, "product_id", features
    )
    return scores.toDF("product_id", "sold", "sale_probability")


def loan_delay_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoff: datetime = datetime(2026, 3, 1),
    as_of: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Predict late-return probability for loans requested since ``cutoff``, due before ``as_of``.

    The model is trained on loans due before the cutoff. Features are loan duration, semester
    seasonality and the borrower's leave-one-out late-return rate on the training loans.
    """
    market = open_market(spark, source)
    is_new = col("requested_at") >= timestamp_ntz_literal(cutoff)
    loans = (
        market.rows(
            "loans", "buyer_id", "requested_at", "started_at", "due_at", "returned_at"
        )
        .dropna(subset=["requested_at", "started_at"])
        .filter(col("due_at") < timestamp_ntz_literal(as_of))
        .filter(is_new | (col("due_at") < timestamp_ntz_literal(cutoff)))
        .withColumn("is_history", ~is_new)
        .withColumn("outcome", coalesce(col("returned_at") > col("due_at"), lit(True)))
    )
    train_df = loans.filter("is_history")
    global_late_rate = train_df.agg(avg(col("outcome").cast("int"))).first()[0] or 0.0
    borrower_stats = train_df.groupBy("buyer_id").agg(
        count("*").alias("loans"), count_if("outcome").alias("late_loans")
    )
    examples = skew_join(
        loans, borrower_stats, "buyer_id", "left", sample_from=market["loans"]
    )

    other_loans = col("loans") - col("is_history").cast("int")
    other_late_loans = col("late_loans") - (col("is_history") & col("outcome")).cast(
        "int"
    )
    duration_days = _days_between("started_at", "due_at")
    semester_angle = dayofyear(to_date("due_at")) * (4 * math.pi / 365)
    features = [
        (other_late_loans - other_loans * global_late_rate)
        / (other_loans + _PRIOR_LOANS),
        least(greatest(duration_days, lit(0)), lit(90)),
        sin(semester_angle),
        cos(semester_angle),
    ]
    scores = fit_and_score(
        Store(spark, target), "loan_delay_model", examples, "loan_id", features
    )
    return scores.toDF("loan_id", "was_late", "late_probability")


def offer_acceptance_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoff: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Predict the probability that each offer made since ``cutoff`` is accepted.

    The model is trained on earlier, non-pending offers. Its main feature is the offer amount
    relative to the asking price. ``accepted`` is null for pending offers.
    """
    market = open_market(spark, source)
    is_used = col("item_condition") == codes.USED
    item_dfs = [
        market["products"].select(
            "listing_id", "price", is_used.cast("int").alias("used")
        ),
        market["services"].select("listing_id", col("hourly_rate").alias("price")),
    ]
    asking_prices = (
        union_all(item_dfs)
        .filter(col("price") > 0)
        .groupBy("listing_id")
        .agg(avg("price").alias("price"), avg("used").alias("used"))
    )
    status = col("status")
    offers = (
        market.rows("offers", "listing_id", "amount", "offered_at", "status")
        .filter((col("amount") > 0) & col("offered_at").isNotNull())
        .filter(status.isin(*codes.OFFER_STATUSES))
        .withColumn("is_history", col("offered_at") < timestamp_ntz_literal(cutoff))
        .withColumn(
            "outcome",
            when(status != codes.OFFER_PENDING, status == codes.OFFER_ACCEPTED),
        )
        .filter(~col("is_history") | col("outcome").isNotNull())
    )
    examples = skew_join(
        offers, asking_prices, "listing_id", "left", sample_from=market["offers"]
    )

    premium = tanh(col("amount") / col("price") - 1)
    features = [premium, premium.isNull(), col("used"), col("used").isNull()]
    store = Store(spark, target)
    scores = fit_and_score(
        store, "offer_acceptance_model", examples, "offer_id", features
    )
    return scores.toDF("offer_id", "accepted", "accept_probability")


def _build_demand_features(
    market: Market, cutoffs: Column, horizon: timedelta
) -> DataFrame:
    """Compute lookback purchase and offer counts and the ``sold`` label per listing and cutoff."""
    events = union_all(
        market.rows(feed, "listing_id", time_col).select(
            "listing_id", col(time_col).alias("at"), lit(feed).alias("feed")
        )
        for feed, time_col in (("purchases", "purchased_at"), ("offers", "offered_at"))
    )

    since_cutoff = col("at") - col("cutoff")

    def is_in_window(
        feed: str, lookback_days: int | None, end_offset: timedelta
    ) -> Column:
        before_end = (col("feed") == feed) & (since_cutoff < lit(end_offset))
        if lookback_days is None:
            return before_end
        return before_end & (since_cutoff >= lit(timedelta(days=-lookback_days)))

    counts = [
        count_if(is_in_window(feed, days, timedelta())).alias(f"{feed}_{period}")
        for feed in ("purchases", "offers")
        for period, days in _LOOKBACK_DAYS.items()
    ]
    sold = bool_or(is_in_window("purchases", 0, horizon)).alias("sold")
    return (
        events.withColumn("cutoff", cutoffs)
        .groupBy("listing_id", "cutoff")
        .agg(sold, *counts)
    )


def _days_between(start_col: str, end_col: str) -> Column:
    return seconds_between(col(start_col), col(end_col)) / _SECONDS_PER_DAY
