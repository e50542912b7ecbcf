"""Update jobs for seller ratings, sales counters and loans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, nvl2, struct, when

from quadmart.functions.conditions import fails_check, first_matching_label
from quadmart.market import Market
from quadmart.model.tables import ACCOUNTS, LOANS
from quadmart.operators.conform import parse_payloads, payload_has_field
from quadmart.operators.joins import skew_join
from quadmart.operators.scoring import with_product_rating
from quadmart.plans.writes.requests import apply_requests, records
from quadmart.runtime.scratch import Scratch, materialize
from quadmart.sources.copies import open_working_copy
from quadmart.sources.rewrites import update_rows
from quadmart.sources.store import Changes
from quadmart.sources.tables import Source, open_market

RATE_SELLER = "rate_seller"
UPDATE_LOAN = "update_loan"
LOAN_CHANGE_FIELDS = (LOANS["status"], LOANS["due_at"], LOANS["returned_at"])

_UPDATABLE_COLUMNS = [field.name for field in LOAN_CHANGE_FIELDS]
_RATING_OUTCOMES_TABLE = "rating_outcomes"
# Merge state per changed loan: whether its changes were applied and, for each column, the resulting
# value, the latest change and the base value (what the column would hold without any change).
_LOAN_MERGES_TABLE = "loan_merges"


def recompute_seller_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite each requested seller's rating with the mean rating of their products.

    A mean outside the allowed range is reported in the result but not written to the account.
    """
    store = apply_requests(
        spark, source, target, [RATE_SELLER], _process_rating_requests
    )
    return store.read(_RATING_OUTCOMES_TABLE)


def update_loans_by_key(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge partial updates into the loans, using the last value received for each column.

    A loan whose merged row would violate a check constraint is not updated. Returns every loan with
    its outcome: untouched, updated or refused. Late-arriving changes are merged with those from
    previous runs, so the result does not depend on arrival order.
    """
    store = apply_requests(spark, source, target, [UPDATE_LOAN], _process_loan_updates)
    updated = store.read(_LOAN_MERGES_TABLE).select(
        "loan_id", col("applied").alias("updated")
    )
    outcome = when(col("updated"), "updated").when(~col("updated"), "refused")
    return (
        open_market(spark, store.uri)
        .rows("loans", *_UPDATABLE_COLUMNS)
        .join(updated, "loan_id", "left")
        .select(
            "loan_id",
            *_UPDATABLE_COLUMNS,
            outcome.otherwise("untouched").alias("outcome"),
        )
    )


def sync_sales_counters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile each seller's sales counter, which purchases do not update, with actual sales.

    The counter weights a seller's rating in the reliability score. Returns the sellers with a
    mismatch. If the actual count overflows the column, the old value is kept and ``reason`` is set.
    """
    store = open_working_copy(spark, source, target)
    market = open_market(spark, store.uri)
    sales = (
        market.rows("purchases", "listing_id")
        .groupBy("listing_id")
        .count()
        .join(market.rows("listings", "seller_id"), "listing_id")
        .groupBy("seller_id")
        .agg(F.sum("count").alias("sales"))
    )
    overflows = col("new_sales").try_cast(ACCOUNTS["completed_sales"].type).isNull()
    corrections = materialize(
        market.holders("seller", "completed_sales")
        .join(sales, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "completed_sales AS old_sales",
            "coalesce(sales, 0) AS new_sales",
        )
        .filter(~col("old_sales").eqNullSafe(col("new_sales")))
        .withColumn("reason", when(overflows, "too_large"))
    )
    counter = col("new_sales").try_cast(ACCOUNTS["completed_sales"].type)
    changes = corrections.filter(isnull("reason")).select("seller_id", counter)
    if not changes.isEmpty():
        store.apply(
            update_rows(market, "accounts", changes.toDF("user_id", "completed_sales"))
        )
    return corrections


def _process_rating_requests(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    seller_requests = requests.select("request_id", col("user_id").alias("seller_id"))
    sellers = (
        market.holders("seller", "rating")
        .withColumnRenamed("rating", "old_rating")
        .join(seller_requests.select("seller_id").distinct(), "seller_id", "left_semi")
    )
    ratings = with_product_rating(market, sellers).withColumn(
        "rating", col("new_rating")
    )
    ratings = scratch.keep(ratings.withColumn("fails", fails_check(ACCOUNTS["rating"])))
    invalid = col("fails")
    reason = first_matching_label(
        [("unknown_seller", invalid.isNull()), ("failed_check", invalid)]
    )
    outcomes = (
        skew_join(seller_requests, ratings, "seller_id", "left")
        .withColumn("reason", reason)
        .select(
            "request_id",
            "seller_id",
            "reason",
            "old_rating",
            "rated_products",
            "new_rating",
        )
    )
    changes = ratings.filter(~invalid).select(
        col("seller_id").alias("user_id"), "rating"
    )
    log_changes = Changes(append={_RATING_OUTCOMES_TABLE: outcomes}) | records(
        requests, outcomes
    )
    return log_changes | update_rows(market, "accounts", changes)


def _process_loan_updates(
    market: Market, requests: DataFrame, scratch: Scratch
) -> Changes:
    loan_requests = requests.select("request_id", "received_at", "loan_id", "payload")
    changes = scratch.keep(
        parse_payloads(loan_requests, LOAN_CHANGE_FIELDS, new_row=False)
    )
    state = merged = scratch.keep(_merge_latest(market, changes.filter("conforms")))
    if _LOAN_MERGES_TABLE in market:
        state = (
            market[_LOAN_MERGES_TABLE]
            .join(merged, "loan_id", "left_anti")
            .unionByName(merged)
        )

    applied = col("applied")
    reason = first_matching_label(
        [
            ("bad_payload", ~col("conforms")),
            ("unknown_loan", applied.isNull()),
            ("failed_check", ~applied),
        ]
    )
    outcomes = skew_join(
        changes, merged.select("loan_id", "applied"), "loan_id", "left"
    )
    return (
        Changes(replace={_LOAN_MERGES_TABLE: state})
        | records(requests, outcomes.withColumn("reason", reason))
        | update_rows(market, "loans", merged.select("loan_id", *_UPDATABLE_COLUMNS))
    )


def _merge_latest(market: Market, changes: DataFrame) -> DataFrame:
    """Build the new ``_LOAN_MERGES_TABLE`` rows for the loans referenced in ``changes``."""

    def latest_change(name: str) -> Column:
        change = struct("received_at", "request_id", col(name).alias("value"))
        return F.max(when(payload_has_field(name), change)).alias(f"latest_{name}")

    latest_changes = changes.groupBy("loan_id").agg(
        *map(latest_change, _UPDATABLE_COLUMNS)
    )
    base_columns = {f"base_{name}": col(name) for name in _UPDATABLE_COLUMNS}
    loans = (
        market.rows("loans").join(latest_changes, "loan_id").withColumns(base_columns)
    )
    if _LOAN_MERGES_TABLE in market:
        prior_state = market[_LOAN_MERGES_TABLE].select(
            "loan_id", struct("*").alias("earlier")
        )
        loans = loans.join(prior_state, "loan_id", "left")
        for name in _UPDATABLE_COLUMNS:
            loans = loans.withColumns(_with_earlier_merge(name))

    merged = {
        n: nvl2(f"latest_{n}", f"latest_{n}.value", f"base_{n}")
        for n in _UPDATABLE_COLUMNS
    }
    final = {
        n: when(col("applied"), col(n)).otherwise(col(f"base_{n}")) for n in merged
    }
    return (
        loans.withColumns(merged)
        .withColumn("applied", ~fails_check(*LOANS.fields))
        .withColumns(final)
        .select(*latest_changes.columns, *base_columns, *_UPDATABLE_COLUMNS, "applied")
    )


def _with_earlier_merge(name: str) -> dict[str, Column]:
    """Return a column's base value and latest change, accounting for the prior merge state.

    If another job has since modified the column, its value replaces both prior values.
    """
    current = col(name)
    prior_change = col(f"earlier.latest_{name}")
    is_unchanged = isnotnull("earlier") & current.eqNullSafe(col(f"earlier.{name}"))
    prior_change = when(is_unchanged, prior_change).otherwise(
        prior_change.withField("value", current)
    )
    return {
        f"base_{name}": when(is_unchanged, col(f"earlier.base_{name}")).otherwise(
            current
        ),
        f"latest_{name}": greatest(prior_change, f"latest_{name}"),
    }
