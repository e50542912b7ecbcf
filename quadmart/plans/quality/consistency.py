"""Detect cross-table inconsistencies that no declared constraint covers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from quadmart.functions.conditions import all_matching_labels
from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.rules import Table
from quadmart.model.tables import LISTINGS, LOANS, SANCTIONS
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.sources.tables import Source, open_market


def consistency_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings, loans and sanctions that violate invariants assumed by the write jobs.

    A listing should have exactly one detail row, matching its type. A loan's status should agree
    with its return time and sanctions. A sanction should apply to the borrower and start after the
    due date. Each conflict includes the affected user's id.
    """
    market = open_market(spark, source)
    return union_all(
        check(market)
        for check in (
            _find_listing_conflicts,
            _find_loan_conflicts,
            _find_sanction_conflicts,
        )
    )


def _find_listing_conflicts(market: Market) -> DataFrame:
    detail_tables = ("products", "services")
    details_df = union_all(
        market[name].select("listing_id", lit(1).alias(name)) for name in detail_tables
    )
    counts_df = details_df.groupBy("listing_id").agg(
        *[count(name).alias(name) for name in detail_tables]
    )
    listings_df = market["listings"].filter(col("item_type").isin(*codes.ITEM_TYPES))
    is_product = col("item_type") == codes.PRODUCT
    matching_count = when(is_product, col("products")).otherwise(col("services"))
    conflicts = [
        ("missing_detail", matching_count == 0),
        ("several_details", matching_count > 1),
        ("wrong_detail", col("products") + col("services") > matching_count),
    ]
    with_counts_df = listings_df.join(counts_df, "listing_id", "left").fillna(
        0, detail_tables
    )
    return _build_conflict_report(LISTINGS, with_counts_df, "seller_id", conflicts)


def _find_loan_conflicts(market: Market) -> DataFrame:
    status = col("status")
    is_returned = col("returned_at").isNotNull()
    sanctioned_ids_df = market["sanctions"].select("loan_id").distinct()
    delayed_df = market["loans"].filter(status == codes.LOAN_DELAYED)
    unsanctioned_df = delayed_df.join(sanctioned_ids_df, "loan_id", "left_anti")
    conflicts = [
        ("missing_return", (status == codes.LOAN_RETURNED) & ~is_returned),
        (
            "unclosed_return",
            status.isin(codes.LOAN_REQUESTED, codes.LOAN_ACTIVE) & is_returned,
        ),
    ]
    return (
        _build_conflict_report(LOANS, market["loans"], "buyer_id", conflicts)
        .union(
            _build_conflict_report(
                LOANS, unsanctioned_df, "buyer_id", [("unsanctioned_delay", lit(True))]
            )
        )
        .distinct()
    )


def _find_sanction_conflicts(market: Market) -> DataFrame:
    sanctions_df = market.rows("sanctions", "loan_id", "user_id", "started_at")
    with_loans_df = skew_join(
        sanctions_df, market.rows("loans", "buyer_id", "due_at"), "loan_id"
    )
    conflicts = [
        ("wrong_borrower", col("user_id") != col("buyer_id")),
        ("early_sanction", col("started_at") <= col("due_at")),
    ]
    return _build_conflict_report(SANCTIONS, with_loans_df, "user_id", conflicts)


def _build_conflict_report(
    table: Table,
    df: DataFrame,
    user_column: str,
    conflicts: Iterable[tuple[str, Column]],
) -> DataFrame:
    return df.select(
        explode(all_matching_labels(conflicts)).alias("conflict"),
        col(table.id).alias("row_id"),
        lit(table.name).alias("table_name"),
        col(user_column).alias("user_id"),
    )
