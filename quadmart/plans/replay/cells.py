"""Cells: the keyed state of a row, email or counter, initially and as of any later turn."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    first,
    lit,
    struct,
    substring_index,
    when,
)

from quadmart.functions.text import fold
from quadmart.market import Market
from quadmart.operators.deletes import find_delete_blockers
from quadmart.operators.frames import union_all
from quadmart.operators.ordered import (
    with_running_aggregates,
    previous_non_null,
    exclusive_running_sum,
)
from quadmart.operators.scoring import rating_totals, seller_rating_totals
from quadmart.plans.writes.deletes import DELETE_TABLES_BY_KIND
from quadmart.runtime.scratch import Scratch

# State fields that requests update by delta. ``present`` counts the rows with the id or email, or
# the ids that a counter has issued; ``holds`` counts the child rows that block a delete.
RATING_FIELDS = ("rated_products", "rating_sum")
ADDITIVE_FIELDS = ("present", "holds", *RATING_FIELDS)

# State fields that requests overwrite: columns of the row. The owner is the seller or borrower.
LOAN_STATE_FIELDS = (
    "listing_id",
    "requested_at",
    "started_at",
    "due_at",
    "returned_at",
    "status",
)
OVERWRITE_FIELDS = ("owner_id", "email", "item_type", *LOAN_STATE_FIELDS)


def cell(namespace: str, key: Column | str) -> Column:
    """Build a cell key such as ``listings:7``. The result is null if ``key`` is null."""
    return concat(lit(f"{namespace}:"), key)


def initial_listing_state(row: Column) -> dict[str, Column]:
    """Return the initial state of an existing or new listing."""
    return {
        "present": lit(1),
        "owner_id": row["seller_id"],
        "item_type": row["item_type"],
    }


def initial_loan_state(row: Column) -> dict[str, Column]:
    """Return the initial state of an existing or new loan.

    Null means "no change", so ``returned_at``, which may be set to null, is wrapped in an array.
    """
    state = {name: row[name] for name in LOAN_STATE_FIELDS} | {
        "returned_at": array(row["returned_at"])
    }
    return {"present": lit(1), "owner_id": row["buyer_id"], **state}


def observe(
    initial_state_df: DataFrame,
    entries_df: DataFrame,
    view_fields: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the state before each ``turn``, as ``<view>_<field>`` columns for ``view_fields``.

    Each row of ``entries_df`` has a ``turn``, a ``view``, a ``cell`` and the change to each field.
    """
    running_state_df = with_running_aggregates(
        union_all([entries_df, initial_state_df.withColumn("turn", lit(0))]),
        ["turn"],
        by=["cell"],
        **{f"seen_{name}": exclusive_running_sum(name) for name in ADDITIVE_FIELDS},
        **{f"seen_{name}": previous_non_null(name) for name in OVERWRITE_FIELDS},
    )

    def pivot_field(view: str, name: str) -> Column:
        value = col(f"seen_{name}").cast(initial_state_df.schema[name].dataType)
        return first(when(col("view") == view, value), ignorenulls=True)

    agg_exprs = [
        pivot_field(view, name).alias(f"{view}_{name}")
        for view in view_fields
        for name in view_fields[view]
    ]
    return (
        running_state_df.filter(col("view").isNotNull()).groupBy("turn").agg(*agg_exprs)
    )


def load_initial_state(
    market: Market, requests_df: DataFrame, last_listing_id: int, scratch: Scratch
) -> DataFrame:
    """Load the stored state of each row and email cell that the requests depend on."""

    def get_referenced_keys(*columns: str) -> DataFrame:
        return (
            requests_df.select(explode(array(*columns)).alias(columns[0]))
            .dropna()
            .distinct()
        )

    def select_state(
        df: DataFrame, namespace: str, key_column: str, *columns: str, **exprs: Column
    ) -> DataFrame:
        derived_columns = [expr.alias(name) for name, expr in exprs.items()]
        return df.select(
            cell(namespace, key_column).alias("cell"), *columns, *derived_columns
        )

    loans_df = scratch.keep(
        market.rows("loans").join(get_referenced_keys("loan_id"), "loan_id", "semi")
    )
    user_ids_df = (
        get_referenced_keys("user_id").union(loans_df.select("buyer_id")).distinct()
    )
    listing_ids_df = get_referenced_keys("listing_id", "offered_listing_id")
    accounts_df = market["accounts"].select("user_id", fold("email").alias("email"))
    listings_df = market["listings"].join(listing_ids_df, "listing_id", "semi")
    email_counts_df = (
        accounts_df.groupBy("email")
        .count()
        .join(get_referenced_keys("email"), "email", "semi")
    )
    seller_ratings_df = seller_rating_totals(market).join(
        user_ids_df.toDF("seller_id"), "seller_id", "semi"
    )

    # A new listing inherits any existing products that already reference its id.
    ratings_df = rating_totals(market)
    is_future_listing = col("listing_id") > last_listing_id
    ratings_df = (
        ratings_df.filter(~is_future_listing)
        .join(listing_ids_df, "listing_id", "semi")
        .union(ratings_df.filter(is_future_listing))
    )

    state_dfs = [
        select_state(
            accounts_df.join(user_ids_df, "user_id"),
            "accounts",
            "user_id",
            "email",
            present=lit(1),
        ),
        select_state(
            listings_df, "listings", "listing_id", **initial_listing_state(struct("*"))
        ),
        select_state(loans_df, "loans", "loan_id", **initial_loan_state(struct("*"))),
        select_state(email_counts_df, "emails", "email", present=col("count")),
        select_state(ratings_df, "listings", "listing_id", *RATING_FIELDS),
        select_state(seller_ratings_df, "accounts", "seller_id", *RATING_FIELDS),
        select_state(user_ids_df, "accounts", "user_id"),
        select_state(listing_ids_df, "listings", "listing_id"),
        select_state(get_referenced_keys("loan_id"), "loans", "loan_id"),
    ]
    for kind, table in DELETE_TABLES_BY_KIND.items():
        delete_keys_df = (
            requests_df.filter(col("kind") == kind).select(table.id).distinct()
        )
        blockers_df = find_delete_blockers(market, table.name, delete_keys_df)
        state_dfs.append(
            select_state(blockers_df, table.name, "target_id", holds=col("row_count"))
        )
    agg_exprs = [F.sum(name).alias(name) for name in ADDITIVE_FIELDS]
    agg_exprs += [F.max(name).alias(name) for name in OVERWRITE_FIELDS]
    return scratch.keep(union_all(state_dfs).groupBy("cell").agg(*agg_exprs))


def get_max_ids(initial_state_df: DataFrame) -> dict[str, int | None]:
    """Return each table's max id in the initial state. No request reads a new row above that id."""
    namespace, key = (substring_index("cell", ":", index) for index in (1, -1))
    return dict(
        initial_state_df.groupBy(namespace).agg(F.max(key.try_cast("long"))).collect()
    )
