"""Build the table changes that result from the requests' final verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, nvl2, struct, when

from quadmart.market import Market
from quadmart.model import codes
from quadmart.model.tables import SANCTIONS
from quadmart.operators.audit import AUDIT_TEMPLATES, audit_events
from quadmart.operators.conform import apply_defaults, payload_has_field
from quadmart.operators.deletes import delete_rows, find_affected_by_deletes
from quadmart.operators.frames import union_all
from quadmart.operators.keys import update_by_key
from quadmart.operators.ordered import with_running_aggregates, total
from quadmart.plans.writes.deletes import DELETE_TABLES_BY_KIND
from quadmart.plans.writes.inserts import INSERTS
from quadmart.plans.writes.sanctions import APPLY_SANCTION
from quadmart.plans.writes.updates import LOAN_CHANGE_FIELDS, RATE_SELLER, UPDATE_LOAN
from quadmart.sources.rewrites import rewrite_affected_files
from quadmart.sources.store import Changes

# Maps each table to the request kinds that allocate one of its ids.
ID_GENERATING_KINDS = {
    **{insert.table.name: [insert.kind] for insert in INSERTS},
    "sanctions": [APPLY_SANCTION],
    "audit_log": [
        insert.kind for insert in INSERTS if insert.table.name in AUDIT_TEMPLATES
    ],
}


def with_new_ids(verdicts_df: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """Assign a ``new_id`` and ``audit_id`` for the row that an accepted request inserts."""
    allocates_id = {
        name: col("reason").isNull() & col("kind").isin(kinds)
        for name, kinds in ID_GENERATING_KINDS.items()
    }
    running_counts_df = with_running_aggregates(
        verdicts_df,
        ["turn"],
        **{name: total(flag.cast("long")) for name, flag in allocates_id.items()},
    )
    new_ids = {
        name: when(allocates_id[name], col(name) + last_ids[name])
        for name in ID_GENERATING_KINDS
    }
    audit_id = new_ids.pop("audit_log").alias("audit_id")
    return running_counts_df.select(
        *verdicts_df.columns, coalesce(*new_ids.values()).alias("new_id"), audit_id
    )


def build_changes(market: Market, accepted_df: DataFrame, kinds: set[str]) -> Changes:
    """Build the changes for accepted requests of ``kinds``: inserts, then updates, then deletes.

    Only files that contain an updated or deleted row are rewritten.
    """
    inserted_rows = _build_inserted_rows(accepted_df, kinds)
    latest_rating = max_by("rating", "turn").alias("rating")
    ratings_df = (
        _filter_by_kind(accepted_df, RATE_SELLER).groupBy("user_id").agg(latest_rating)
    )
    loan_kinds = sorted(kinds & {APPLY_SANCTION, UPDATE_LOAN})
    delete_keys = {
        table.name: _filter_by_kind(accepted_df, kind).select(table.id)
        for kind, table in DELETE_TABLES_BY_KIND.items()
        if kind in kinds
    }

    affected_keys = list(find_affected_by_deletes(market, delete_keys))
    if RATE_SELLER in kinds:
        affected_keys.append(("accounts", ratings_df.select("user_id")))
    if loan_kinds:
        loan_updates_df = accepted_df.filter(col("kind").isin(loan_kinds))
        affected_keys.append(("loans", loan_updates_df.select("loan_id").distinct()))

    def apply_changes(subset: Market) -> dict[str, DataFrame]:
        with_inserts = subset.replace(
            {name: subset[name].unionByName(df) for name, df in inserted_rows.items()}
        )
        updated_tables = {}
        if RATE_SELLER in kinds:
            updated_tables["accounts"] = update_by_key(
                with_inserts["accounts"], ratings_df, "user_id"
            )
        if loan_kinds:
            updated_tables["loans"] = _merge_loan_updates(
                with_inserts.rows("loans"), accepted_df
            )
        return updated_tables | delete_rows(
            with_inserts.replace(updated_tables, without_copies=True), delete_keys
        )

    rewritten = rewrite_affected_files(market, affected_keys, apply_changes)
    return rewritten | Changes(
        {name: df for name, df in inserted_rows.items() if name not in rewritten.append}
    )


def _build_inserted_rows(
    accepted_df: DataFrame, kinds: set[str]
) -> dict[str, DataFrame]:
    inserted_rows, audit_dfs = {}, []
    for insert in (insert for insert in INSERTS if insert.kind in kinds):
        table = insert.table
        new_rows_df = (
            _filter_by_kind(accepted_df, insert.kind)
            .select(f"{insert.kind}.*", "new_id", "audit_id", "received_at", "actor")
            .withColumn(table.id, col("new_id"))
        )
        inserted_rows[table.name] = new_rows_df.select(*table.columns)
        if table.name in AUDIT_TEMPLATES:
            audit_columns = col("received_at"), col("actor")
            audit_dfs.append(
                audit_events(
                    table.name, new_rows_df, *audit_columns, audit_id=col("audit_id")
                )
            )
    if audit_dfs:
        inserted_rows["audit_log"] = union_all(audit_dfs)
    if APPLY_SANCTION in kinds:
        new_rows_df = _filter_by_kind(accepted_df, APPLY_SANCTION).select(
            col("new_id").alias("sanction_id"),
            col("loan_owner_id").alias("user_id"),
            col("user_id").alias("admin_id"),
            "loan_id",
            "motive",
            "fine",
            "received_at",
        )
        with_defaults_df = apply_defaults(new_rows_df, SANCTIONS, col("received_at"))
        inserted_rows["sanctions"] = with_defaults_df.select(*SANCTIONS.columns)
    return inserted_rows


def _merge_loan_updates(loans_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Merge updates and sanctions into the loans, using last-write-wins for each column."""
    sanction_updates_df = _filter_by_kind(accepted_df, APPLY_SANCTION).withColumns(
        {"sent": array(lit("status")), "status": lit(codes.LOAN_DELAYED)}
    )
    field_names = [field.name for field in LOAN_CHANGE_FIELDS]
    latest_values = [
        F.max(when(payload_has_field(name), struct("turn", name))).alias(f"last_{name}")
        for name in field_names
    ]
    updates_df = (
        _filter_by_kind(accepted_df, UPDATE_LOAN)
        .union(sanction_updates_df)
        .groupBy("loan_id")
        .agg(*latest_values)
    )
    merged_columns = {
        name: nvl2(f"last_{name}", f"last_{name}.{name}", name) for name in field_names
    }
    return (
        loans_df.join(updates_df, "loan_id", "left")
        .withColumns(merged_columns)
        .select(*loans_df.columns)
    )


def _filter_by_kind(requests_df: DataFrame, kind: str) -> DataFrame:
    return requests_df.filter(col("kind") == kind)
