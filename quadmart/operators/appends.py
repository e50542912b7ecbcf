"""Append a DataFrame to a table, enforcing all of the table's constraints."""

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.market import Market
from quadmart.model.rules import Table
from quadmart.model.tables import PURCHASES, SOURCE_TABLES
from quadmart.operators.audit import AUDIT_TEMPLATES, audit_events, job_actor
from quadmart.operators.conform import apply_defaults, conform_schema
from quadmart.operators.constraints import validate_rows, reject_duplicates
from quadmart.operators.gate import add_purchase_rejection_reason
from quadmart.operators.keys import assign_sequential_ids
from quadmart.runtime.scratch import materialize


class BatchRejectedError(ValueError):
    """Raised when a strict insert has invalid rows. ``rejected`` holds each one with its reason."""

    def __init__(self, table: str, rejected: DataFrame):
        super().__init__(f"the batch for {table} holds rows that break its rules")
        self.rejected = rejected


class AppendResult(NamedTuple):
    """The market after an insert, the rows ``added`` per table, and each row's outcome."""

    market: Market
    added: dict[str, DataFrame]
    outcomes: DataFrame


def append_validated(
    market: Market,
    table_name: str,
    batch: DataFrame,
    order_by: str,
    *,
    as_of: datetime,
    actor: str | None = None,
    strict: bool = True,
    historical: bool = False,
) -> AppendResult:
    """Insert ``batch`` into ``table_name``, assigning ids in order of the unique ``order_by`` column.

    Fills missing columns with defaults, casts values and validates all constraints. In strict mode,
    any invalid row raises ``BatchRejectedError``; otherwise invalid rows are skipped. A historical
    insert backfills past transactions, bypassing purchase eligibility checks and the audit log.
    """
    table = SOURCE_TABLES[table_name]
    now = timestamp_ntz_literal(as_of)
    conformed = materialize(
        conform_schema(apply_defaults(batch, table, now), table.fields[1:])
    )
    validated = materialize(
        _judge(market, table, conformed, order_by, gated=not historical)
    )
    is_valid = col("reason").isNull()
    if strict and not validated.filter(~is_valid).isEmpty():
        raise BatchRejectedError(table_name, validated.filter(~is_valid))

    last_id = market.last_id(table_name)
    with_ids = materialize(
        assign_sequential_ids(
            validated, "new_id", [order_by], after=last_id, only=is_valid
        )
    )
    accepted = with_ids.filter(is_valid).withColumn(table.id, col("new_id"))
    added = {table_name: accepted.select(*table.columns)}
    if table_name in AUDIT_TEMPLATES and not historical:
        audit_id = col(table.id) - last_id + market.last_id("audit_log")
        added["audit_log"] = audit_events(
            table_name, accepted, now, job_actor(actor), audit_id=audit_id
        )
    updated_tables = {
        name: market[name].unionByName(new_rows) for name, new_rows in added.items()
    }
    return AppendResult(
        market.replace(updated_tables),
        added,
        with_ids.select(order_by, "reason", "new_id"),
    )


def _judge(
    market: Market, table: Table, df: DataFrame, order_by: str, gated: bool
) -> DataFrame:
    table_without_id = replace(table, fields=table.fields[1:])
    validated = validate_rows(market, table_without_id, df, df)
    reasons = [when(size("unfit") > 0, "bad_value"), col("reason")]
    if gated and table is PURCHASES:
        validated = add_purchase_rejection_reason(market, validated, df)
        reasons.insert(1, col("refusal"))
    validated = validated.select(*df.columns, coalesce(*reasons).alias("reason"))
    for column in table.unique_columns:
        validated = reject_duplicates(
            validated, order_by, column, "duplicate", market[table.name]
        )
    return validated
