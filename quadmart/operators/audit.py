"""Build audit log events for purchases, loans and barters."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_user, lit

from quadmart.functions.text import fill_template
from quadmart.functions.times import format_to_minute
from quadmart.model.tables import AUDIT_LOG, ID, TABLES, TIME
from quadmart.operators.frames import union_all


class AuditTemplate(NamedTuple):
    event_type: str
    sentence: str


# Event types and message templates for the audit log, keyed by source table.
AUDIT_TEMPLATES = {
    "purchases": AuditTemplate(
        "NUEVA_COMPRA",
        "El comprador ID {buyer_id} realizó una compra en la publicación ID {listing_id}"
        " por un monto de ${amount} con el método de pago: {payment_method}",
    ),
    "loans": AuditTemplate(
        "NUEVO_PRESTAMO",
        "El comprador ID {buyer_id} solicitó en préstamo la publicación ID {listing_id}."
        " Fecha pactada de devolución: {due_at}",
    ),
    "barters": AuditTemplate(
        "NUEVO_TRUEQUE",
        "Trueque iniciado por comprador ID {buyer_id} ofreciendo publicación {offered_listing_id}"
        " por la publicación {wanted_listing_id}",
    ),
}


def format_audit_message(table_name: str, template: str | None = None) -> Column:
    """Render the audit message for a row of ``table_name``, or null if any placeholder is null."""
    values = {
        field.name: (
            format_to_minute(col(field.name)) if field.type == TIME else col(field.name)
        )
        for field in TABLES[table_name].fields
    }
    return fill_template(template or AUDIT_TEMPLATES[table_name].sentence, values)


def audit_events(
    table_name: str,
    df: DataFrame,
    logged_at: Column,
    actor: Column,
    *,
    audit_id: Column | None = None,
    template: str | None = None,
) -> DataFrame:
    """Build one audit event per row, including an audit ID column only if ``audit_id`` is given.

    ``detail`` is null when a value required by the message template is null.
    """
    id_column = TABLES[table_name].id
    return df.select(
        *([] if audit_id is None else [audit_id.alias(AUDIT_LOG.id)]),
        *[
            (col(id_column) if field.name == id_column else lit(None).cast(ID)).alias(
                field.name
            )
            for field in AUDIT_LOG.foreign_keys
        ],
        lit(AUDIT_TEMPLATES[table_name].event_type).alias("event_type"),
        format_audit_message(table_name, template).alias("detail"),
        logged_at.alias("logged_at"),
        actor.alias("actor"),
    )


def all_audit_events(
    trades: Mapping[str, DataFrame], logged_at: Column, actor: Column
) -> DataFrame:
    """Union the audit events of several tables. Supports streaming DataFrames."""
    return union_all(
        audit_events(name, df, logged_at, actor) for name, df in trades.items()
    )


def source_id() -> Column:
    """Return the ID of the purchase, loan or barter that an event references."""
    return coalesce(*[TABLES[name].id for name in AUDIT_TEMPLATES]).alias("source_id")


def job_actor(actor: str | None) -> Column:
    """Return ``actor`` as a column, defaulting to the user running the job."""
    return lit(actor) if actor else current_user()
