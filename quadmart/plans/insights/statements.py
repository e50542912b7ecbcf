"""Transactions formatted as audit log events, whether or not they have been logged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadmart.functions.times import timestamp_ntz_literal
from quadmart.model.period import PERIOD_CLOSE
from quadmart.operators.audit import audit_events
from quadmart.sources.tables import Source, open_market

_ACTOR = "quadmart"


def audit_purchases(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = PERIOD_CLOSE,
    actor: str = _ACTOR
) -> DataFrame:
    """Return an audit event per purchase, excluding events with a null ``detail``."""
    return _build_audit_events(spark, source, "purchases", as_of, actor)


def audit_loans(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = PERIOD_CLOSE,
    actor: str = _ACTOR
) -> DataFrame:
    """Return an audit event per loan, excluding events with a null ``detail``."""
    return _build_audit_events(spark, source, "loans", as_of, actor)


def audit_barters(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = PERIOD_CLOSE,
    actor: str = _ACTOR
) -> DataFrame:
    """Return an audit event per barter, excluding events with a null ``detail``."""
    return _build_audit_events(spark, source, "barters", as_of, actor)


def _build_audit_events(
    spark: SparkSession, source: Source, table: str, as_of: datetime, actor: str
) -> DataFrame:
    events = audit_events(
        table,
        open_market(spark, source).rows(table),
        timestamp_ntz_literal(as_of),
        lit(actor),
    )
    return events.filter(col("detail").isNotNull())
