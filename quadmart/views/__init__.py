"""The five views, defined in Spark SQL over the published tables so a catalog can store them.

The definitions hardcode nothing about the data, so each view stays in sync with its tables.
Running totals over large ordered inputs are computed hierarchically, so each window covers either
a bounded set of values or at most as many rows as one block of ids holds.
"""

from importlib.resources import files

VIEWS = (
    "service_rate_rank",
    "platform_running_revenue",
    "overdue_loans",
    "buyer_activity",
    "seller_leaderboard",
)


def load_view_sql(name: str) -> str:
    """Return a view's SQL template, with placeholders for its tables and settings."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
