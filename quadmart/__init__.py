"""Analytics, data quality and write processing for a campus marketplace, on Spark."""

from quadmart.market import Market
from quadmart.runtime.session import build_session
from quadmart.sources.store import Store
from quadmart.sources.tables import open_market

__all__ = ["Market", "Store", "build_session", "open_market"]
