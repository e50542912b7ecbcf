"""Spark MLlib models trained on historical marketplace data."""
