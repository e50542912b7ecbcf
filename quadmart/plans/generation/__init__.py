"""Deterministic load-test data of any size, generated on the executors."""
