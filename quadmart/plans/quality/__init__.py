"""Data quality jobs for constraint validation and profiling."""
