"""Marketplace table definitions, codes and constraints shared by all jobs."""
