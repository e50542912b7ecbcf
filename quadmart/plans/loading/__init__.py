"""Moving whole tables: validated loads, the published database, and SQL dumps."""
