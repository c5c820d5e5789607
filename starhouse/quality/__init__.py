"""Data quality checks: pre-load on the sources and post-load on the warehouse."""
