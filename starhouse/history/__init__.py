"""SCD Type 2 history: versioning, validation, repair and point-in-time queries."""
