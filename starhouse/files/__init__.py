"""CSV-based warehouse jobs: ingestion, cleaning, modelling, export and data generation."""
