"""A retail data warehouse on stock Apache Spark."""

__version__ = "0.1.0"
