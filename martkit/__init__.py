"""Build, load and validate a retail data warehouse with PySpark."""

__version__ = "0.1.0"
