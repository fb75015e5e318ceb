"""A data warehouse for a film rental chain, built on PySpark."""

__version__ = "0.1.0"
