"""Load, maintain, back up and report on a film catalogue with Spark."""

__version__ = "0.1.0"
