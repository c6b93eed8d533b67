"""Clean, warehouse, check and report on premium payment transactions with Spark."""

__version__ = "0.1.0"
