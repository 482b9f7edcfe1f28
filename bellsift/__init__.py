"""End-of-day and intraday stock screening on Apache Spark."""

__version__ = "0.1.0"
