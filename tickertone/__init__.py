"""Apache Spark pipelines for market sentiment signals and sentiment model training data."""

__version__ = "0.1.0"
