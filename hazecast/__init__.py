"""Multi-city air-quality analytics and forecasting on Apache Spark."""

__version__ = "0.1.0"
