"""Forecast view counts of trending videos from their channel and category using Spark."""

__version__ = "0.1.0"
