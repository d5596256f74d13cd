"""Skyledger: a warehouse of daily weather per city, loaded and queried with Spark."""

__version__ = "0.1.0"
