"""Starworks: load raw Parquet files into a validated star schema on open-source Spark."""

__version__ = "0.1.0"
