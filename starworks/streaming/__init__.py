"""Structured Streaming jobs. Each job processes all available data and then stops."""
