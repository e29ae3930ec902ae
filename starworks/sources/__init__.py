"""Data sources and sinks: feed files, versioned tables and scratch storage."""
