"""Data quality checks, audits and profiling for the source feeds and the star schema."""
