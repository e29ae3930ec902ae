"""Batch jobs that build the silver and gold layers, and the load pipeline that runs every layer."""
