"""Exact pattern mining: customer identity resolution and market basket analysis."""
