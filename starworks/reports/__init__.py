"""Star schema reports. Each takes order lines and dimensions, either stored or derived from feeds.

Window functions run over rows pre-aggregated by day or month, so window partition size is bounded
by the date range even when sales are skewed toward a single customer or product.
"""
