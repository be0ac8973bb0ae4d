"""Retail sales warehouse on Spark.

Loads wide pet-shop sales exports (CSV files, or the two staging tables they
feed), builds a star schema of five dimensions around one sales fact, and
materialises the sales reports, data-quality checks and analytics on top of
it. Every job is a DataFrame plan; the heavy lifting runs on the cluster.
"""

__all__ = ["schema", "session"]
