"""logweave: web-server access-log analytics on Spark.

Reads plain or gzipped Common Log Format files into typed DataFrames,
separates and classifies malformed lines, answers the daily-traffic,
top-resources and hourly-errors questions, assigns records to
reproducible batches, and keeps every run's results and data-quality
figures in a queryable result store.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
