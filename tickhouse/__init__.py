"""tickhouse: market-tick analytics on Spark.

Decode keyed JSON tick streams, load them into a star-schema warehouse with
replay-safe batch commits, and serve the latest-prices feed and dashboard
measures from it.
"""
