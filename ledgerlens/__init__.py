"""ledgerlens: quarterly payments statistics on Spark.

Turns delivery logs of nested quarterly JSON documents (transactions,
insurance and app users per state, district and postal code) into typed
tables, and computes growth trends, engagement, penetration, leaderboards
and data-quality checks as DataFrame operators.
"""
