"""tidemark: product analytics on Spark.

Composable DataFrame operators that turn an event log, a user table and
subscription-revenue ledgers into active users, growth accounting,
retention, sessions and engagement, revenue retention and volume alerts.
"""

__version__ = "0.1.0"
