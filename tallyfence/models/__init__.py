"""Models trained on the ledger using Spark aggregations and stored as plain tables."""
