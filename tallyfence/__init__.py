"""Monthly summaries, quartiles and outlier fences for transaction ledgers, on Spark."""
