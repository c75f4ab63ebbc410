"""Column expressions for cleaning, text parsing, outlier fences and deterministic random draws."""
