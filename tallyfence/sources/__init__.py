"""Inputs and outputs: CSV, JSON lines, Parquet, legacy extracts and generated tables."""
