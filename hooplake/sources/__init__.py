"""Readers and writers for CSV deliveries, the Parquet lake, stored tables and SQL databases."""
