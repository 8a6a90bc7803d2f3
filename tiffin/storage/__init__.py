"""Parquet table storage for the warehouse and the commit protocol that publishes job output."""
