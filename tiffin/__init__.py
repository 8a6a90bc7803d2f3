"""Tiffin: an incremental data warehouse for a food-delivery business, built on PySpark."""
