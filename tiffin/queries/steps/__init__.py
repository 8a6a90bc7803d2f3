"""Diagnostic queries that each run a single job step against the full source data.

Use them to debug a load: when a total is wrong, they show which step introduced the error.
"""
