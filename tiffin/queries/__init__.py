"""Entry points for every job and report, called as ``query(spark, folder)`` on a folder of Parquet source tables.

Jobs that persist data write to a new warehouse in shared scratch space and return the stored rows.
"""
