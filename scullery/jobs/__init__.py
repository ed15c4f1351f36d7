"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs treat the input tables as read-only and write only to scratch storage.
To run against your own raw layer and warehouse, call the underlying functions directly.
"""
