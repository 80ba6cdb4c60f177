"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write tables use a new warehouse under the session's shared folder.
"""
