"""Predefined jobs over the fleet's tables.

Every job takes a SparkSession and the directory containing the tables, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory in shared storage.
"""
