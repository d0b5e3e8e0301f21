"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that also write tables or reports take an ``output_root``. If it is omitted, they write to a temporary directory
that exists for the lifetime of the Spark application.
"""
