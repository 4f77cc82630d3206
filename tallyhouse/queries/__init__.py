"""Predefined queries. Each takes a SparkSession and the feed location and returns a DataFrame.

Date-dependent queries take a ``run`` config. Queries that write tables take a ``root`` output
path, which defaults to a scratch directory that exists for the lifetime of the application.
"""
