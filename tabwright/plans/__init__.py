"""Batch jobs and reports.

Functions with the signature ``(spark, sf_dir)`` read the input tables from the directory ``sf_dir``
and return their result. The other functions take DataFrames or paths, for reuse on other data.
"""
