"""Operators for preparing language-model training data on Spark.

Each module holds one operator: functions from DataFrames to DataFrames, plus
a ``(spark, base_dir)`` job that applies it to a whole table.  Nothing outside
this package imports it.
"""
