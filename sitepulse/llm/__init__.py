"""Operators that turn a table of raw documents into training data.

Every operator is a function over DataFrames and scales with Spark's
partitions; ``queries`` holds the ready-made jobs over a folder of tables.
"""
