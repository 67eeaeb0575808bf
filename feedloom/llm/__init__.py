"""Operators for preparing language-model training data.

Each module holds one operator as plain functions on DataFrames, and a query
of ``(spark, folder)`` that applies it to the tables ``documents``, ``labels``
or ``pages`` of a folder. Nothing else in the library imports this package.
"""
