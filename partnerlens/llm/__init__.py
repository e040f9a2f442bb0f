"""Operators that prepare a text corpus for language-model training.

Each module holds one operator.  Its general functions take DataFrames and
parameters; one function taking ``(spark, folder)`` applies the operator to a
whole table of a folder of Parquet tables with production settings.
"""
