"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in, DataFrames out) and a
thin job taking ``(spark, tables_dir)`` that applies it to a whole landed table.
"""
