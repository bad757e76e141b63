"""Operators that prepare text corpora for language-model training.

Every module holds one operator over DataFrames and the job that applies it to
a folder of tables.  Nothing else in the library imports this subpackage.
"""
