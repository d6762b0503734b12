"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a data folder. Nothing else in the library imports this package.
"""
