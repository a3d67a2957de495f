"""Preparing text corpora for language-model training on Spark.

Each module holds one operator with its general interface and, below it, the
job that applies the operator to a folder of corpus tables.
"""
