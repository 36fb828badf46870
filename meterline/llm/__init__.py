"""Preparing text corpora for language-model training, on Spark.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each of them to the tables of a data folder.
"""
