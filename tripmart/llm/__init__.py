"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operator over plain DataFrames and the job that applies
it to the tables of a data folder.
"""
