"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a job of the form ``job(spark, root)`` that applies it
to the ``documents`` (or ``embeddings``) table of a folder. Nothing else in the
library imports this subpackage.
"""
