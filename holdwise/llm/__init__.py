"""Preparation of text corpora for language-model training, on Spark.

One module per operator, each taking DataFrames and parameters; `queries` applies them to
a folder of tables. Nothing outside this package imports it.
"""
