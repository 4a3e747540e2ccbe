"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with an id and a
text column, plus thin ``*_from(spark, data_dir)`` queries over the tables of
a data folder.
"""
