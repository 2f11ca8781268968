"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames of documents (or conversations) and can be used on its
own; `jobs` holds one runnable job per operator over a folder of Parquet tables.
"""
