"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents, conversations or
pages. Work on whole texts runs in Arrow batches inside Spark tasks; grouping,
joining and counting run in Spark itself. Nothing outside this package imports
it.
"""
